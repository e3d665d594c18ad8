"""Readers: Parquet tables, ZIP archives, loose files and pipe-separated text."""

from lablake.sources.tables import read_table, stamp_load_date, table_path

__all__ = ["read_table", "stamp_load_date", "table_path"]
