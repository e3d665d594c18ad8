"""Parquet tables of the lake, addressed by folder and name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read one Parquet table; a missing path raises."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def stamp_load_date(df: DataFrame, day: dt.date | Column, column: str = "DT_CARGA") -> DataFrame:
    """Add, or replace, the load-date column with ``day`` (a date or a date Column)."""
    value = day if isinstance(day, Column) else F.lit(day)
    return df.withColumn(column, value.cast("date"))
