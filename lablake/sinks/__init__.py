"""Writers for the lake layers."""

from lablake.sinks.writers import read_partitioned, write_partitioned, write_table

__all__ = ["read_partitioned", "write_partitioned", "write_table"]
