"""Parquet writers shared by every layer.

Writes are parallel by default: one file per task, Snappy-compressed. A
single-file output is available on request, but it funnels the whole table
through one task, so it is off unless a consumer needs it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType


def write_table(df: DataFrame, path: str, files: int | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Snappy Parquet, even when ``df`` is empty."""
    if files is not None:
        df = df.repartition(files)
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], find_by: str | None = None, sort_by: Sequence[str] = ()
) -> None:
    """Overwrite ``path`` in full, partitioned by ``partition_by``.

    Rows are rebalanced on the partition columns first. With adaptive execution
    this groups each partition value into few files while still splitting a
    value that holds a large share of the rows across several tasks.

    With ``find_by``, files are sorted by that column (after those of ``sort_by``) and carry Bloom filters on
    it, so that a look-up of one value skips the row groups that lack it.
    """
    look_up = {f"parquet.bloom.filter.enabled#{find_by}": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
    rows = df.hint("rebalance", *partition_by)
    if find_by is not None:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by, find_by)
    (
        rows.write.mode("overwrite")
        .options(**(look_up if find_by is not None else {}))
        .option("compression", "snappy")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def partitioned_schema(schema: StructType, partition_by: Sequence[str]) -> StructType:
    """The schema a partitioned table reads back with: partition columns last, as strings."""
    data = [f for f in schema.fields if f.name not in partition_by]
    parts = [StructField(name, schema[name].dataType, True) for name in partition_by]
    return StructType(data + parts)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with an explicit schema, so an empty table still reads."""
    return spark.read.schema(schema).parquet(path)
