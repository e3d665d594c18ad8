"""Counting and ranking of aggregated results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lablake.operators.joins import written


def position_by(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "posicao",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based position by ``order`` (within ``partition_by`` groups when given).

    Meant for aggregated results - one row per analyte, per state and analyte,
    and so on - whose size is the number of groups, not the number of input rows.
    ``order`` must be a total order so the position is reproducible.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def spread_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, total: str) -> DataFrame:
    """Add a 1-based position by ``order`` within each group of ``keys``, and the group's ``total`` of rows.

    For groups of any size: rows are dealt over tasks in ranges of keys and order,
    placed inside their range, and moved on by the rows of the group's earlier
    ranges, which a small table of counts tells. ``order`` must be a total order.
    """
    # Written first, as ranges are drawn from samples and a second reading may cut them elsewhere.
    ranged = df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id())
    ranged = written(ranged, "ranged-rows")
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*keys, "_range").agg(F.count("*").alias("_rows")).select(
        *[F.col(k).alias(f"_of_{k}") for k in keys],
        F.col("_range").alias("_at"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_earlier"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias(total),
    )
    same = F.col("_range") == F.col("_at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    inside = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order))
    placed = ranged.withColumn("_inside", inside).join(written(counts, "range-counts"), same)
    return placed.select(*df.columns, (F.col("_earlier") + F.col("_inside")).alias(name), total)


def row_copies(df: DataFrame, name: str) -> DataFrame:
    """Each distinct row with its number of copies, as ``name``.

    Most rows of a table differ, so counting them where they are read would hold
    nearly all of a task's input. They are dealt out by their values first, and a
    task then holds one share of the distinct rows.
    """
    return df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def value_counts(
    df: DataFrame,
    key: str,
    count_name: str = "contagem",
    position: str | None = "posicao",
    extra: Sequence[Column] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Rows per non-NULL ``key``, most frequent first, ties by key ascending; in each group of ``within`` if given.

    The count is a partial-then-final hash aggregate, so a key holding a large
    share of the rows is combined map-side before any shuffle.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(*within, key).agg(
        F.count(F.lit(1)).alias(count_name), *extra
    )
    if position is None:
        return counts
    return position_by(counts, [F.desc(count_name), F.asc(key)], position, within)
