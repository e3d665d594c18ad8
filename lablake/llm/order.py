"""Running totals and ordered neighbours over groups of any size.

A plain window puts a whole group into one task. These helpers cut each group
into stretches first, work inside a stretch, and add what lies before it from a
small table of stretch totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lablake.workspace import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the session's shared folder and read again.

    Later steps start from the files, so a lost executor costs no recomputation.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(
    df: DataFrame, keys: list[str], order: str, value: Column, name: str, stretch_bits: int = 16
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same keys that come before this one.

    ``order`` names a column of 64-bit hashes, compared as unsigned numbers;
    their leading bits cut each group into stretches. Rows with equal hashes
    follow in the order of their other columns. ``df`` is read twice, so pass a
    stored or cheap one.
    """
    stretch = F.shiftrightunsigned(F.col(order), 64 - stretch_bits)
    rows = df.withColumns({"_stretch": stretch, "_value": value})
    ties = [c for c, kind in df.dtypes if c not in (order, *keys) and not kind.startswith("map")]
    # Inside a stretch all hashes have the same sign, so signed order is unsigned order.
    inside = Window.partitionBy(*keys, "_stretch").orderBy(order, *ties)
    before = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        rows.groupBy(*keys, "_stretch")
        .agg(F.sum("_value").alias("_sum"))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
        .select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_stretch").alias("_at"), "_before")
    )
    same = F.col("_stretch") == F.col("_at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    earlier = F.sum("_value").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    return (
        rows.withColumn("_earlier", F.coalesce(earlier, F.lit(0)))
        .join(totals, same)
        .select(*df.columns, (F.col("_before") + F.col("_earlier")).alias(name))
    )


def with_next(docs: DataFrame, id_column: str, take: list[str]) -> DataFrame:
    """Add ``next_<column>`` for each column in ``take``: its value in the row with the next higher id.

    After the highest id comes the lowest. Ids are cut into ranges at ids that
    occur; the first row of each range is also sent to the range before it, so
    every row finds its neighbour inside its own range.
    """
    spark: SparkSession = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    shares = [i / ranges for i in range(ranges)]
    cuts = docs.agg(F.min(id_column), F.percentile_approx(id_column, shares, 10 * ranges)).first()
    starts = sorted({cuts[0], *(cuts[1] or [])} - {None}) or [0]
    bounds, top = F.lit(starts), len(starts) - 1
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(max(1, top.bit_length())))])
    own = F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(F.get(bounds, at + step) <= F.col(id_column), at + step).otherwise(at),
    )
    place = lambda at, guest: F.struct(at.alias("range"), F.lit(guest).alias("guest"))
    before = F.when(F.col("_own") > 0, F.col("_own") - 1).otherwise(top)
    copies = F.when(
        F.array_contains(bounds, F.col(id_column)), F.array(place(F.col("_own"), 0), place(before, 1))
    ).otherwise(F.array(place(F.col("_own"), 0)))
    following = Window.partitionBy("_at.range").orderBy("_at.guest", id_column)
    return (
        docs.withColumn("_own", own)
        .withColumn("_at", F.explode(copies))
        .withColumns({f"next_{c}": F.lead(c).over(following) for c in take})
        .where("_at.guest = 0")
        .drop("_own", "_at")
    )
