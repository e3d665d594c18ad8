"""Equi-joins that survive a key holding a large share of the rows.

A sort-merge join sends every row of a key to one task. When one patient id
holds, say, a third of all exam rows, that task does a third of the work. The
join here finds such hot keys first with a cheap count (a partial aggregate on
the key column alone), then deals their rows on both sides over a grid of salts,
so that each pair of rows still meets exactly once. Other keys join as usual.

Key tables are written before they are joined. Spark then knows their true size
and broadcasts them within its own limit, or shuffles beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lablake.workspace import new_run_dir


def written(keys: DataFrame, purpose: str) -> DataFrame:
    """``keys`` written to the shared folder and read again, so that Spark knows their size."""
    path = new_run_dir(keys.sparkSession, purpose)
    keys.write.parquet(path)
    return keys.sparkSession.read.schema(keys.schema).parquet(path)


def hot_keys(facts: DataFrame, dims: DataFrame, keys: Sequence[str], hot_key_rows: int) -> DataFrame:
    """Keys with more than ``hot_key_rows`` rows on a side, and how many parts each side is cut into."""
    none = F.lit(0).cast("long")
    rows = F.count("*")
    counts = facts.groupBy(*keys).agg(rows.alias("_f"), none.alias("_d")).union(
        dims.groupBy(*keys).agg(none.alias("_f"), rows.alias("_d"))
    )
    hot = counts.dropna(subset=list(keys)).where(F.greatest("_f", "_d") > hot_key_rows)
    parts = lambda n: F.greatest(F.ceil(F.max(n) / hot_key_rows), F.lit(1)).cast("int")
    return hot.groupBy(*keys).agg(parts("_f").alias("_fact_parts"), parts("_d").alias("_dim_parts"))


def _dealt(df: DataFrame, hot: DataFrame, keys: Sequence[str], own: str, other: str) -> DataFrame:
    """Put each row of a hot key into one part of its own side, and copy it to all parts of the other."""
    count = lambda side: F.coalesce(F.col(f"_{side}_parts"), F.lit(1))
    # A hash of the row, not a running number: a task that is run again must deal its rows the same way.
    part: Column = F.pmod(F.xxhash64(*df.columns), count(own)).cast("int")
    return (
        df.join(hot, list(keys), "left")
        .withColumn(f"_{own}_salt", F.when(F.col(f"_{own}_parts") > 1, part).otherwise(0))
        .withColumn(f"_{other}_salt", F.explode(F.sequence(F.lit(0), count(other) - 1)))
        .drop("_fact_parts", "_dim_parts")
    )


def skew_aware_join(
    facts: DataFrame,
    dims: DataFrame,
    key: str | Sequence[str],
    hot_key_rows: int = 4_000_000,
    select: Sequence[str] | None = None,
) -> DataFrame:
    """Inner join ``facts`` to ``dims`` on ``key`` (one column or several), with hot keys spread over many tasks.

    A side with ``r`` rows of a key is cut into ``ceil(r / hot_key_rows)``
    parts, so a task handles about ``hot_key_rows`` rows of each side at most.
    Returns the same rows as ``facts.join(dims, key, "inner")``: the key first,
    then the other fact columns, then the other dimension columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    hot = written(hot_keys(facts, dims, keys, hot_key_rows), "hot-keys")
    if hot.isEmpty():
        out = facts.join(dims, keys, "inner")
    else:
        salts = ["_fact_salt", "_dim_salt"]
        out = _dealt(facts, hot, keys, "fact", "dim").join(_dealt(dims, hot, keys, "dim", "fact"), [*keys, *salts]).drop(*salts)
    if select is not None:
        out = out.select(*select)
    return out


def pair_counts(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    fact_keys: Sequence[str] = (),
    dim_keys: Sequence[str] = (),
    fact_aggs: Sequence = (),
) -> DataFrame:
    """Count the rows an inner join would produce, without producing them.

    Both sides are first aggregated per (``key``, their grouping columns) - a
    partial-then-final aggregate, so a key holding a third of all rows
    collapses to a handful of rows on the map side - and the aggregates are
    joined. Each output row carries ``_pares`` = fact rows x dimension rows for
    its combination, which sums to the join's row count for any grouping of
    ``fact_keys`` and ``dim_keys``. ``fact_aggs`` are extra aggregates of the
    fact side, carried along per combination.
    """
    f = facts.groupBy(key, *fact_keys).agg(F.count(F.lit(1)).alias("_nf"), *fact_aggs)
    d = dims.groupBy(key, *dim_keys).agg(F.count(F.lit(1)).alias("_nd"))
    return f.join(d, key, "inner").withColumn("_pares", F.col("_nf") * F.col("_nd")).drop("_nf", "_nd")


def semi_join_keys(df: DataFrame, keys: DataFrame, on: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) rows of ``df`` by a table of keys.

    ``keys`` is usually one row per file or member while ``df`` carries the
    bytes, which a broadcast of the keys spares from being shuffled.
    """
    return df.join(written(keys.select(*on), "join-keys"), list(on), how)
