"""Versioned history (type-2 slowly changing dimension) from dated observations.

Observations are (key, date, tracked columns) rows. A new version opens at a
key's first observation and whenever the tracked columns differ from the
previous observation in date order; an identical later observation does not
open one. Observations are made distinct before the window runs, so a key
delivered millions of times still holds at most one row per distinct
(date, tracked values) in its window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def observations(df: DataFrame, key: str, date: str, tracked: Sequence[str]) -> DataFrame:
    """Distinct (key, date, tracked...) rows: the merge state of the history."""
    return df.select(key, date, *tracked).distinct()


def merge_observations(existing: DataFrame | None, new: DataFrame) -> DataFrame:
    """Merge a new load's observations into the stored ones."""
    return new.distinct() if existing is None else existing.unionByName(new).distinct()


def versions(
    obs: DataFrame,
    key: str,
    date: str,
    tracked: Sequence[str],
    version: str = "versao",
    valid_from: str = "valido_de",
    valid_to: str = "valido_ate",
) -> DataFrame:
    """One row per version: key, number, tracked values and the dates it is valid between."""
    order = [F.asc_nulls_first(date)] + [F.asc_nulls_first(c) for c in tracked]
    w = Window.partitionBy(key).orderBy(*order)
    current = F.struct(*[F.col(c) for c in tracked])
    previous = F.lag(current).over(w)
    flagged = obs.withColumn(
        "_new", F.when(previous.isNull() | ~previous.eqNullSafe(current), 1).otherwise(0)
    ).withColumn(version, F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    starts = flagged.where(F.col("_new") == 1).select(
        key, version, *tracked, F.col(date).alias(valid_from)
    )
    w2 = Window.partitionBy(key).orderBy(version)
    return starts.withColumn(valid_to, F.lead(valid_from).over(w2))
