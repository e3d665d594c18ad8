"""The chance that a virus test comes back positive, for wards still waiting for it.

A small forest learns from age, sex and the routine markers measured around
tests. Trees cut at thresholds, so extreme values need no scaling, and a missing
marker is a value below all others. Patients are dealt into folds; a patient's
chances come from a forest that saw only other folds.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lablake.operators.joins import written
from lablake.plans.clinical import JOIN_KEY
from lablake.plans.studies import marker_panel

FOLDS = 5
#: No branch of a tree holds a smaller share of the tests, so rarer markers can't be used.
LEAST_SHARE = 0.01
MISSING = -1e30
#: How far a forest may be trusted against the overall share of positives.
TRUST = [i / 20 for i in range(20)] + [0.99]


def _features(markers: list[str]) -> Column:
    sex = F.when(F.col("IC_SEXO") == "F", 1.0).when(F.col("IC_SEXO") == "M", 2.0)
    values = [F.col("VL_IDADE"), sex, *[F.try_element_at("marcadores", F.lit(m)) for m in markers]]
    return array_to_vector(F.array(*[F.coalesce(F.nanvl(v, F.lit(None)), F.lit(MISSING)) for v in values]))


def _log_loss(chance: Column) -> Column:
    return -F.avg(F.log(F.when(F.col("positivo"), chance).otherwise(1 - chance)))


def virus_result_chances(panel: DataFrame) -> DataFrame:
    """Add ``probabilidade`` to the rows of a marker panel.

    For each fold, the next one decides how far the forest of the others is
    trusted: a forest without skill gives way to the overall share of positives.
    That share is also the answer where both outcomes aren't known from other
    patients; with no other patient at all it is one half.
    """
    fold = F.pmod(F.xxhash64(JOIN_KEY), F.lit(FOLDS)).cast("int")
    panel = written(panel.withColumn("_fold", fold), "marker-panel")
    tests = panel.count()
    seen = panel.select(F.explode(F.map_keys("marcadores")).alias("marker")).groupBy("marker").count()
    markers = sorted(r.marker for r in seen.where(F.col("count") >= LEAST_SHARE * tests).collect())
    rows = written(
        panel.select(JOIN_KEY, "dia", "positivo", "_fold", F.col("positivo").cast("double").alias("label"), _features(markers).alias("features")),
        "panel-features",
    )
    forest = RandomForestClassifier(
        numTrees=20, maxDepth=4, maxBins=128, featureSubsetStrategy="all", minInstancesPerNode=20, minWeightFractionPerNode=LEAST_SHARE, seed=11
    )
    out = None
    for own in range(FOLDS):
        judge = (own + 1) % FOLDS
        others = rows.where(~F.col("_fold").isin(own, judge))
        n, positive = others.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        share = F.lit((positive + 1) / (n + 2))
        mine = rows.where(F.col("_fold") == own)
        chance = share
        if 0 < positive < n:
            model = forest.fit(others)
            skill = vector_to_array("probability")[1]
            mixed = [t * skill + (1 - t) * share for t in TRUST]
            losses = model.transform(rows.where(F.col("_fold") == judge)).agg(*[_log_loss(m) for m in mixed]).first()
            best = min(range(len(TRUST)), key=lambda i: math.inf if losses[i] is None else losses[i])
            mine, chance = model.transform(mine), mixed[best]
        part = mine.select(JOIN_KEY, "dia", "positivo", chance.alias("probabilidade"))
        out = part if out is None else out.union(part)
    return out


def predict_virus_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of a positive outcome for each virus test, learned from other patients."""
    return virus_result_chances(marker_panel(spark, tables_dir))
