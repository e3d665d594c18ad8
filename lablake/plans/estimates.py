"""Approximate answers, sampling and robust reference intervals.

Sketches (HyperLogLog for distinct counts, Greenwald-Khanna for quantiles)
keep the per-group state small and mergeable, so they run as partial plus
final aggregates however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lablake.operators.ranking import row_copies
from lablake.plans.clinical import JOIN_KEY
from lablake.plans.curation import valid_exams
from lablake.plans.layout import Lake
from lablake.plans.profiles import numeric_values
from lablake.plans.service import mart_frame, valid_pair_counts
from lablake.sinks import write_table
from lablake.workspace import new_run_dir

GROUP = ["DE_ANALITO", "DE_UNIDADE"]


def approx_distinct_patients(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct patients per state and analyte."""
    pairs = valid_pair_counts(
        spark,
        tables_dir,
        exam_keys=["DE_ANALITO"],
        patient_keys=["CD_UF"],
        exam_filter=F.col("DE_ANALITO").isNotNull(),
    )
    return pairs.groupBy("CD_UF", "DE_ANALITO").agg(
        F.sum("_pares").alias("linhas"),
        F.approx_count_distinct(JOIN_KEY, rsd).cast("double").alias("pacientes_aprox"),
    )


def approx_result_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """5th, 50th and 95th percentiles of numeric results per analyte and unit, from a sketch."""
    q = F.percentile_approx("valor", [0.05, 0.5, 0.95], accuracy)
    return numeric_values(spark, tables_dir).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        *GROUP, "n",
        F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("mediana"), F.col("_q")[2].alias("p95"),
    )


def approx_top_results(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` most frequent cleaned result texts with their counts.

    Counts come from a partial-then-final aggregate, which is exact and
    already map-side combined; the top-k step keeps only ``top`` rows per task.
    """
    counts = valid_exams(spark, tables_dir).groupBy("DE_RESULTADO").agg(
        F.count(F.lit(1)).alias("contagem_aprox")
    )
    return counts.orderBy(F.desc("contagem_aprox"), F.asc("DE_RESULTADO")).limit(top)


def sample_mart_by_state(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20241022
) -> DataFrame:
    """A reproducible sample of mart rows: each row is kept with probability ``fraction``.

    A hash of the seed, the row and its copy number decides, so each state
    (NULL included) gets its share, and the same seed gives the same sample
    however the rows are partitioned or joined.
    """
    mart = mart_frame(spark, tables_dir)
    copies = row_copies(mart, "_copies").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("_copy"), *[F.col(c) for c in mart.columns]), F.lit(1_000_000_007))
    return copies.where(draw < int(fraction * 1_000_000_007)).select(*mart.columns)


def trimmed_intervals(spark: SparkSession, values: DataFrame, group: list[str], work_dir: str) -> DataFrame:
    """Drop values more than 3 population SDs from their group's mean until none is left.

    Values are counted once; the passes then run on that small table of distinct
    values, each written to ``work_dir`` so that the next starts from files.
    A group of equal values has deviation 0 and loses nothing. Returns per
    group: n_inicial, n_final, iteracoes (passes that dropped something),
    media, desvio and the 95% limits (mean plus or minus 1.96 SD).
    """
    whole = Window.partitionBy(*group)
    counted = values.groupBy(*group, "valor").agg(F.count(F.lit(1)).alias("n"))
    rows = counted.withColumns({"n_inicial": F.sum("n").over(whole), "iteracoes": F.lit(0)})
    number = 0
    while True:
        rows = rows.withColumns({"n_final": F.sum("n").over(whole), "_min": F.min("valor").over(whole)})
        mean = F.sum(F.col("n") * F.col("valor")).over(whole) / F.col("n_final")
        equal = F.col("_min") == F.max("valor").over(whole)
        rows = rows.withColumn("media", F.when(equal, F.col("_min")).otherwise(mean))
        squares = F.sum(F.col("n") * F.pow(F.col("valor") - F.col("media"), F.lit(2))).over(whole)
        rows = rows.withColumn("desvio", F.sqrt(squares / F.col("n_final")))
        far = F.abs(F.col("valor") - F.col("media")) > 3 * F.col("desvio")
        rows = rows.withColumn("_drop", far).withColumn("_changed", F.max("_drop").over(whole))
        write_table(rows, f"{work_dir}/pass-{number}")
        rows = spark.read.parquet(f"{work_dir}/pass-{number}")
        if rows.where("_drop").isEmpty():
            break
        more = F.col("iteracoes") + F.col("_changed").cast("int")
        rows = rows.where(~F.col("_drop")).withColumn("iteracoes", more).drop("n_final", "_min", "media", "desvio", "_drop", "_changed")
        number += 1
    return rows.select(
        *group,
        "n_inicial",
        "n_final",
        "iteracoes",
        "media",
        "desvio",
        (F.col("media") - 1.96 * F.col("desvio")).alias("limite_inferior"),
        (F.col("media") + 1.96 * F.col("desvio")).alias("limite_superior"),
    ).distinct()


def reference_interval_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population reference intervals per analyte and unit after 3-SD trimming."""
    lake = Lake(new_run_dir(spark, "reference_interval"))
    return trimmed_intervals(spark, numeric_values(spark, tables_dir), GROUP, lake.root)
