"""Work that no single task or state partition may hold whole: ranks, look-ups, streams with a hot patient."""

import glob
import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lablake.operators.learning import fit_vote
from lablake.operators.ranking import row_copies, spread_positions
from lablake.plans import estimates, learned, profiles, service
from lablake.plans.curation import valid_exams, valid_patients
from lablake.plans.layout import Lake
from lablake.sinks import write_partitioned


def test_positions_over_ranges_equal_plain_ranks(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.randint(0, 5), i) for i in range(2000)]
    placed = spread_positions(spark.createDataFrame(rows, "k string, v int, i int"), ["k"], ["v", "i"], "at", "n").collect()
    for key in ("a", "b", None):
        own = sorted((r for r in rows if r[0] == key), key=lambda r: r[1:])
        assert sorted((r.at, r.i, r.n) for r in placed if r.k == key) == [(n, r[2], len(own)) for n, r in enumerate(own, 1)]


def test_a_look_up_in_the_mart_skips_row_groups(spark, tmp_dir):
    ids = spark.range(60_000).select(F.md5(F.col("id").cast("string")).alias("p"), F.lit("SP").alias("uf"), "id")
    spark.conf.set("parquet.block.size", 1 << 17)
    try:
        write_partitioned(ids, tmp_dir, ["uf"], find_by="p")
    finally:
        spark.conf.unset("parquet.block.size")
    wanted, groups = ids.where("id = 777").first().p, []
    for file in glob.glob(os.path.join(tmp_dir, "uf=SP", "*.parquet")):
        footer = pq.ParquetFile(file).metadata
        groups += [footer.row_group(i).column(0).statistics for i in range(footer.num_row_groups)]
    assert sum(s.min <= wanted <= s.max for s in groups) <= 2
    found = spark.read.parquet(tmp_dir).where(F.col("p") == wanted)
    assert [r.id for r in found.collect()] == [777]


def test_published_rows_are_those_of_the_join(spark, sf_small, tmp_dir):
    exams, patients = valid_exams(spark, sf_small), valid_patients(spark, sf_small)
    mart, _ = service.publish_mart(spark, exams, patients, Lake(tmp_dir))
    want = service.as_published(service.enrich(exams, patients))
    assert mart.exceptAll(want).isEmpty() and want.exceptAll(mart).isEmpty()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_dealt_out_before_their_copies_are_counted(spark, sf_small):
    rows = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "k string, v int")
    assert sorted(map(tuple, row_copies(rows, "n").collect())) == [("a", None, 2), ("b", 1, 1)]
    for counted in (profiles.exam_dedup(spark, sf_small), estimates.sample_mart_by_state(spark, sf_small)):
        grouping, reading = _plan(counted).split("Exchange", 1)
        assert "Aggregate" in grouping and "Aggregate" not in reading


def test_usual_lags_go_to_the_exams_and_not_exams_to_their_site(spark, sf_small):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        plan = _plan(profiles.result_turnaround_outliers(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_votes_of_all_levels_come_from_one_count_of_the_rows(spark, sf_small):
    exams = spark.read.parquet(os.path.join(sf_small, "exames.parquet"))
    model = fit_vote(exams, "DE_UNIDADE", [["DE_EXAME", "DE_ANALITO"], ["DE_ANALITO"]])
    assert not {f for level in model for f in level.inputFiles()} & set(exams.inputFiles())


def test_analytes_are_learned_from_one_count_of_the_exams(spark, sf_small):
    # What remains is the reading of the exams to fill; the votes come from their written counts.
    plan = learned.analyte_imputation(spark, sf_small)._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().mkString("\n").count("DE_ORIGEM#") == 1


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_results_are_cleaned_after_equal_rows_are_counted(spark, sf_small, monkeypatch):
    plans, fit = [], learned.fit_vote
    monkeypatch.setattr(learned, "fit_vote", lambda df, *args, **options: plans.append(_optimized(df)) or fit(df, *args, **options))
    for job in (learned.analyte_imputation, learned.unit_inference):
        job(spark, sf_small)
    assert len(plans) == 2
    for plan in plans:
        counting, reading = plan.split("\n", 1)
        assert "RLIKE" in counting and "Aggregate" in counting and "RLIKE" not in reading


def test_votes_count_copies(spark):
    # Made-up examples: two rows say 'x', but one row for 'y' stands for five.
    rows = spark.createDataFrame([("a", "x", 1), ("a", "x", 2), ("a", "y", 5)], "f string, label string, n int")
    best = fit_vote(rows, "label", [["f"]], copies="n")[0].first()
    assert (best["_p0"], best["_c0"]) == ("y", 5 / 8)
