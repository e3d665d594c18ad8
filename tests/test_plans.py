"""Plan shape and the skew-aware join."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from lablake.operators.joins import pair_counts, skew_aware_join
from lablake.operators.quality import curate
from lablake.plans import service
from lablake.plans.clinical import EXAM_RULES, PARTITION_COLUMNS
from lablake.plans.layout import Lake
from lablake.plans.curation import valid_exams, valid_patients


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rejected_rows_plan_has_no_join_and_no_python(spark, sf_small):
    raw = spark.read.parquet(os.path.join(sf_small, "exames.parquet"))
    valid, rejected = curate(raw, EXAM_RULES)
    for df in (valid, rejected):
        plan = _plan(df)
        assert "Join" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_report_plan_prunes_columns_and_pushes_filters(spark, sf_small):
    plan = _plan(service.qualitative_report(spark, sf_small))
    assert "PushedFilters: [IsNotNull(ID_PACIENTE)" in plan
    assert "DE_VALOR_REFERENCIA" not in plan and "DE_UNIDADE" not in plan


def test_mart_reads_prune_partitions(spark, sf_small, tmp_dir):
    lake = Lake(tmp_dir)
    _, extract = service.publish_mart(spark, valid_exams(spark, sf_small), valid_patients(spark, sf_small), lake)
    mart = spark.read.schema(extract.schema).parquet(lake.mart)
    plan = _plan(mart.where(F.col("CD_UF") == "SP"))
    assert "PartitionFilters: [isnotnull(CD_UF" in plan


def test_salted_join_equals_plain_join(spark, sf_small):
    exams = valid_exams(spark, sf_small).drop("DT_CARGA")
    patients = valid_patients(spark, sf_small).drop("DT_CARGA", "AA_NASCIMENTO")
    plain = Counter(tuple(r) for r in exams.join(patients, "ID_PACIENTE").collect())
    # A threshold this low makes the control subject and other frequent ids hot.
    salted = skew_aware_join(exams, patients, "ID_PACIENTE", hot_key_rows=20)
    assert "_salt" in _plan(salted)
    assert Counter(tuple(r) for r in salted.collect()) == plain


def test_salted_join_with_keys_hot_on_both_sides(spark):
    left = spark.range(300).select(F.when(F.col("id") < 200, 1).otherwise(F.col("id")).alias("k"), F.col("id").alias("a"))
    right = spark.range(90).select(F.when(F.col("id") < 50, 1).otherwise(F.col("id") + 190).alias("k"), F.col("id").alias("b"))
    got = Counter(tuple(r) for r in skew_aware_join(left, right, "k", hot_key_rows=7).collect())
    assert got == Counter(tuple(r) for r in left.join(right, "k").collect()) and sum(got.values()) > 200 * 50


def test_salted_join_on_two_keys(spark):
    run = (F.col("id") % 2).alias("run")
    left = spark.range(60).select(run, F.lit("P").alias("k"), F.col("id").alias("a"))
    right = spark.range(20).select(run, F.lit("P").alias("k"), F.col("id").alias("b"))
    got = Counter(tuple(r) for r in skew_aware_join(left, right, ["run", "k"], hot_key_rows=7).collect())
    assert got == Counter(tuple(r) for r in left.join(right, ["run", "k"]).collect()) and sum(got.values()) == 600


def test_pair_counts_sum_to_join_rows(spark, sf_small):
    exams = valid_exams(spark, sf_small)
    patients = valid_patients(spark, sf_small)
    rows = exams.join(patients, "ID_PACIENTE").groupBy(patients["CD_UF"]).count()
    want = {r[0]: r[1] for r in rows.collect()}
    got = pair_counts(exams, patients, "ID_PACIENTE", dim_keys=["CD_UF"]).groupBy("CD_UF").agg(F.sum("_pares"))
    assert {r[0]: r[1] for r in got.collect()} == want


def test_empty_mart_reads_back_with_schema(spark, sf_small, tmp_dir):
    lake = Lake(tmp_dir)
    exams = valid_exams(spark, sf_small).where(F.lit(False))
    mart, extract = service.publish_mart(spark, exams, valid_patients(spark, sf_small), lake, dt.date(2024, 10, 22))
    assert mart.count() == 0 and extract.count() == 0
    assert mart.columns[-2:] == PARTITION_COLUMNS and len(mart.columns) == 14


def test_key_semi_join_same_rows_with_or_without_broadcast(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 37)
    keys = spark.range(0, 37, 3).withColumnRenamed("id", "k")
    from lablake.operators.joins import semi_join_keys

    small = semi_join_keys(df, keys, ["k"])
    assert "BroadcastExchange" in _plan(small)
    ids = sorted(r.id for r in small.collect())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert ids == sorted(r.id for r in semi_join_keys(df, keys, ["k"]).collect())
        assert len(ids) + semi_join_keys(df, keys, ["k"], "left_anti").count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
