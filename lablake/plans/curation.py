"""Curation: raw tables to hot (valid) and rejected tables."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lablake.operators.quality import Rules, curate, rule_failures, tag_split
from lablake.plans.clinical import EXAM_RULES, EXAMS, PATIENT_RULES, PATIENTS, TABLE_RULES
from lablake.plans.layout import Lake
from lablake.plans.sql import EXAM_OK, EXAMS_CLEAN_SQL, PATIENT_OK, PATIENTS_CLEAN_SQL
from lablake.sinks import write_table
from lablake.sources import read_table
from lablake.workspace import new_run_dir


def check_rules(tables: Mapping[str, DataFrame], rules: Mapping[str, Rules]) -> None:
    """Fail, naming the tables, when any table has no rules or lacks a rule column."""
    missing = sorted(t for t in tables if t not in rules)
    if missing:
        raise ValueError(f"no curation rules for table(s): {', '.join(missing)}")
    for name, df in tables.items():
        rules[name].check(df, name)


def curate_tables(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    lake: Lake,
    rules: Mapping[str, Rules] = TABLE_RULES,
    only_changed: bool = False,
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Curate every raw table into ``lake``'s hot and rejected tables.

    With ``only_changed``, a table whose raw files and rules are those of its last
    finished curation keeps its curated files as they are.

    All tables are checked against ``rules`` before anything is written, so an
    unknown table fails the job with the curated layer untouched. Each output
    is overwritten in full; an empty side is still written. Returns the written
    tables, read back.
    """
    check_rules(raw, rules)
    out = {}
    for name, df in raw.items():
        state = source_state(df, rules[name])
        if not (only_changed and _curated_state(spark, lake, name) == state):
            valid, rejected = curate(df, rules[name], name)
            write_table(valid, lake.hot(name))
            write_table(rejected, lake.rejected(name))
            # Written last: a run that ends early leaves the old state, and the next one curates again.
            write_table(spark.createDataFrame([(state,)], "estado string").coalesce(1), lake.curated_from(name))
        out[name] = (spark.read.parquet(lake.hot(name)), spark.read.parquet(lake.rejected(name)))
    return out


def source_state(df: DataFrame, rules: Rules) -> str:
    """A digest of the files behind a raw table and of what its rules do; each load writes files of new names."""
    columns = [fn(F.col(c)) for c, fn in rules.cleaners.items()]
    return hashlib.sha256(repr((sorted(df.inputFiles()), df.columns, list(rules.required), columns)).encode()).hexdigest()


def _curated_state(spark: SparkSession, lake: Lake, table: str) -> str | None:
    """The state that a table's curated files were made from; None if they were never finished."""
    try:
        row = spark.read.schema("estado string").parquet(lake.curated_from(table)).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row and row.estado


def valid_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid patient rows, markers relabelled, repeats kept (nothing written)."""
    df = read_table(spark, tables_dir, PATIENTS)
    PATIENT_RULES.check(df, PATIENTS)
    return PATIENT_RULES.valid(df)


def valid_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid exam rows, result text cleaned, repeats kept (nothing written)."""
    df = read_table(spark, tables_dir, EXAMS)
    EXAM_RULES.check(df, EXAMS)
    return EXAM_RULES.valid(df)


def _curate_one(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    lake = Lake(new_run_dir(spark, f"curate_{table}"))
    raw = {table: read_table(spark, tables_dir, table)}
    hot, rejected = curate_tables(spark, raw, lake)[table]
    return tag_split(hot, rejected)


def curate_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients relabelled and split; hot and rejected tables are written, then read back."""
    return _curate_one(spark, tables_dir, PATIENTS)


def curate_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exams with cleaned results, split; hot and rejected tables are written, then read back."""
    return _curate_one(spark, tables_dir, EXAMS)


def curate_lake_counts(
    spark: SparkSession, raw: Mapping[str, DataFrame], lake: Lake
) -> DataFrame:
    """Curate every raw table and report (tabela, hot, rejeitadas, entrada)."""
    written = curate_tables(spark, raw, lake)
    parts = []
    for name, (hot, rejected) in written.items():
        parts.append(
            hot.agg(F.count(F.lit(1)).alias("hot"))
            .crossJoin(rejected.agg(F.count(F.lit(1)).alias("rejeitadas")))
            .crossJoin(raw[name].agg(F.count(F.lit(1)).alias("entrada")))
            .select(F.lit(name).alias("tabela"), "hot", "rejeitadas", "entrada")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def curate_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate both raw tables into a new lake folder; one row of counts per table."""
    lake = Lake(new_run_dir(spark, "curate_lake"))
    raw = {t: read_table(spark, tables_dir, t) for t in (PATIENTS, EXAMS)}
    return curate_lake_counts(spark, raw, lake)


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and required field, raw rows failing it as NULL or ''."""
    return rule_failures(
        read_table(spark, tables_dir, PATIENTS), PATIENT_RULES, PATIENTS
    ).unionByName(rule_failures(read_table(spark, tables_dir, EXAMS), EXAM_RULES, EXAMS))


def load_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and load date: raw rows, valid rows, distinct rejected rows, exact copies."""
    parts = []
    for name, rules in ((PATIENTS, PATIENT_RULES), (EXAMS, EXAM_RULES)):
        df = read_table(spark, tables_dir, name)
        parts.append(load_quality(df, rules).select(F.lit(name).alias("tabela"), "*"))
    return parts[0].unionByName(parts[1])


def load_quality(df: DataFrame, rules: Rules) -> DataFrame:
    """(DT_CARGA, entrada, hot, rejeitadas, copias) for one raw table.

    One aggregation over distinct raw rows carries everything: each distinct
    raw row knows its copies and its cleaned form; cleaning may merge distinct
    raw rows, so rejected rows are made distinct after cleaning.
    """
    cols = df.columns
    by_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    cleaned = rules.clean(by_row.withColumn("_ok", rules.is_valid_raw()))
    per_day = cleaned.groupBy("DT_CARGA").agg(
        F.sum("_copies").alias("entrada"),
        F.sum(F.when(F.col("_ok"), F.col("_copies")).otherwise(0)).alias("hot"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("copias"),
    )
    rejected = (
        cleaned.where(~F.col("_ok"))
        .select(*cols)
        .distinct()
        .groupBy("DT_CARGA")
        .agg(F.count(F.lit(1)).alias("rejeitadas"))
    )
    return per_day.join(rejected, "DT_CARGA", "left").select(
        "DT_CARGA",
        F.col("entrada").cast("bigint").alias("entrada"),
        F.col("hot").cast("bigint").alias("hot"),
        F.coalesce(F.col("rejeitadas"), F.lit(0)).cast("bigint").alias("rejeitadas"),
        F.col("copias").cast("bigint").alias("copias"),
    )


# Reference SQL for the jobs above, over the raw tables.

CURATE_PATIENTS_SQL = f"""
SELECT *, 'hot' AS situacao FROM ({PATIENTS_CLEAN_SQL}) WHERE {PATIENT_OK}
UNION ALL
SELECT DISTINCT *, 'rejected' AS situacao FROM ({PATIENTS_CLEAN_SQL}) WHERE NOT ({PATIENT_OK})
"""

CURATE_EXAMS_SQL = f"""
SELECT *, 'hot' AS situacao FROM ({EXAMS_CLEAN_SQL}) WHERE {EXAM_OK}
UNION ALL
SELECT DISTINCT *, 'rejected' AS situacao FROM ({EXAMS_CLEAN_SQL}) WHERE NOT ({EXAM_OK})
"""

CURATE_LAKE_SQL = f"""
SELECT 'pacientes' AS tabela,
       (SELECT count(*) FROM ({PATIENTS_CLEAN_SQL}) WHERE {PATIENT_OK}) AS hot,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ({PATIENTS_CLEAN_SQL}) WHERE NOT ({PATIENT_OK}))) AS rejeitadas,
       (SELECT count(*) FROM pacientes) AS entrada
UNION ALL
SELECT 'exames',
       (SELECT count(*) FROM ({EXAMS_CLEAN_SQL}) WHERE {EXAM_OK}),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ({EXAMS_CLEAN_SQL}) WHERE NOT ({EXAM_OK}))),
       (SELECT count(*) FROM exames)
"""

REJECTION_REASONS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'pacientes' AS tabela, '{c}' AS campo, count(*) FILTER (WHERE {c} IS NULL) AS nulos, "
        f"count(*) FILTER (WHERE {c} = '') AS vazios FROM ({PATIENTS_CLEAN_SQL})"
        for c in PATIENT_RULES.required
    ]
    + [
        f"SELECT 'exames', '{c}', count(*) FILTER (WHERE {c} IS NULL), "
        f"count(*) FILTER (WHERE {c} = '') FROM ({EXAMS_CLEAN_SQL})"
        for c in EXAM_RULES.required
    ]
)


def _load_quality_sql(table: str, clean: str, ok: str) -> str:
    return f"""
SELECT '{table}' AS tabela, r.DT_CARGA, r.entrada, coalesce(h.hot, 0) AS hot,
       coalesce(j.rejeitadas, 0) AS rejeitadas, r.entrada - d.distintas AS copias
FROM (SELECT DT_CARGA, count(*) AS entrada FROM {table} GROUP BY DT_CARGA) r
JOIN (SELECT DT_CARGA, count(*) AS distintas FROM (SELECT DISTINCT * FROM {table}) GROUP BY DT_CARGA) d
  ON r.DT_CARGA = d.DT_CARGA
LEFT JOIN (SELECT DT_CARGA, count(*) AS hot FROM ({clean}) WHERE {ok} GROUP BY DT_CARGA) h
  ON r.DT_CARGA = h.DT_CARGA
LEFT JOIN (SELECT DT_CARGA, count(*) AS rejeitadas
           FROM (SELECT DISTINCT * FROM ({clean}) WHERE NOT ({ok})) GROUP BY DT_CARGA) j
  ON r.DT_CARGA = j.DT_CARGA
"""


LOAD_QUALITY_BY_DAY_SQL = (
    _load_quality_sql("pacientes", PATIENTS_CLEAN_SQL, PATIENT_OK)
    + "UNION ALL"
    + _load_quality_sql("exames", EXAMS_CLEAN_SQL, EXAM_OK)
)
