"""Service layer: the exam-by-patient mart, the São Paulo extract and their reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lablake.functions import age_from_year, is_qualitative
from lablake.operators.joins import pair_counts, skew_aware_join
from lablake.operators.ranking import position_by, value_counts
from lablake.plans.clinical import (
    AS_OF,
    EXAM_DROPPED,
    EXAMS,
    EXTRACT_STATE,
    JOIN_KEY,
    PARTITION_COLUMNS,
    PATIENT_DROPPED,
    PATIENTS,
)
from lablake.plans.curation import curate_tables, valid_exams, valid_patients
from lablake.plans.layout import Lake
from lablake.plans.sql import MART_SQL, VALID_EXAMS_SQL, VALID_PATIENTS_SQL, mart_sql, qualitative_sql
from lablake.sinks import read_partitioned, write_partitioned, write_table
from lablake.sinks.writers import partitioned_schema
from lablake.sources import read_table
from lablake.workspace import new_run_dir


def enrich(
    exams: DataFrame,
    patients: DataFrame,
    as_of: dt.date = AS_OF,
    hot_key_rows: int = 4_000_000,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join valid exams to valid patients and add the patient's age at ``as_of``.

    Exams without a matching patient are left out; a patient listed twice
    doubles its exams. Load dates and the birth year are dropped. With ``within``,
    only rows that agree in these columns of both sides are joined.
    """
    patients = patients.withColumn("VL_IDADE", age_from_year("AA_NASCIMENTO", as_of)).drop(
        *PATIENT_DROPPED
    )
    exams = exams.drop(*EXAM_DROPPED)
    return skew_aware_join(exams, patients, [*within, JOIN_KEY], hot_key_rows=hot_key_rows)


def as_published(mart: DataFrame) -> DataFrame:
    """The mart as it reads back from its partitioned layout.

    Partition columns move to the end, and '' in them reads back as NULL.
    """
    data = [c for c in mart.columns if c not in PARTITION_COLUMNS]
    return mart.select(
        *data, *[F.nullif(F.col(c), F.lit("")).alias(c) for c in PARTITION_COLUMNS]
    )


def mart_frame(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The mart computed from the raw tables without writing it."""
    return as_published(enrich(valid_exams(spark, tables_dir), valid_patients(spark, tables_dir), as_of))


def state_slice(df: DataFrame, state: str = EXTRACT_STATE) -> DataFrame:
    """Rows whose CD_UF equals ``state`` exactly (case-sensitive, untrimmed, NULL out)."""
    return df.where(F.col("CD_UF") == F.lit(state))


def publish_mart(
    spark: SparkSession,
    exams: DataFrame,
    patients: DataFrame,
    lake: Lake,
    as_of: dt.date = AS_OF,
    extract_files: int | None = None,
    within: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Write the partitioned mart and the São Paulo extract; return both read back.

    The extract is cut from the written mart with a partition filter, so the
    join runs once and the extract scan reads only the SP folders.
    ``extract_files`` fixes the extract's file count (1 for a single file).
    ``within`` names columns that tell several marts apart, which then share the
    folders of their countries and states.
    """
    mart = enrich(exams, patients, as_of, within=within)
    schema: StructType = partitioned_schema(mart.schema, PARTITION_COLUMNS)
    write_partitioned(mart, lake.mart, PARTITION_COLUMNS, find_by=JOIN_KEY, sort_by=within)
    published = read_partitioned(spark, lake.mart, schema)
    write_table(state_slice(published), lake.extract, files=extract_files)
    extract = spark.read.schema(schema).parquet(lake.extract)
    return published, extract


def _published(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    lake = Lake(new_run_dir(spark, "service_mart"))
    raw = {t: read_table(spark, tables_dir, t) for t in (PATIENTS, EXAMS)}
    curated = curate_tables(spark, raw, lake)
    return publish_mart(spark, curated[EXAMS][0], curated[PATIENTS][0], lake)


def service_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate, join and publish the mart (and its extract); return the mart as read back."""
    return _published(spark, tables_dir)[0]


def sp_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the mart and return the São Paulo extract as read back."""
    return _published(spark, tables_dir)[1]


def qualitative_counts(extract: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Qualitative results per analyte, most frequent first (the lake's headline report); one report per ``within``."""
    rows = extract.where(is_qualitative("DE_RESULTADO"))
    return value_counts(rows, "DE_ANALITO", "contagem", "posicao", within=within)


def valid_pair_counts(
    spark: SparkSession,
    tables_dir: str,
    exam_keys=(),
    patient_keys=(),
    exam_filter=None,
    patient_filter=None,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Mart row counts per (patient id, exam keys, patient keys), without building the mart.

    Patient columns are taken as the mart publishes them ('' in CD_PAIS or
    CD_UF reads as NULL) and the age is computed at ``as_of``. Reports that
    only count mart rows or patients group these counts instead of the rows.
    """
    exams = valid_exams(spark, tables_dir)
    patients = valid_patients(spark, tables_dir).withColumn(
        "VL_IDADE", age_from_year("AA_NASCIMENTO", as_of)
    ).select(
        "*", *[F.nullif(F.col(c), F.lit("")).alias(f"_pub_{c}") for c in PARTITION_COLUMNS]
    ).drop(*PARTITION_COLUMNS)
    for c in PARTITION_COLUMNS:
        patients = patients.withColumnRenamed(f"_pub_{c}", c)
    if exam_filter is not None:
        exams = exams.where(exam_filter)
    if patient_filter is not None:
        patients = patients.where(patient_filter)
    return pair_counts(exams, patients, JOIN_KEY, list(exam_keys), list(patient_keys))


def qualitative_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualitative results per analyte among exams of São Paulo patients.

    Exams are counted per (patient, analyte) and SP patient rows per patient
    before the join, so the join moves one row per patient and analyte and a
    patient with a huge share of the exams never lands whole in one task.
    """
    pairs = valid_pair_counts(
        spark,
        tables_dir,
        exam_keys=["DE_ANALITO"],
        exam_filter=is_qualitative("DE_RESULTADO") & F.col("DE_ANALITO").isNotNull(),
        patient_filter=F.col("CD_UF") == F.lit(EXTRACT_STATE),
    )
    counts = pairs.groupBy("DE_ANALITO").agg(F.sum("_pares").alias("contagem"))
    return position_by(counts, [F.desc("contagem"), F.asc("DE_ANALITO")], "posicao")


def qualitative_report_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualitative results per state and analyte, ranked within each state."""
    pairs = valid_pair_counts(
        spark,
        tables_dir,
        exam_keys=["DE_ANALITO"],
        patient_keys=["CD_UF"],
        exam_filter=is_qualitative("DE_RESULTADO") & F.col("DE_ANALITO").isNotNull(),
    )
    counts = pairs.groupBy("CD_UF", "DE_ANALITO").agg(F.sum("_pares").alias("contagem"))
    return position_by(
        counts, [F.desc("contagem"), F.asc("DE_ANALITO")], "posicao", partition_by=["CD_UF"]
    )


def mart_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows and distinct patients per (country, state) partition."""
    pairs = valid_pair_counts(spark, tables_dir, patient_keys=PARTITION_COLUMNS)
    return pairs.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("_pares").alias("linhas"), F.count_distinct(JOIN_KEY).alias("pacientes")
    )


def exams_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows and distinct patients per state and city, masked cities included."""
    pairs = valid_pair_counts(spark, tables_dir, patient_keys=["CD_UF", "CD_MUNICIPIO"])
    return pairs.groupBy("CD_UF", "CD_MUNICIPIO").agg(
        F.sum("_pares").alias("linhas"), F.count_distinct(JOIN_KEY).alias("pacientes")
    )


def service_mart_as_of(
    spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2021, 1, 31)
) -> DataFrame:
    """The mart as it stood with the loads received up to ``cutoff`` (ages at the cutoff)."""
    exams = valid_exams(spark, tables_dir).where(F.col("DT_CARGA") <= F.lit(cutoff))
    patients = valid_patients(spark, tables_dir).where(F.col("DT_CARGA") <= F.lit(cutoff))
    return as_published(enrich(exams, patients, cutoff))


def join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients whose repeated valid rows multiply their exams in the mart."""
    patients = valid_patients(spark, tables_dir)
    per_patient = patients.groupBy(JOIN_KEY).agg(
        F.count(F.lit(1)).alias("linhas_paciente"),
        F.count_distinct(F.struct(*patients.columns)).alias("versoes"),
    ).where(F.col("linhas_paciente") > 1)
    per_exam = valid_exams(spark, tables_dir).groupBy(JOIN_KEY).agg(
        F.count(F.lit(1)).alias("exames")
    )
    return per_patient.join(per_exam, JOIN_KEY, "inner").select(
        JOIN_KEY,
        "linhas_paciente",
        "versoes",
        "exames",
        (F.col("linhas_paciente") * F.col("exames")).alias("linhas_mart"),
        (F.col("linhas_paciente") * F.col("exames") - F.col("exames")).alias("excesso"),
    )


def orphan_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid exams whose id matches no valid patient, and whether the patient was rejected."""
    exams = valid_exams(spark, tables_dir).groupBy(JOIN_KEY).agg(F.count(F.lit(1)).alias("exames"))
    valid_ids = valid_patients(spark, tables_dir).select(JOIN_KEY).distinct()
    raw_ids = (
        read_table(spark, tables_dir, PATIENTS)
        .select(JOIN_KEY)
        .where(F.col(JOIN_KEY).isNotNull())
        .distinct()
        .withColumn("_raw", F.lit(True))
    )
    return (
        exams.join(valid_ids, JOIN_KEY, "left_anti")
        .join(raw_ids, JOIN_KEY, "left")
        .select(
            JOIN_KEY,
            "exames",
            F.when(F.col("_raw"), "paciente_rejeitado").otherwise("paciente_desconhecido").alias("motivo"),
        )
    )


def patients_without_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid patients with no valid exam, with their raw exam rows (0 when none)."""
    patients = valid_patients(spark, tables_dir).groupBy(JOIN_KEY).agg(
        F.count(F.lit(1)).alias("linhas")
    )
    exam_ids = valid_exams(spark, tables_dir).select(JOIN_KEY).distinct()
    raw_exams = (
        read_table(spark, tables_dir, EXAMS)
        .where(F.col(JOIN_KEY).isNotNull())
        .groupBy(JOIN_KEY)
        .agg(F.count(F.lit(1)).alias("exames_brutos"))
    )
    return (
        patients.join(exam_ids, JOIN_KEY, "left_anti")
        .join(raw_exams, JOIN_KEY, "left")
        .select(JOIN_KEY, "linhas", F.coalesce("exames_brutos", F.lit(0)).alias("exames_brutos"))
    )


# Reference SQL for the jobs above, over the raw tables.
SERVICE_MART_SQL = MART_SQL

SP_EXTRACT_SQL = f"SELECT * FROM ({MART_SQL}) WHERE CD_UF = 'SP'"

QUALITATIVE_REPORT_SQL = f"""
SELECT DE_ANALITO, count(*) AS contagem,
       CAST(row_number() OVER (ORDER BY count(*) DESC, DE_ANALITO ASC) AS INTEGER) AS posicao
FROM ({MART_SQL}) WHERE CD_UF = 'SP' AND DE_ANALITO IS NOT NULL AND {qualitative_sql('DE_RESULTADO')}
GROUP BY DE_ANALITO
"""

QUALITATIVE_REPORT_BY_STATE_SQL = f"""
SELECT CD_UF, DE_ANALITO, count(*) AS contagem,
       CAST(row_number() OVER (PARTITION BY CD_UF ORDER BY count(*) DESC, DE_ANALITO ASC) AS INTEGER) AS posicao
FROM ({MART_SQL}) WHERE DE_ANALITO IS NOT NULL AND {qualitative_sql('DE_RESULTADO')}
GROUP BY CD_UF, DE_ANALITO
"""

MART_PARTITION_COUNTS_SQL = f"""
SELECT CD_PAIS, CD_UF, count(*) AS linhas, count(DISTINCT ID_PACIENTE) AS pacientes
FROM ({MART_SQL}) GROUP BY CD_PAIS, CD_UF
"""

EXAMS_PER_CITY_SQL = f"""
SELECT CD_UF, CD_MUNICIPIO, count(*) AS linhas, count(DISTINCT ID_PACIENTE) AS pacientes
FROM ({MART_SQL}) GROUP BY CD_UF, CD_MUNICIPIO
"""

SERVICE_MART_AS_OF_SQL = mart_sql(
    2021,
    f"SELECT * FROM ({VALID_PATIENTS_SQL}) WHERE DT_CARGA <= DATE '2021-01-31'",
    f"SELECT * FROM ({VALID_EXAMS_SQL}) WHERE DT_CARGA <= DATE '2021-01-31'",
)

JOIN_FANOUT_SQL = f"""
WITH p AS (
  SELECT ID_PACIENTE, count(*) AS linhas_paciente,
         count(DISTINCT (IC_SEXO, AA_NASCIMENTO, CD_PAIS, CD_UF, CD_MUNICIPIO, CD_CEPREDUZIDO, DT_CARGA)) AS versoes
  FROM ({VALID_PATIENTS_SQL}) GROUP BY ID_PACIENTE HAVING count(*) > 1),
e AS (SELECT ID_PACIENTE, count(*) AS exames FROM ({VALID_EXAMS_SQL}) GROUP BY ID_PACIENTE)
SELECT p.ID_PACIENTE, linhas_paciente, versoes, exames, linhas_paciente * exames AS linhas_mart,
       linhas_paciente * exames - exames AS excesso
FROM p JOIN e ON p.ID_PACIENTE = e.ID_PACIENTE
"""

ORPHAN_EXAMS_SQL = f"""
SELECT ID_PACIENTE, count(*) AS exames,
       CASE WHEN ID_PACIENTE IN (SELECT ID_PACIENTE FROM pacientes WHERE ID_PACIENTE IS NOT NULL)
            THEN 'paciente_rejeitado' ELSE 'paciente_desconhecido' END AS motivo
FROM ({VALID_EXAMS_SQL})
WHERE ID_PACIENTE NOT IN (SELECT ID_PACIENTE FROM ({VALID_PATIENTS_SQL}))
GROUP BY ID_PACIENTE
"""

PATIENTS_WITHOUT_EXAMS_SQL = f"""
SELECT p.ID_PACIENTE, count(*) AS linhas,
       coalesce((SELECT count(*) FROM exames x WHERE x.ID_PACIENTE = p.ID_PACIENTE), 0) AS exames_brutos
FROM ({VALID_PATIENTS_SQL}) p
WHERE p.ID_PACIENTE NOT IN (SELECT ID_PACIENTE FROM ({VALID_EXAMS_SQL}))
GROUP BY p.ID_PACIENTE
"""
