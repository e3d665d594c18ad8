"""Patients followed over time, and a patient table that is safe to release.

The control subject holds a tenth of all exam rows, so every job first combines
rows per patient and day (or per marker and day); what is then ordered or joined
for one patient is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lablake.functions import collection_date
from lablake.operators.ranking import spread_positions
from lablake.plans.clinical import JOIN_KEY, MASK_LABEL, YEAR_MASK
from lablake.plans.curation import valid_exams, valid_patients
from lablake.plans.patients import DETAIL_COLUMNS, PATIENT_LATEST_SNAPSHOT_SQL, latest_rows
from lablake.plans.profiles import numeric_values, outcome
from lablake.plans.sql import VALID_EXAMS_SQL, number_sql

VIRUS_TEST = "Coronavírus (SARS-CoV-2)"
INTENSIVE_CARE = "UTI"


def care_episodes(spark: SparkSession, tables_dir: str, gap_days: int = 14) -> DataFrame:
    """Each patient's exams in episodes that end when no exam follows within ``gap_days``."""
    site = F.col("DE_ORIGEM")
    days = (
        valid_exams(spark, tables_dir)
        .select(JOIN_KEY, collection_date("DT_COLETA").alias("dia"), "DE_ORIGEM")
        .where("dia IS NOT NULL")
        .groupBy(JOIN_KEY, "dia", "DE_ORIGEM")
        .agg(F.count("*").alias("n"))
        .groupBy(JOIN_KEY, "dia")
        .agg(F.sum("n").alias("n"), F.collect_set(site).alias("locais"), F.max(site == INTENSIVE_CARE).alias("uti"))
    )
    in_order = Window.partitionBy(JOIN_KEY).orderBy("dia")
    starts = F.coalesce(F.datediff("dia", F.lag("dia").over(in_order)) > gap_days, F.lit(True))
    return (
        days.withColumn("_starts", starts.cast("int"))
        .withColumn("episodio", F.sum("_starts").over(in_order).cast("int"))
        .groupBy(JOIN_KEY, "episodio")
        .agg(
            F.min("dia").alias("inicio"),
            F.max("dia").alias("fim"),
            F.sum("n").alias("exames"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("locais")))).alias("locais"),
            F.datediff(F.min(F.when(F.col("uti"), F.col("dia"))), F.min("dia")).alias("dias_ate_uti"),
        )
    )


def case_dates(spark: SparkSession, tables_dir: str, analyte: str = VIRUS_TEST) -> DataFrame:
    """The date of each patient's first positive result for ``analyte``, as ``caso``."""
    day = collection_date("DT_COLETA")
    positive = (F.col("DE_ANALITO") == analyte) & (outcome("DE_RESULTADO") == "pos") & day.isNotNull()
    return valid_exams(spark, tables_dir).where(positive).groupBy(JOIN_KEY).agg(F.min(day).alias("caso"))


def epidemic_curve_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases per state and calendar day, with their running total and seven-day mean."""
    states = latest_rows(valid_patients(spark, tables_dir)).select(JOIN_KEY, "CD_UF")
    cases = case_dates(spark, tables_dir).join(states, JOIN_KEY).groupBy("CD_UF", "caso").agg(F.count("*").alias("n"))
    by_day = cases.groupBy("CD_UF").agg(
        F.map_from_entries(F.collect_list(F.struct("caso", "n"))).alias("_casos"),
        F.min("caso").alias("_de"),
        F.max("caso").alias("_ate"),
    )
    # One row per state by now, so a window over all of them is small.
    every = Window.partitionBy()
    span = by_day.withColumns({"_de": F.min("_de").over(every), "_ate": F.max("_ate").over(every)})
    days = span.select("CD_UF", "_casos", F.explode(F.sequence("_de", "_ate")).alias("dia"))
    so_far = Window.partitionBy("CD_UF").orderBy("dia")
    counted = days.select("CD_UF", "dia", F.coalesce(F.col("_casos")[F.col("dia")], F.lit(0).cast("long")).alias("casos"))
    return counted.withColumns(
        {"acumulado": F.sum("casos").over(so_far), "media_7d": F.sum("casos").over(so_far.rowsBetween(-6, 0)) / 7}
    )


def marker_course_after_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric markers by week from the patients' first positive virus test; each patient weighs the same."""
    marker = ["DE_ANALITO", "DE_UNIDADE"]
    daily = (
        numeric_values(spark, tables_dir)
        .select(JOIN_KEY, *marker, collection_date("DT_COLETA").alias("dia"), "valor")
        .where("dia IS NOT NULL")
        .groupBy(JOIN_KEY, *marker, "dia")
        .agg(F.sum("valor").alias("soma"), F.count("*").alias("n"))
    )
    week = F.floor(F.datediff("dia", "caso") / 7).cast("int")
    values = (
        daily.join(case_dates(spark, tables_dir), JOIN_KEY)
        .groupBy(JOIN_KEY, *marker, week.alias("semana"))
        .agg((F.sum("soma") / F.sum("n")).alias("valor"))
    )
    # A common marker has a value of nearly every patient in a week, so its median is found over many tasks.
    placed = spread_positions(values, [*marker, "semana"], ["valor", JOIN_KEY], "_at", "_n")
    middle = F.col("_at").between(F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1)
    return placed.groupBy(*marker, "semana").agg(
        F.count("*").alias("pacientes"),
        F.avg("valor").alias("media"),
        F.avg(F.when(middle, F.col("valor"))).alias("mediana"),
    )


def release_patients(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Current patients, masked until every combination of details fits at least ``k`` of them.

    Postcode, city and birth year are masked in turn, each only where a row is
    still too rare. Rows that stay too rare are withheld.
    """
    patients = latest_rows(valid_patients(spark, tables_dir)).drop("DT_CARGA")
    original = [F.col(c).alias(f"_{c}") for c in DETAIL_COLUMNS]
    kinds = patients.groupBy(*DETAIL_COLUMNS).agg(F.count("*").alias("_n")).select("*", *original)
    alike = F.sum("_n").over(Window.partitionBy(*DETAIL_COLUMNS))
    for column, mask in (("CD_CEPREDUZIDO", MASK_LABEL), ("CD_MUNICIPIO", MASK_LABEL), ("AA_NASCIMENTO", YEAR_MASK)):
        kinds = kinds.withColumn("_alike", alike)
        kinds = kinds.withColumn(column, F.when(F.col("_alike") < k, mask).otherwise(F.col(column)))
    kinds = kinds.withColumn("_alike", alike).where(F.col("_alike") >= k)
    rows = patients.select(JOIN_KEY, *[F.col(c).alias(f"_own_{c}") for c in DETAIL_COLUMNS])
    same = F.lit(True)
    for c in DETAIL_COLUMNS:
        same = same & F.col(f"_own_{c}").eqNullSafe(F.col(f"_{c}"))
    return rows.join(kinds, same).select(JOIN_KEY, *DETAIL_COLUMNS)


# Reference SQL for the jobs above, over the raw tables.
_DAY = (
    "CASE WHEN regexp_matches(DT_COLETA, '^[0-9]{2}/[0-9]{2}/[0-9]{4}( ([01][0-9]|2[0-3]):[0-5][0-9])?$') "
    "THEN TRY_CAST(substr(DT_COLETA, 7, 4) || '-' || substr(DT_COLETA, 4, 2) || '-' || substr(DT_COLETA, 1, 2) AS DATE) "
    "WHEN regexp_matches(DT_COLETA, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(DT_COLETA AS DATE) END"
)
DATED_EXAMS_SQL = f"SELECT * FROM (SELECT *, {_DAY} AS dia FROM ({VALID_EXAMS_SQL})) WHERE dia IS NOT NULL"
CASES_SQL = f"""
SELECT ID_PACIENTE, min(dia) AS caso FROM ({DATED_EXAMS_SQL})
WHERE DE_ANALITO = '{VIRUS_TEST}' AND regexp_replace(DE_RESULTADO, '\\.$', '') IN ('detectado', 'reagente', 'positivo')
GROUP BY ID_PACIENTE
"""

CARE_EPISODES_SQL = f"""
WITH d AS (SELECT ID_PACIENTE, DE_ORIGEM, dia FROM ({DATED_EXAMS_SQL})),
s AS (SELECT ID_PACIENTE, dia, coalesce(dia - lag(dia) OVER (PARTITION BY ID_PACIENTE ORDER BY dia) > 14, true) AS novo
      FROM (SELECT DISTINCT ID_PACIENTE, dia FROM d)),
e AS (SELECT ID_PACIENTE, dia, sum(novo::INT) OVER (PARTITION BY ID_PACIENTE ORDER BY dia)::INT AS episodio FROM s)
SELECT ID_PACIENTE, episodio, min(dia) AS inicio, max(dia) AS fim, count(*) AS exames,
       list_sort(list(DISTINCT DE_ORIGEM)) AS locais,
       (min(dia) FILTER (WHERE DE_ORIGEM = 'UTI') - min(dia))::INT AS dias_ate_uti
FROM d JOIN e USING (ID_PACIENTE, dia) GROUP BY ID_PACIENTE, episodio
"""

EPIDEMIC_CURVE_BY_STATE_SQL = f"""
WITH c AS (SELECT CD_UF, caso FROM ({CASES_SQL}) JOIN ({PATIENT_LATEST_SNAPSHOT_SQL}) USING (ID_PACIENTE)),
days AS (SELECT unnest(generate_series(min(caso), max(caso), INTERVAL 1 DAY))::DATE AS dia FROM c),
n AS (SELECT s.CD_UF, days.dia,
             (SELECT count(*) FROM c WHERE c.CD_UF IS NOT DISTINCT FROM s.CD_UF AND c.caso = days.dia) AS casos
      FROM (SELECT DISTINCT CD_UF FROM c) s, days)
SELECT CD_UF, dia, casos, sum(casos) OVER (PARTITION BY CD_UF ORDER BY dia)::BIGINT AS acumulado,
       sum(casos) OVER (PARTITION BY CD_UF ORDER BY dia ROWS 6 PRECEDING) / 7 AS media_7d
FROM n
"""

MARKER_COURSE_AFTER_POSITIVE_SQL = f"""
WITH v AS (
  SELECT ID_PACIENTE, DE_ANALITO, DE_UNIDADE, floor((dia - caso) / 7)::INT AS semana, avg({number_sql('DE_RESULTADO')}) AS valor
  FROM ({DATED_EXAMS_SQL}) JOIN ({CASES_SQL}) USING (ID_PACIENTE)
  WHERE {number_sql('DE_RESULTADO')} IS NOT NULL GROUP BY ALL)
SELECT DE_ANALITO, DE_UNIDADE, semana, count(*) AS pacientes, avg(valor) AS media, median(valor) AS mediana
FROM v GROUP BY DE_ANALITO, DE_UNIDADE, semana
"""

_DETAILS = ", ".join(DETAIL_COLUMNS)
RELEASE_PATIENTS_SQL = f"""
WITH a AS (SELECT *, count(*) OVER (PARTITION BY {_DETAILS}) AS n FROM ({PATIENT_LATEST_SNAPSHOT_SQL})),
b AS (SELECT *, count(*) OVER (PARTITION BY {_DETAILS}) AS n FROM (
      SELECT * EXCLUDE n REPLACE (CASE WHEN n < 10 THEN 'HIDEN' ELSE CD_CEPREDUZIDO END AS CD_CEPREDUZIDO) FROM a)),
c AS (SELECT *, count(*) OVER (PARTITION BY {_DETAILS}) AS n FROM (
      SELECT * EXCLUDE n REPLACE (CASE WHEN n < 10 THEN 'HIDEN' ELSE CD_MUNICIPIO END AS CD_MUNICIPIO) FROM b)),
d AS (SELECT *, count(*) OVER (PARTITION BY {_DETAILS}) AS n FROM (
      SELECT * EXCLUDE n REPLACE (CASE WHEN n < 10 THEN 'AAAA' ELSE AA_NASCIMENTO END AS AA_NASCIMENTO) FROM c))
SELECT ID_PACIENTE, {_DETAILS} FROM d WHERE n >= 10
"""
