"""Clinical studies: time to intensive care, measurement control, and the table behind virus-test analyses.

Every job first combines rows per patient and day, so that what is then joined
or ordered for one patient is bounded by the calendar, also for the control
subject with its tenth of all exam rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lablake.functions import age_band, age_from_year, collection_date
from lablake.plans.clinical import AS_OF, JOIN_KEY
from lablake.plans.cohorts import CASES_SQL, DATED_EXAMS_SQL, INTENSIVE_CARE, VIRUS_TEST, case_dates
from lablake.plans.curation import valid_exams, valid_patients
from lablake.plans.patients import PATIENT_LATEST_SNAPSHOT_SQL, latest_rows
from lablake.plans.profiles import numeric_values, outcome
from lablake.plans.sql import VALID_EXAMS_SQL, age_sql, number_sql

#: Means of the same numbers may differ by rounding; this share of the mean is no deviation.
ROUNDING = 1e-9


def time_to_intensive_care(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Kaplan-Meier curve, per age band, of staying out of intensive care after the first positive virus test.

    A patient who never gets there counts as at risk until the last exam.
    """
    days = (
        valid_exams(spark, tables_dir)
        .select(JOIN_KEY, collection_date("DT_COLETA").alias("dia"), (F.col("DE_ORIGEM") == INTENSIVE_CARE).alias("uti"))
        .where("dia IS NOT NULL")
        .groupBy(JOIN_KEY, "dia")
        .agg(F.max("uti").alias("uti"))
    )
    admitted = F.min(F.when(F.col("uti") & (F.col("dia") >= F.col("caso")), F.col("dia")))
    followed = days.join(case_dates(spark, tables_dir), JOIN_KEY).groupBy(JOIN_KEY, "caso").agg(
        admitted.alias("admissao"), F.max("dia").alias("ultimo")
    )
    bands = latest_rows(valid_patients(spark, tables_dir)).select(
        JOIN_KEY, age_band(age_from_year("AA_NASCIMENTO", as_of)).alias("faixa")
    )
    by_day = (
        followed.join(bands, JOIN_KEY)
        .groupBy("faixa", F.datediff(F.coalesce("admissao", "ultimo"), "caso").alias("dia"))
        .agg(F.count("*").alias("_n"), F.count("admissao").alias("eventos"))
    )
    band = Window.partitionBy("faixa")
    at_risk = by_day.withColumn("em_risco", F.sum("_n").over(band.orderBy(F.desc("dia")))).where("eventos > 0")
    free = F.product(1 - F.col("eventos") / F.col("em_risco")).over(band.orderBy("dia"))
    return at_risk.select("faixa", "dia", "em_risco", "eventos", free.alias("livres"))


def lab_control_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily values of the control subject per marker, with the control rules that each day breaks.

    The control subject is the patient with most valid exam rows. ``1_3s``: over
    three deviations from the mean; ``2_2s``: two days in a row over two
    deviations on one side; ``10_x``: ten days in a row on one side.
    """
    counts = valid_exams(spark, tables_dir).groupBy(F.col(JOIN_KEY).alias("_controle")).agg(F.count("*").alias("_n"))
    subject = counts.orderBy(F.desc("_n"), "_controle").limit(1).select("_controle")
    marker = ["DE_ANALITO", "DE_UNIDADE"]
    daily = (
        numeric_values(spark, tables_dir)
        .withColumn("dia", collection_date("DT_COLETA"))
        .where("dia IS NOT NULL")
        .join(F.broadcast(subject), F.col(JOIN_KEY) == F.col("_controle"))
        .groupBy(*marker, "dia")
        .agg(F.avg("valor").alias("valor"))
    )
    every = Window.partitionBy(*marker)
    in_order = every.orderBy("dia")
    charted = daily.withColumns({"media": F.avg("valor").over(every), "desvio": F.stddev_samp("valor").over(every)})
    off = F.col("valor") - F.col("media")
    charted = charted.withColumn("_off", F.when(F.abs(off) > ROUNDING * F.abs("media"), off).otherwise(0.0))
    charted = charted.withColumns({"_side": F.signum("_off"), "_before": F.lag("_off", 1, 0.0).over(in_order)})
    ten = in_order.rowsBetween(-9, 0)
    two = 2 * F.col("desvio")
    broken = {
        "1_3s": F.abs("_off") > 3 * F.col("desvio"),
        "2_2s": (F.least("_off", "_before") > two) | (F.greatest("_off", "_before") < -two),
        "10_x": (F.count("*").over(ten) == 10) & (F.abs(F.sum("_side").over(ten)) == 10),
    }
    rules = F.array_compact(F.array(*[F.when(test, F.lit(rule)) for rule, test in broken.items()]))
    return charted.select(*marker, "dia", "valor", "media", "desvio", rules.alias("regras"))


def marker_panel(spark: SparkSession, tables_dir: str, window_days: int = 3, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per patient and day with a virus test: its outcome, age, sex and the nearest value of each marker.

    A marker counts if measured at most ``window_days`` before or after; of two
    equally near days the earlier one counts.
    """
    day = collection_date("DT_COLETA")
    tests = (
        valid_exams(spark, tables_dir)
        .where(F.col("DE_ANALITO") == VIRUS_TEST)
        .select(JOIN_KEY, day.alias("dia"), (outcome("DE_RESULTADO") == "pos").alias("positivo"))
        .where("dia IS NOT NULL AND positivo IS NOT NULL")
        .groupBy(JOIN_KEY, "dia")
        .agg(F.max("positivo").alias("positivo"))
    )
    people = latest_rows(valid_patients(spark, tables_dir)).select(
        JOIN_KEY, "IC_SEXO", age_from_year("AA_NASCIMENTO", as_of).alias("VL_IDADE")
    )
    tests = tests.join(people, JOIN_KEY)
    measured = (
        numeric_values(spark, tables_dir)
        .select(JOIN_KEY, "DE_ANALITO", day.alias("_medido"), "valor")
        .where("_medido IS NOT NULL AND DE_ANALITO IS NOT NULL")
        .groupBy(JOIN_KEY, "DE_ANALITO", "_medido")
        .agg(F.avg("valor").alias("valor"))
    )
    # Each test looks up the days around it, so the join has equal keys only.
    steps = F.explode(F.sequence(F.lit(-window_days), F.lit(window_days)))
    around = tests.select(JOIN_KEY, "dia", steps.alias("_passo")).withColumn("_medido", F.date_add("dia", F.col("_passo")))
    nearest = F.min(F.struct(F.abs("_passo").alias("distancia"), "_passo", "valor"))["valor"]
    found = (
        around.join(measured, [JOIN_KEY, "_medido"])
        .groupBy(JOIN_KEY, "dia", "DE_ANALITO")
        .agg(nearest.alias("valor"))
        .groupBy(JOIN_KEY, "dia")
        .agg(F.map_from_entries(F.collect_list(F.struct("DE_ANALITO", "valor"))).alias("_achados"))
    )
    none = F.create_map().cast("map<string,double>")
    return tests.join(found, [JOIN_KEY, "dia"], "left").select(
        JOIN_KEY, "dia", "positivo", "IC_SEXO", "VL_IDADE", F.coalesce("_achados", none).alias("marcadores")
    )


# Reference SQL for the jobs above, over the raw tables.
TIME_TO_INTENSIVE_CARE_SQL = f"""
WITH t AS (
  SELECT ID_PACIENTE, caso, min(dia) FILTER (WHERE DE_ORIGEM = 'UTI' AND dia >= caso) AS admissao, max(dia) AS ultimo
  FROM ({DATED_EXAMS_SQL}) JOIN ({CASES_SQL}) USING (ID_PACIENTE) GROUP BY ALL),
p AS (
  SELECT CAST(floor({age_sql('AA_NASCIMENTO', 2024)} / 10) * 10 AS INTEGER) AS faixa,
         coalesce(admissao, ultimo) - caso AS dia, admissao IS NOT NULL AS evento
  FROM t JOIN ({PATIENT_LATEST_SNAPSHOT_SQL}) USING (ID_PACIENTE)),
r AS (
  SELECT e.faixa, e.dia, count(*) AS em_risco, count(*) FILTER (WHERE p.dia = e.dia AND p.evento) AS eventos
  FROM (SELECT DISTINCT faixa, dia FROM p WHERE evento) e JOIN p ON p.faixa IS NOT DISTINCT FROM e.faixa AND p.dia >= e.dia
  GROUP BY e.faixa, e.dia)
SELECT faixa, dia, em_risco, eventos, product(1 - eventos / em_risco) OVER (PARTITION BY faixa ORDER BY dia) AS livres FROM r
"""

LAB_CONTROL_CHART_SQL = f"""
WITH v AS (
  SELECT DE_ANALITO, DE_UNIDADE, dia, avg({number_sql('DE_RESULTADO')}) AS valor FROM ({DATED_EXAMS_SQL})
  WHERE {number_sql('DE_RESULTADO')} IS NOT NULL AND ID_PACIENTE = (
    SELECT ID_PACIENTE FROM ({VALID_EXAMS_SQL}) GROUP BY ID_PACIENTE ORDER BY count(*) DESC, ID_PACIENTE LIMIT 1)
  GROUP BY ALL),
m AS (SELECT DE_ANALITO, DE_UNIDADE, avg(valor) AS media, stddev_samp(valor) AS desvio FROM v GROUP BY ALL),
d AS (
  SELECT v.*, media, desvio, CASE WHEN abs(valor - media) > 1e-9 * abs(media) THEN valor - media ELSE 0 END AS longe,
         row_number() OVER (PARTITION BY v.DE_ANALITO, v.DE_UNIDADE ORDER BY dia) AS i
  FROM v JOIN m ON v.DE_ANALITO IS NOT DISTINCT FROM m.DE_ANALITO AND v.DE_UNIDADE IS NOT DISTINCT FROM m.DE_UNIDADE)
SELECT a.DE_ANALITO, a.DE_UNIDADE, a.dia, any_value(a.valor) AS valor, any_value(a.media) AS media, any_value(a.desvio) AS desvio,
       list_filter([
         CASE WHEN abs(any_value(a.longe)) > 3 * any_value(a.desvio) THEN '1_3s' END,
         CASE WHEN count(*) FILTER (WHERE a.i - b.i < 2 AND b.longe > 2 * b.desvio) = 2
                OR count(*) FILTER (WHERE a.i - b.i < 2 AND b.longe < -2 * b.desvio) = 2 THEN '2_2s' END,
         CASE WHEN count(*) FILTER (WHERE b.longe > 0) = 10 OR count(*) FILTER (WHERE b.longe < 0) = 10 THEN '10_x' END
       ], lambda x: x IS NOT NULL) AS regras
FROM d a JOIN d b ON a.DE_ANALITO IS NOT DISTINCT FROM b.DE_ANALITO AND a.DE_UNIDADE IS NOT DISTINCT FROM b.DE_UNIDADE
     AND b.i BETWEEN a.i - 9 AND a.i
GROUP BY a.DE_ANALITO, a.DE_UNIDADE, a.dia
"""

MARKER_PANEL_SQL = f"""
WITH d AS (SELECT *, regexp_replace(DE_RESULTADO, '\\.$', '') AS r, {number_sql('DE_RESULTADO')} AS valor FROM ({DATED_EXAMS_SQL})),
t AS (
  SELECT ID_PACIENTE, dia, bool_or(r IN ('detectado', 'reagente', 'positivo')) AS positivo FROM d
  WHERE DE_ANALITO = '{VIRUS_TEST}'
    AND r IN ('detectado', 'reagente', 'positivo', 'não detectado', 'nao detectado', 'não reagente', 'nao reagente', 'negativo')
  GROUP BY ALL),
v AS (
  SELECT t.ID_PACIENTE, t.dia, d.DE_ANALITO, d.dia AS medido, avg(d.valor) AS valor
  FROM t JOIN d ON t.ID_PACIENTE = d.ID_PACIENTE AND abs(t.dia - d.dia) <= 3
  WHERE d.valor IS NOT NULL AND d.DE_ANALITO IS NOT NULL GROUP BY ALL),
n AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY ID_PACIENTE, dia, DE_ANALITO ORDER BY abs(dia - medido), medido) = 1),
m AS (SELECT ID_PACIENTE, dia, map(list(DE_ANALITO), list(valor)) AS marcadores FROM n GROUP BY ALL)
SELECT ID_PACIENTE, t.dia, positivo, IC_SEXO, {age_sql('AA_NASCIMENTO', 2024)} AS VL_IDADE,
       coalesce(marcadores, map([]::VARCHAR[], []::DOUBLE[])) AS marcadores
FROM t JOIN ({PATIENT_LATEST_SNAPSHOT_SQL}) USING (ID_PACIENTE) LEFT JOIN m USING (ID_PACIENTE, dia)
"""
