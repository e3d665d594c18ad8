"""Profiles of the exam results: spellings, numbers, ranges, positivity, dates and units.

Every job here is one or two aggregations over the raw or valid exam rows.
Counts are partial-then-final hash aggregates, so a hot analyte or patient is
combined on the map side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lablake.functions import (
    age_band,
    collection_date,
    collection_date_format,
    is_qualitative,
    is_result_number,
    normalize_text,
    range_bounds,
    result_number,
)
from lablake.operators.joins import written
from lablake.operators.ranking import position_by, row_copies, value_counts
from lablake.plans.clinical import EXAMS, JOIN_KEY
from lablake.plans.curation import valid_exams
from lablake.plans.service import valid_pair_counts
from lablake.plans.sql import MART_SQL, VALID_EXAMS_SQL, WS, clean_sql, number_sql, qualitative_sql
from lablake.sources import read_table

POSITIVE = ["detectado", "reagente", "positivo"]
NEGATIVE = ["não detectado", "nao detectado", "não reagente", "nao reagente", "negativo"]
RECOLLECT = "nova coleta"


def without_final_dot(c: Column | str) -> Column:
    """Drop one trailing '.' from a cleaned result."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"\.$", "")


def result_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw result text and its cleaned form."""
    raw = read_table(spark, tables_dir, EXAMS).select(F.col("DE_RESULTADO").alias("bruto")).distinct()
    return raw.select("bruto", normalize_text("bruto").alias("limpo"))


def result_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct cleaned result and whether it counts as qualitative text."""
    cleaned = read_table(spark, tables_dir, EXAMS).select(
        normalize_text("DE_RESULTADO").alias("limpo")
    ).distinct()
    return cleaned.select("limpo", is_qualitative("limpo").alias("qualitativo"))


def result_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and patients per (analyte, cleaned result), flagged qualitative or not."""
    return (
        valid_exams(spark, tables_dir)
        .groupBy("DE_ANALITO", "DE_RESULTADO")
        .agg(F.count(F.lit(1)).alias("linhas"), F.count_distinct(JOIN_KEY).alias("pacientes"))
        .withColumn("qualitativo", is_qualitative("DE_RESULTADO"))
    )


def numeric_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid exam rows with a numeric result, with its value in ``valor``."""
    return valid_exams(spark, tables_dir).where(is_result_number("DE_RESULTADO")).withColumn(
        "valor", result_number("DE_RESULTADO")
    )


def numeric_result_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, max, mean and sample deviation of numeric results per analyte and unit."""
    return (
        numeric_values(spark, tables_dir)
        .groupBy("DE_ANALITO", "DE_UNIDADE")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("valor").alias("minimo"),
            F.max("valor").alias("maximo"),
            F.avg("valor").alias("media"),
            F.stddev_samp("valor").alias("desvio"),
        )
    )


def out_of_reference_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric results below, within and above the range printed on each row, per analyte."""
    low, high = range_bounds("DE_VALOR_REFERENCIA")
    rows = numeric_values(spark, tables_dir).select(
        "DE_ANALITO", "valor", low.alias("lo"), high.alias("hi")
    ).where(F.col("lo").isNotNull())
    return rows.groupBy("DE_ANALITO").agg(
        F.count_if(F.col("valor") < F.col("lo")).alias("abaixo"),
        F.count_if((F.col("valor") >= F.col("lo")) & (F.col("valor") <= F.col("hi"))).alias("dentro"),
        F.count_if(F.col("valor") > F.col("hi")).alias("acima"),
    )


def outcome(c: Column | str) -> Column:
    """'pos', 'neg' or NULL for a cleaned result, one trailing '.' ignored."""
    read = {text: "pos" for text in POSITIVE} | {text: "neg" for text in NEGATIVE}
    # Looked up, so that the text is cleaned once and not for every spelling.
    return F.element_at(F.create_map(*[F.lit(x) for pair in read.items() for x in pair]), without_final_dot(c))


def positivity_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative results per analyte and collection day, with the positive rate."""
    rows = valid_exams(spark, tables_dir).select(
        "DE_ANALITO",
        collection_date("DT_COLETA").alias("dia"),
        outcome("DE_RESULTADO").alias("r"),
    ).where(F.col("dia").isNotNull() & F.col("r").isNotNull() & F.col("DE_ANALITO").isNotNull())
    return (
        rows.groupBy("DE_ANALITO", "dia")
        .agg(F.count_if(F.col("r") == "pos").alias("positivos"), F.count_if(F.col("r") == "neg").alias("negativos"))
        .withColumn("taxa", F.col("positivos") / (F.col("positivos") + F.col("negativos")))
    )


def collection_date_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per collection-date format, with the earliest and latest date of each."""
    rows = read_table(spark, tables_dir, EXAMS).select(
        collection_date_format("DT_COLETA").alias("formato"),
        collection_date("DT_COLETA").alias("d"),
    )
    return rows.groupBy("formato").agg(
        F.count(F.lit(1)).alias("linhas"), F.min("d").alias("primeiro"), F.max("d").alias("ultimo")
    )


def exams_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid exams, patients and analytes per collection site."""
    return valid_exams(spark, tables_dir).groupBy("DE_ORIGEM").agg(
        F.count(F.lit(1)).alias("exames"),
        F.count_distinct(JOIN_KEY).alias("pacientes"),
        F.count_distinct("DE_ANALITO").alias("analitos"),
    )


LAG_BANDS = [(None, -1, "<0"), (0, 7, "0-7"), (8, 14, "8-14"), (15, 30, "15-30"),
             (31, 90, "31-90"), (91, 180, "91-180"), (181, None, ">180")]


def lag_band(days: Column) -> Column:
    """Name the band of a delay in days; 'sem_data' when it is NULL."""
    expr = F.when(days.isNull(), "sem_data")
    for lo, hi, name in LAG_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= lo)
        if hi is not None:
            cond = cond & (days <= hi)
        expr = expr.when(cond, name)
    return expr


def load_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows and patients by days between collection and load."""
    raw = read_table(spark, tables_dir, EXAMS)
    days = F.datediff("DT_CARGA", collection_date("DT_COLETA"))
    return raw.select(lag_band(days).alias("faixa"), JOIN_KEY).groupBy("faixa").agg(
        F.count(F.lit(1)).alias("linhas"), F.count_distinct(JOIN_KEY).alias("pacientes")
    )


def unit_usage_by_analyte(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (analyte, unit) as stored, and their share of the analyte's rows."""
    pairs = read_table(spark, tables_dir, EXAMS).groupBy("DE_ANALITO", "DE_UNIDADE").agg(
        F.count(F.lit(1)).alias("linhas")
    )
    totals = pairs.groupBy(F.col("DE_ANALITO").alias("_analito")).agg(F.sum("linhas").alias("_total"))
    # Both sides are per-analyte aggregates; NULL analyte joins to its own total.
    return pairs.join(totals, pairs["DE_ANALITO"].eqNullSafe(totals["_analito"])).select(
        "DE_ANALITO", "DE_UNIDADE", "linhas", (F.col("linhas") / F.col("_total")).alias("parcela")
    )


def exams_per_patient_top(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` patients with most valid exam rows (a top-k report)."""
    per_patient = valid_exams(spark, tables_dir).groupBy(JOIN_KEY).agg(
        F.count(F.lit(1)).alias("exames"),
        F.count_distinct("DT_COLETA").alias("dias"),
        F.count_distinct("DE_ANALITO").alias("analitos"),
    )
    order = [F.desc("exames"), F.asc(JOIN_KEY)]
    return position_by(per_patient.orderBy(*order).limit(top), order, "posicao")


def analyte_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows and patients per analyte, most frequent first."""
    return value_counts(
        valid_exams(spark, tables_dir), "DE_ANALITO", "contagem", "posicao",
        extra=[F.count_distinct(JOIN_KEY).alias("pacientes")],
    ).select("DE_ANALITO", "contagem", "pacientes", "posicao")


def recollection_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of results asking for a new sample, per analyte and site."""
    return (
        valid_exams(spark, tables_dir)
        .groupBy("DE_ANALITO", "DE_ORIGEM")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_if(without_final_dot("DE_RESULTADO") == RECOLLECT).alias("recoletas"),
        )
        .withColumn("taxa", F.col("recoletas") / F.col("linhas"))
    )


def exam_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exams, analytes, units and ranges as delivered, with usage and load span."""
    return valid_exams(spark, tables_dir).groupBy(
        "DE_EXAME", "DE_ANALITO", "DE_UNIDADE", "DE_VALOR_REFERENCIA"
    ).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct(JOIN_KEY).alias("pacientes"),
        F.min("DT_CARGA").alias("primeira_carga"),
        F.max("DT_CARGA").alias("ultima_carga"),
    )


def exam_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw exam rows delivered more than once, with their number of copies."""
    raw = read_table(spark, tables_dir, EXAMS)
    return row_copies(raw, "copias").where(F.col("copias") > 1)


def qualitative_share_by_analyte(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualitative, numeric and other results per analyte in the mart (counted, not joined row by row)."""
    pairs = valid_pair_counts(
        spark,
        tables_dir,
        exam_keys=[
            "DE_ANALITO",
            is_qualitative("DE_RESULTADO").alias("_q"),
            is_result_number("DE_RESULTADO").alias("_num"),
        ],
    )
    counts = pairs.groupBy("DE_ANALITO").agg(
        F.sum("_pares").alias("linhas"),
        F.sum(F.when(F.col("_q"), F.col("_pares")).otherwise(0)).alias("qualitativos"),
        F.sum(F.when(F.col("_num"), F.col("_pares")).otherwise(0)).alias("numericos"),
    )
    return counts.select(
        "DE_ANALITO", "linhas", "qualitativos", "numericos",
        (F.col("linhas") - F.col("qualitativos") - F.col("numericos")).alias("outros"),
        (F.col("qualitativos") / F.col("linhas")).alias("parcela_qualitativa"),
    )


def result_turnaround_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw exam rows that were loaded far later than is usual for their collection site.

    Far is more than three interquartile ranges above the site's third quartile.
    """
    raw = read_table(spark, tables_dir, EXAMS)
    late = raw.withColumn("atraso", F.datediff("DT_CARGA", collection_date("DT_COLETA"))).where("atraso IS NOT NULL")
    # The quartiles are taken from counts of whole days, so a site's size does not matter.
    quartile = lambda q: F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY atraso)").cast("int")
    usual = late.groupBy(F.col("DE_ORIGEM").alias("_site")).agg(
        quartile(0.25).alias("_q25"), quartile(0.5).alias("atraso_usual"), quartile(0.75).alias("_q75")
    )
    usual = usual.select("_site", "atraso_usual", (F.col("_q75") + 3 * (F.col("_q75") - F.col("_q25"))).alias("limite"))
    # One row a site: known to be small, it goes to the exams, and no site's exams are gathered in one task.
    return (
        late.join(written(usual, "usual-lags"), F.col("DE_ORIGEM").eqNullSafe(F.col("_site")))
        .where(F.col("atraso") > F.col("limite"))
        .select(*raw.columns, "atraso", "atraso_usual", "limite")
    )


# Reference SQL for the jobs above, over the raw tables.
NUMBER = number_sql("DE_RESULTADO")

RESULT_CLEANING_SQL = f"SELECT bruto, {clean_sql('bruto')} AS limpo FROM (SELECT DISTINCT DE_RESULTADO AS bruto FROM exames)"

RESULT_CLASSES_SQL = f"""
SELECT limpo, {qualitative_sql('limpo')} AS qualitativo
FROM (SELECT DISTINCT {clean_sql('DE_RESULTADO')} AS limpo FROM exames)
"""

RESULT_VALUE_PROFILE_SQL = f"""
SELECT DE_ANALITO, DE_RESULTADO, count(*) AS linhas, count(DISTINCT ID_PACIENTE) AS pacientes,
       {qualitative_sql('DE_RESULTADO')} AS qualitativo
FROM ({VALID_EXAMS_SQL}) GROUP BY DE_ANALITO, DE_RESULTADO
"""

NUMERIC_RESULT_STATS_SQL = f"""
SELECT DE_ANALITO, DE_UNIDADE, count(*) AS n, min(v) AS minimo, max(v) AS maximo, avg(v) AS media,
       stddev_samp(v) AS desvio
FROM (SELECT *, {NUMBER} AS v FROM ({VALID_EXAMS_SQL})) WHERE v IS NOT NULL
GROUP BY DE_ANALITO, DE_UNIDADE
"""

POSITIVITY_BY_DAY_SQL = f"""
WITH r AS (
  SELECT DE_ANALITO,
         CASE WHEN regexp_matches(DT_COLETA, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}( ([01][0-9]|2[0-3]):[0-5][0-9])?$')
              THEN TRY_CAST(substr(DT_COLETA, 7, 4) || '-' || substr(DT_COLETA, 4, 2) || '-' || substr(DT_COLETA, 1, 2) AS DATE)
              WHEN regexp_matches(DT_COLETA, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(DT_COLETA AS DATE) END AS dia,
         regexp_replace(DE_RESULTADO, '\\.$', '') AS t
  FROM ({VALID_EXAMS_SQL}))
SELECT DE_ANALITO, dia,
       count(*) FILTER (WHERE t IN ('detectado', 'reagente', 'positivo')) AS positivos,
       count(*) FILTER (WHERE t IN ('não detectado', 'nao detectado', 'não reagente', 'nao reagente', 'negativo')) AS negativos,
       positivos / (positivos + negativos) AS taxa
FROM r
WHERE dia IS NOT NULL AND DE_ANALITO IS NOT NULL
  AND t IN ('detectado', 'reagente', 'positivo', 'não detectado', 'nao detectado', 'não reagente', 'nao reagente', 'negativo')
GROUP BY DE_ANALITO, dia
"""

EXAMS_PER_SITE_SQL = f"""
SELECT DE_ORIGEM, count(*) AS exames, count(DISTINCT ID_PACIENTE) AS pacientes,
       count(DISTINCT DE_ANALITO) AS analitos
FROM ({VALID_EXAMS_SQL}) GROUP BY DE_ORIGEM
"""

UNIT_USAGE_BY_ANALYTE_SQL = """
SELECT DE_ANALITO, DE_UNIDADE, count(*) AS linhas,
       count(*) / sum(count(*)) OVER (PARTITION BY DE_ANALITO) AS parcela
FROM exames GROUP BY DE_ANALITO, DE_UNIDADE
"""

EXAMS_PER_PATIENT_TOP_SQL = f"""
SELECT ID_PACIENTE, count(*) AS exames, count(DISTINCT DT_COLETA) AS dias,
       count(DISTINCT DE_ANALITO) AS analitos,
       CAST(row_number() OVER (ORDER BY count(*) DESC, ID_PACIENTE) AS INTEGER) AS posicao
FROM ({VALID_EXAMS_SQL}) GROUP BY ID_PACIENTE
QUALIFY posicao <= 100
"""

ANALYTE_VALUE_COUNTS_SQL = f"""
SELECT DE_ANALITO, count(*) AS contagem, count(DISTINCT ID_PACIENTE) AS pacientes,
       CAST(row_number() OVER (ORDER BY count(*) DESC, DE_ANALITO) AS INTEGER) AS posicao
FROM ({VALID_EXAMS_SQL}) WHERE DE_ANALITO IS NOT NULL GROUP BY DE_ANALITO
"""

RECOLLECTION_RATE_SQL = f"""
SELECT DE_ANALITO, DE_ORIGEM, count(*) AS linhas,
       count(*) FILTER (WHERE regexp_replace(DE_RESULTADO, '\\.$', '') = 'nova coleta') AS recoletas,
       recoletas / linhas AS taxa
FROM ({VALID_EXAMS_SQL}) GROUP BY DE_ANALITO, DE_ORIGEM
"""

EXAM_CATALOG_SQL = f"""
SELECT DE_EXAME, DE_ANALITO, DE_UNIDADE, DE_VALOR_REFERENCIA, count(*) AS linhas,
       count(DISTINCT ID_PACIENTE) AS pacientes, min(DT_CARGA) AS primeira_carga, max(DT_CARGA) AS ultima_carga
FROM ({VALID_EXAMS_SQL}) GROUP BY ALL
"""

EXAM_DEDUP_SQL = "SELECT *, count(*) AS copias FROM exames GROUP BY ALL HAVING count(*) > 1"

QUALITATIVE_SHARE_BY_ANALYTE_SQL = f"""
SELECT DE_ANALITO, count(*) AS linhas,
       count(*) FILTER (WHERE {qualitative_sql('DE_RESULTADO')}) AS qualitativos,
       count(*) FILTER (WHERE {NUMBER} IS NOT NULL) AS numericos,
       linhas - qualitativos - numericos AS outros,
       qualitativos / linhas AS parcela_qualitativa
FROM ({MART_SQL}) GROUP BY DE_ANALITO
"""

_DMY_DATE = (
    "CASE WHEN regexp_matches(DT_COLETA, '^[0-9]{2}/[0-9]{2}/[0-9]{4}( ([01][0-9]|2[0-3]):[0-5][0-9])?$') "
    "THEN TRY_CAST(substr(DT_COLETA, 7, 4) || '-' || substr(DT_COLETA, 4, 2) || '-' || substr(DT_COLETA, 1, 2) AS DATE) "
    "WHEN regexp_matches(DT_COLETA, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(DT_COLETA AS DATE) END"
)

COLLECTION_DATE_QUALITY_SQL = f"""
WITH r AS (
  SELECT {_DMY_DATE} AS d,
         CASE WHEN DT_COLETA IS NULL THEN 'nulo' WHEN DT_COLETA = '' THEN 'vazio'
              WHEN regexp_matches(DT_COLETA, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') AND {_DMY_DATE} IS NOT NULL THEN 'dd/mm/yyyy'
              WHEN regexp_matches(DT_COLETA, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} ([01][0-9]|2[0-3]):[0-5][0-9]$') AND {_DMY_DATE} IS NOT NULL THEN 'dd/mm/yyyy HH:MM'
              WHEN regexp_matches(DT_COLETA, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND {_DMY_DATE} IS NOT NULL THEN 'yyyy-mm-dd'
              ELSE 'invalido' END AS formato
  FROM exames)
SELECT formato, count(*) AS linhas, min(d) AS primeiro, max(d) AS ultimo FROM r GROUP BY formato
"""

LOAD_LAG_PROFILE_SQL = f"""
WITH r AS (SELECT ID_PACIENTE, DT_CARGA - {_DMY_DATE} AS a FROM exames)
SELECT CASE WHEN a IS NULL THEN 'sem_data' WHEN a < 0 THEN '<0' WHEN a <= 7 THEN '0-7'
            WHEN a <= 14 THEN '8-14' WHEN a <= 30 THEN '15-30' WHEN a <= 90 THEN '31-90'
            WHEN a <= 180 THEN '91-180' ELSE '>180' END AS faixa,
       count(*) AS linhas, count(DISTINCT ID_PACIENTE) AS pacientes
FROM r GROUP BY faixa
"""


def _range_number_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^[0-9]+([,.][0-9]+)?$') THEN {number_sql(c)} "
        f"WHEN regexp_matches({c}, '^[0-9]+(\\.[0-9]{{3}})+(,[0-9]+)?$') "
        f"THEN CAST(replace(replace({c}, '.', ''), ',', '.') AS DOUBLE) END"
    )

OUT_OF_REFERENCE_RANGE_SQL = f"""
WITH t AS (
  SELECT DE_ANALITO, {NUMBER} AS v,
         regexp_extract(regexp_replace(DE_VALOR_REFERENCIA, '^[{WS}]+|[{WS}]+$', '', 'g'), '^([0-9.,]+) a ([0-9.,]+)$', 1) AS a,
         regexp_extract(regexp_replace(DE_VALOR_REFERENCIA, '^[{WS}]+|[{WS}]+$', '', 'g'), '^([0-9.,]+) a ([0-9.,]+)$', 2) AS b
  FROM ({VALID_EXAMS_SQL})),
r AS (SELECT DE_ANALITO, v, {_range_number_sql('a')} AS lo, {_range_number_sql('b')} AS hi FROM t)
SELECT DE_ANALITO, count(*) FILTER (WHERE v < lo) AS abaixo,
       count(*) FILTER (WHERE v >= lo AND v <= hi) AS dentro,
       count(*) FILTER (WHERE v > hi) AS acima
FROM r WHERE v IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL GROUP BY DE_ANALITO
"""


def positivity_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative mart results per analyte and ten-year age band of the patient.

    Counted from per-patient aggregates (exams per patient and outcome, patient
    rows per band), so no exam row is joined to a patient row.
    """
    pairs = valid_pair_counts(
        spark,
        tables_dir,
        exam_keys=["DE_ANALITO", outcome("DE_RESULTADO").alias("r")],
        patient_keys=[age_band(F.col("VL_IDADE")).alias("faixa")],
        exam_filter=outcome("DE_RESULTADO").isNotNull() & F.col("DE_ANALITO").isNotNull(),
    )
    return (
        pairs.groupBy("DE_ANALITO", "faixa")
        .agg(
            F.sum(F.when(F.col("r") == "pos", F.col("_pares")).otherwise(0)).alias("positivos"),
            F.sum(F.when(F.col("r") == "neg", F.col("_pares")).otherwise(0)).alias("negativos"),
        )
        .withColumn("taxa", F.col("positivos") / (F.col("positivos") + F.col("negativos")))
    )


def load_delay_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from collection to load per collection site and analyte, over valid dated rows."""
    rows = valid_exams(spark, tables_dir).select(
        "DE_ORIGEM", "DE_ANALITO", F.datediff("DT_CARGA", collection_date("DT_COLETA")).alias("atraso")
    ).where(F.col("atraso").isNotNull())
    return rows.groupBy("DE_ORIGEM", "DE_ANALITO").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.avg("atraso").alias("media_dias"),
        F.max("atraso").alias("max_dias"),
        F.count_if(F.col("atraso") > 30).alias("acima_30_dias"),
    )


POSITIVITY_BY_AGE_BAND_SQL = f"""
WITH m AS (
  SELECT DE_ANALITO, CAST(floor(VL_IDADE / 10) * 10 AS INTEGER) AS faixa,
         CASE WHEN regexp_replace(DE_RESULTADO, '\\.$', '') IN ('detectado', 'reagente', 'positivo') THEN 'pos'
              WHEN regexp_replace(DE_RESULTADO, '\\.$', '') IN ('não detectado', 'nao detectado', 'não reagente', 'nao reagente', 'negativo') THEN 'neg' END AS r
  FROM ({MART_SQL}))
SELECT DE_ANALITO, faixa, count(*) FILTER (WHERE r = 'pos') AS positivos, count(*) FILTER (WHERE r = 'neg') AS negativos,
       positivos / (positivos + negativos) AS taxa
FROM m WHERE r IS NOT NULL AND DE_ANALITO IS NOT NULL GROUP BY DE_ANALITO, faixa
"""

LOAD_DELAY_BY_SITE_SQL = f"""
WITH r AS (SELECT DE_ORIGEM, DE_ANALITO, DT_CARGA - {_DMY_DATE} AS a FROM ({VALID_EXAMS_SQL}))
SELECT DE_ORIGEM, DE_ANALITO, count(*) AS linhas, avg(a) AS media_dias, max(a) AS max_dias,
       count(*) FILTER (WHERE a > 30) AS acima_30_dias
FROM r WHERE a IS NOT NULL GROUP BY DE_ORIGEM, DE_ANALITO
"""


def conversions_by_analyte(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients whose results for an analyte turn from negative to positive, or back.

    Per (patient, analyte): earliest and latest dated negative and positive
    results. A conversion is a positive collected after some negative; a
    reversion is a negative collected after some positive. One aggregate per
    (patient, analyte), then one per analyte - no per-patient ordering.
    """
    rows = valid_exams(spark, tables_dir).select(
        JOIN_KEY, "DE_ANALITO", collection_date("DT_COLETA").alias("d"), outcome("DE_RESULTADO").alias("r")
    ).where(F.col("d").isNotNull() & F.col("r").isNotNull() & F.col("DE_ANALITO").isNotNull())
    per_patient = rows.groupBy(JOIN_KEY, "DE_ANALITO").agg(
        F.min(F.when(F.col("r") == "neg", F.col("d"))).alias("neg_min"),
        F.max(F.when(F.col("r") == "neg", F.col("d"))).alias("neg_max"),
        F.min(F.when(F.col("r") == "pos", F.col("d"))).alias("pos_min"),
        F.max(F.when(F.col("r") == "pos", F.col("d"))).alias("pos_max"),
    )
    return per_patient.groupBy("DE_ANALITO").agg(
        F.count(F.lit(1)).alias("pacientes"),
        F.count_if(F.col("neg_min").isNotNull() & F.col("pos_min").isNotNull()).alias("com_ambos"),
        F.count_if(F.col("pos_max") > F.col("neg_min")).alias("conversoes"),
        F.count_if(F.col("neg_max") > F.col("pos_min")).alias("reversoes"),
    )


CONVERSIONS_BY_ANALYTE_SQL = f"""
WITH r AS (
  SELECT ID_PACIENTE, DE_ANALITO, {_DMY_DATE} AS d,
         CASE WHEN regexp_replace(DE_RESULTADO, '\\.$', '') IN ('detectado', 'reagente', 'positivo') THEN 'pos'
              WHEN regexp_replace(DE_RESULTADO, '\\.$', '') IN ('não detectado', 'nao detectado', 'não reagente', 'nao reagente', 'negativo') THEN 'neg' END AS o
  FROM ({VALID_EXAMS_SQL})),
p AS (
  SELECT ID_PACIENTE, DE_ANALITO,
         min(d) FILTER (WHERE o = 'neg') AS neg_min, max(d) FILTER (WHERE o = 'neg') AS neg_max,
         min(d) FILTER (WHERE o = 'pos') AS pos_min, max(d) FILTER (WHERE o = 'pos') AS pos_max
  FROM r WHERE d IS NOT NULL AND o IS NOT NULL AND DE_ANALITO IS NOT NULL GROUP BY ALL)
SELECT DE_ANALITO, count(*) AS pacientes,
       count(*) FILTER (WHERE neg_min IS NOT NULL AND pos_min IS NOT NULL) AS com_ambos,
       count(*) FILTER (WHERE pos_max > neg_min) AS conversoes,
       count(*) FILTER (WHERE neg_max > pos_min) AS reversoes
FROM p GROUP BY DE_ANALITO
"""


def reference_range_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference ranges of each analyte in order of first load, flagging overlapping use.

    Per (analyte, range as delivered): rows and first/last load date. Ranges
    are numbered by first load (ties by range text); a range is ``sobreposta``
    when it starts on or before the latest end of the analyte's earlier ranges,
    i.e. two ranges were delivered side by side rather than one replacing the
    other. The window runs over one row per distinct range, a catalogue-sized
    group, and compares with a running maximum instead of pairing ranges.
    """
    ranges = valid_exams(spark, tables_dir).groupBy("DE_ANALITO", "DE_VALOR_REFERENCIA").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.min("DT_CARGA").alias("primeira_carga"),
        F.max("DT_CARGA").alias("ultima_carga"),
    )
    order = Window.partitionBy("DE_ANALITO").orderBy(
        F.asc("primeira_carga"), F.asc_nulls_first("DE_VALOR_REFERENCIA")
    )
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    return ranges.select(
        "DE_ANALITO",
        "DE_VALOR_REFERENCIA",
        "linhas",
        "primeira_carga",
        "ultima_carga",
        F.row_number().over(order).alias("ordem"),
        F.coalesce(F.col("primeira_carga") <= F.max("ultima_carga").over(earlier), F.lit(False)).alias("sobreposta"),
    )


REFERENCE_RANGE_CHANGES_SQL = f"""
WITH r AS (
  SELECT DE_ANALITO, DE_VALOR_REFERENCIA, count(*) AS linhas, min(DT_CARGA) AS primeira_carga,
         max(DT_CARGA) AS ultima_carga
  FROM ({VALID_EXAMS_SQL}) GROUP BY ALL)
SELECT DE_ANALITO, DE_VALOR_REFERENCIA, linhas, primeira_carga, ultima_carga,
       CAST(row_number() OVER w AS INTEGER) AS ordem,
       coalesce(primeira_carga <= max(ultima_carga) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS sobreposta
FROM r
WINDOW w AS (PARTITION BY DE_ANALITO ORDER BY primeira_carga, DE_VALOR_REFERENCIA ASC NULLS FIRST)
"""

RESULT_TURNAROUND_OUTLIERS_SQL = f"""
WITH r AS (SELECT * FROM (SELECT *, DT_CARGA - {_DMY_DATE} AS atraso FROM exames) WHERE atraso IS NOT NULL),
q AS (SELECT DE_ORIGEM AS site, quantile_disc(atraso, [0.25, 0.5, 0.75]) AS q FROM r GROUP BY DE_ORIGEM)
SELECT r.*, q[2] AS atraso_usual, q[3] + 3 * (q[3] - q[1]) AS limite
FROM r JOIN q ON DE_ORIGEM IS NOT DISTINCT FROM site WHERE atraso > q[3] + 3 * (q[3] - q[1])
"""
