"""Patient-centric jobs: markers, ages, states, duplicates, current rows and address history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lablake.functions import age_band, age_from_year, collection_date, is_qualitative, relabel
from lablake.operators.history import merge_observations, observations, versions
from lablake.plans.clinical import (
    AS_OF,
    CITY_MASK,
    EXAMS,
    JOIN_KEY,
    MASK_LABEL,
    PATIENTS,
    POSTCODE_MASK,
    YEAR_MASK,
    EXTRACT_STATE,
)
from lablake.plans.curation import valid_exams, valid_patients
from lablake.plans.layout import Lake
from lablake.plans.service import valid_pair_counts
from lablake.plans.sql import MART_SQL, VALID_EXAMS_SQL, VALID_PATIENTS_SQL, age_sql, qualitative_sql
from lablake.sinks import write_table
from lablake.sources import read_table
from lablake.workspace import new_run_dir

DETAIL_COLUMNS = ["IC_SEXO", "AA_NASCIMENTO", "CD_PAIS", "CD_UF", "CD_MUNICIPIO", "CD_CEPREDUZIDO"]
ADDRESS_COLUMNS = ["CD_UF", "CD_MUNICIPIO", "CD_CEPREDUZIDO"]


def marker_relabelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct city and postcode value and its relabelled form."""
    raw = read_table(spark, tables_dir, PATIENTS)
    parts = []
    for column, marker in (("CD_MUNICIPIO", CITY_MASK), ("CD_CEPREDUZIDO", POSTCODE_MASK)):
        values = raw.select(F.col(column).alias("bruto")).distinct()
        parts.append(
            values.select(
                F.lit(column).alias("coluna"), "bruto", relabel("bruto", marker, MASK_LABEL).alias("rotulado")
            )
        )
    return parts[0].unionByName(parts[1])


def birth_year_ages(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each distinct birth-year text and the age it gives at ``as_of``."""
    years = read_table(spark, tables_dir, PATIENTS).select(F.col("AA_NASCIMENTO").alias("bruto")).distinct()
    return years.select("bruto", age_from_year("bruto", as_of).alias("VL_IDADE"))


def patients_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid patient rows and distinct patients per state code as delivered."""
    return valid_patients(spark, tables_dir).groupBy("CD_UF").agg(
        F.count(F.lit(1)).alias("linhas"), F.count_distinct(JOIN_KEY).alias("pacientes")
    )


def masked_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw patient rows per state with masked city, postcode and birth year."""
    return read_table(spark, tables_dir, PATIENTS).groupBy("CD_UF").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(F.col("CD_MUNICIPIO").contains(CITY_MASK)).alias("municipio_mascarado"),
        F.count_if(F.col("CD_CEPREDUZIDO").contains(POSTCODE_MASK)).alias("cep_mascarado"),
        F.count_if(F.col("AA_NASCIMENTO") == YEAR_MASK).alias("ano_mascarado"),
    )


def duplicate_patient_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient ids delivered with conflicting details, and which fields conflict.

    Rows are first collapsed to distinct versions (a map-side combine), so a
    patient delivered many times costs one row per distinct version afterwards.
    """
    raw = read_table(spark, tables_dir, PATIENTS).where(
        F.col(JOIN_KEY).isNotNull() & (F.col(JOIN_KEY) != "")
    )
    by_version = raw.groupBy(JOIN_KEY, *DETAIL_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    per_id = by_version.groupBy(JOIN_KEY).agg(
        F.sum("_rows").alias("linhas"),
        F.count(F.lit(1)).alias("versoes"),
        *[F.count_distinct(F.struct(c)).alias(f"_n_{c}") for c in DETAIL_COLUMNS],
    ).where(F.col("versoes") >= 2)
    names = sorted(DETAIL_COLUMNS)
    campos = F.filter(
        F.array(*[F.when(F.col(f"_n_{c}") > 1, F.lit(c)) for c in names]), lambda x: x.isNotNull()
    )
    return per_id.select(
        JOIN_KEY, F.col("linhas").cast("bigint").alias("linhas"), "versoes", campos.alias("campos")
    )


def latest_rows(patients: DataFrame) -> DataFrame:
    """One row per patient id: the latest load, ties to the smallest details.

    Written as a min over a struct (a declarative aggregate with a map-side
    partial), not a window, so a hot id never lands whole in one task.
    """
    inverted = F.datediff(F.lit(dt.date(9999, 12, 31)), F.col("DT_CARGA"))
    best = patients.groupBy(JOIN_KEY).agg(
        F.min(F.struct(inverted.alias("_inv"), *[F.col(c) for c in DETAIL_COLUMNS], F.col("DT_CARGA"))).alias("_b")
    )
    return best.select(JOIN_KEY, *[F.col(f"_b.{c}").alias(c) for c in DETAIL_COLUMNS], F.col("_b.DT_CARGA").alias("DT_CARGA"))


def patient_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row of every valid patient id."""
    return latest_rows(valid_patients(spark, tables_dir))


def merge_address_loads(spark: SparkSession, loads: DataFrame, lake: Lake) -> DataFrame:
    """Merge valid patient loads into the lake's address history; return the versions.

    The stored state is an append-only table of observations; versions are
    derived from its distinct rows, so re-merging a load changes nothing and a
    late load that lands between two earlier ones still closes and reopens the
    right versions. The versions table is rewritten in full on each merge.
    """
    obs_path = lake.table("patient_address_observations")
    hist_path = lake.table("patient_address_history")
    observations(loads, JOIN_KEY, "DT_CARGA", ADDRESS_COLUMNS).write.mode("append").parquet(obs_path)
    merged = merge_observations(None, spark.read.parquet(obs_path))
    write_table(versions(merged, JOIN_KEY, "DT_CARGA", ADDRESS_COLUMNS), hist_path)
    return spark.read.parquet(hist_path)


def patient_address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every valid patient load into a new history table and return its versions."""
    lake = Lake(new_run_dir(spark, "patient_address_history"))
    return merge_address_loads(spark, valid_patients(spark, tables_dir), lake)


def age_distribution(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Current patients and mart rows per ten-year age band (NULL age its own band)."""
    current = latest_rows(valid_patients(spark, tables_dir))
    people = current.select(age_band(age_from_year("AA_NASCIMENTO", as_of)).alias("faixa")).groupBy(
        "faixa"
    ).agg(F.count(F.lit(1)).alias("pacientes"))
    pairs = valid_pair_counts(
        spark, tables_dir, patient_keys=[age_band(F.col("VL_IDADE")).alias("faixa")], as_of=as_of
    )
    rows = pairs.groupBy("faixa").agg(F.sum("_pares").alias("linhas_mart"))
    joined = people.join(rows, people["faixa"].eqNullSafe(rows["faixa"]), "full")
    return joined.select(
        F.coalesce(people["faixa"], rows["faixa"]).alias("faixa"),
        F.coalesce("pacientes", F.lit(0)).alias("pacientes"),
        F.coalesce("linhas_mart", F.lit(0)).alias("linhas_mart"),
    )


def patient_exam_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last dated collection, distinct days and dated rows per patient in the mart."""
    pairs = valid_pair_counts(
        spark,
        tables_dir,
        exam_keys=[collection_date("DT_COLETA").alias("d")],
        exam_filter=collection_date("DT_COLETA").isNotNull(),
    )
    # One row per (patient, date) after the pre-aggregation, so a patient's
    # group is bounded by the calendar, not by its number of exams.
    return pairs.groupBy(JOIN_KEY).agg(
        F.min("d").alias("primeira"),
        F.max("d").alias("ultima"),
        F.count(F.lit(1)).alias("dias"),
        F.sum("_pares").alias("linhas"),
    )


def history_replay_by_day(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How the mart and the SP report grow as each load date is added.

    Up to a day, a patient has as many mart rows as exam rows times patient
    rows so far. So running counts over a patient's own load dates give each
    day's new rows, without joining exams to patients. An analyte enters the
    report once a patient has both a qualitative exam of it and an SP row.
    """
    exams = valid_exams(spark, tables_dir).where(F.col("DT_CARGA").isNotNull())
    patients = valid_patients(spark, tables_dir).where(F.col("DT_CARGA").isNotNull())
    in_state = F.col("CD_UF") == EXTRACT_STATE
    qualitative = is_qualitative("DE_RESULTADO") & F.col("DE_ANALITO").isNotNull()
    none, one = F.lit(0), F.lit(1)
    flag = lambda c: F.when(c, 1).otherwise(0)
    rows = exams.select(JOIN_KEY, F.col("DT_CARGA").alias("dia"), one.alias("e"), none.alias("p"), flag(qualitative).alias("q"), none.alias("s"))
    rows = rows.union(patients.select(JOIN_KEY, "DT_CARGA", none, one, none, flag(in_state)))
    loads = rows.groupBy(JOIN_KEY, "dia").agg(*[F.sum(c).alias(c) for c in "epqs"])
    # One row per patient and load date, so a window stays as small as the calendar.
    so_far = Window.partitionBy(JOIN_KEY).orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    totals = loads.select("dia", *"epqs", *[F.sum(c).over(so_far).alias(f"{c}_all") for c in "epqs"])
    new = lambda a, b: F.sum(F.expr(f"{a}_all * {b}_all - ({a}_all - {a}) * ({b}_all - {b})"))
    per_day = totals.groupBy("dia").agg(new("e", "p").alias("novas"), new("q", "s").alias("q_novas"))
    first_exam = exams.where(qualitative).groupBy(JOIN_KEY, "DE_ANALITO").agg(F.min("DT_CARGA").alias("de"))
    first_row = patients.where(in_state).groupBy(JOIN_KEY).agg(F.min("DT_CARGA").alias("dp"))
    first_seen = (
        first_exam.join(first_row, JOIN_KEY)
        .groupBy("DE_ANALITO")
        .agg(F.min(F.greatest("de", "dp")).alias("dia"))
        .groupBy("dia")
        .agg(F.count(F.lit(1)).alias("a_novos"))
    )

    days = (
        read_table(spark, tables_dir, PATIENTS).select("DT_CARGA")
        .union(read_table(spark, tables_dir, EXAMS).select("DT_CARGA"))
        .distinct()
        .withColumnRenamed("DT_CARGA", "dia")
    )
    # One row per load date: a calendar-sized table, accumulated in date order.
    daily = days.join(per_day, "dia", "left").join(first_seen, "dia", "left")
    running = Window.orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "dia",
        F.sum(F.coalesce("novas", F.lit(0))).over(running).cast("bigint").alias("linhas_mart"),
        F.sum(F.coalesce("q_novas", F.lit(0))).over(running).cast("bigint").alias("qualitativos_sp"),
        F.sum(F.coalesce("a_novos", F.lit(0))).over(running).cast("bigint").alias("analitos_sp"),
    )


# Reference SQL for the jobs above, over the raw tables.
RELABEL_MASKED_SQL = """
SELECT 'CD_MUNICIPIO' AS coluna, bruto, replace(bruto, 'MMMM', 'HIDEN') AS rotulado
FROM (SELECT DISTINCT CD_MUNICIPIO AS bruto FROM pacientes)
UNION ALL
SELECT 'CD_CEPREDUZIDO', bruto, replace(bruto, 'CCCC', 'HIDEN')
FROM (SELECT DISTINCT CD_CEPREDUZIDO AS bruto FROM pacientes)
"""

AGE_FROM_YEAR_SQL = f"SELECT bruto, {age_sql('bruto', 2024)} AS VL_IDADE FROM (SELECT DISTINCT AA_NASCIMENTO AS bruto FROM pacientes)"

PATIENTS_PER_STATE_SQL = f"""
SELECT CD_UF, count(*) AS linhas, count(DISTINCT ID_PACIENTE) AS pacientes
FROM ({VALID_PATIENTS_SQL}) GROUP BY CD_UF
"""

MASKED_SHARE_BY_STATE_SQL = """
SELECT CD_UF, count(*) AS linhas,
       count(*) FILTER (WHERE contains(CD_MUNICIPIO, 'MMMM')) AS municipio_mascarado,
       count(*) FILTER (WHERE contains(CD_CEPREDUZIDO, 'CCCC')) AS cep_mascarado,
       count(*) FILTER (WHERE AA_NASCIMENTO = 'AAAA') AS ano_mascarado
FROM pacientes GROUP BY CD_UF
"""

DUPLICATE_PATIENT_ROWS_SQL = """
WITH r AS (SELECT * FROM pacientes WHERE ID_PACIENTE IS NOT NULL AND ID_PACIENTE <> ''),
g AS (
  SELECT ID_PACIENTE, count(*) AS linhas,
         count(DISTINCT (IC_SEXO, AA_NASCIMENTO, CD_PAIS, CD_UF, CD_MUNICIPIO, CD_CEPREDUZIDO)) AS versoes,
         count(DISTINCT (AA_NASCIMENTO,)) AS a, count(DISTINCT (CD_CEPREDUZIDO,)) AS b,
         count(DISTINCT (CD_MUNICIPIO,)) AS c, count(DISTINCT (CD_PAIS,)) AS d,
         count(DISTINCT (CD_UF,)) AS e, count(DISTINCT (IC_SEXO,)) AS f
  FROM r GROUP BY ID_PACIENTE)
SELECT ID_PACIENTE, linhas, versoes,
       list_filter([CASE WHEN a > 1 THEN 'AA_NASCIMENTO' END, CASE WHEN b > 1 THEN 'CD_CEPREDUZIDO' END,
                    CASE WHEN c > 1 THEN 'CD_MUNICIPIO' END, CASE WHEN d > 1 THEN 'CD_PAIS' END,
                    CASE WHEN e > 1 THEN 'CD_UF' END, CASE WHEN f > 1 THEN 'IC_SEXO' END], lambda x: x IS NOT NULL) AS campos
FROM g WHERE versoes >= 2
"""

PATIENT_LATEST_SNAPSHOT_SQL = f"""
SELECT ID_PACIENTE, IC_SEXO, AA_NASCIMENTO, CD_PAIS, CD_UF, CD_MUNICIPIO, CD_CEPREDUZIDO, DT_CARGA
FROM ({VALID_PATIENTS_SQL})
QUALIFY row_number() OVER (PARTITION BY ID_PACIENTE ORDER BY DT_CARGA DESC,
    IC_SEXO ASC NULLS FIRST, AA_NASCIMENTO ASC NULLS FIRST, CD_PAIS ASC NULLS FIRST,
    CD_UF ASC NULLS FIRST, CD_MUNICIPIO ASC NULLS FIRST, CD_CEPREDUZIDO ASC NULLS FIRST) = 1
"""

PATIENT_ADDRESS_HISTORY_SQL = f"""
WITH o AS (SELECT DISTINCT ID_PACIENTE, DT_CARGA, CD_UF, CD_MUNICIPIO, CD_CEPREDUZIDO FROM ({VALID_PATIENTS_SQL})),
f AS (
  SELECT *, CASE WHEN lag((CD_UF, CD_MUNICIPIO, CD_CEPREDUZIDO)) OVER w IS NULL
                   OR lag((CD_UF, CD_MUNICIPIO, CD_CEPREDUZIDO)) OVER w IS DISTINCT FROM (CD_UF, CD_MUNICIPIO, CD_CEPREDUZIDO)
                 THEN 1 ELSE 0 END AS novo
  FROM o WINDOW w AS (PARTITION BY ID_PACIENTE ORDER BY DT_CARGA, CD_UF ASC NULLS FIRST,
                      CD_MUNICIPIO ASC NULLS FIRST, CD_CEPREDUZIDO ASC NULLS FIRST)),
v AS (
  SELECT *, CAST(sum(novo) OVER (PARTITION BY ID_PACIENTE ORDER BY DT_CARGA, CD_UF ASC NULLS FIRST,
                 CD_MUNICIPIO ASC NULLS FIRST, CD_CEPREDUZIDO ASC NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS versao
  FROM f)
SELECT ID_PACIENTE, versao, CD_UF, CD_MUNICIPIO, CD_CEPREDUZIDO, DT_CARGA AS valido_de,
       lead(DT_CARGA) OVER (PARTITION BY ID_PACIENTE ORDER BY versao) AS valido_ate
FROM v WHERE novo = 1
"""

PATIENT_EXAM_TIMELINE_SQL = f"""
WITH m AS (
  SELECT ID_PACIENTE,
         CASE WHEN regexp_matches(DT_COLETA, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}( ([01][0-9]|2[0-3]):[0-5][0-9])?$')
              THEN TRY_CAST(substr(DT_COLETA, 7, 4) || '-' || substr(DT_COLETA, 4, 2) || '-' || substr(DT_COLETA, 1, 2) AS DATE)
              WHEN regexp_matches(DT_COLETA, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(DT_COLETA AS DATE) END AS d
  FROM ({MART_SQL}))
SELECT ID_PACIENTE, min(d) AS primeira, max(d) AS ultima, count(DISTINCT d) AS dias, count(*) AS linhas
FROM m WHERE d IS NOT NULL GROUP BY ID_PACIENTE
"""

AGE_DISTRIBUTION_SQL = f"""
WITH cur AS ({PATIENT_LATEST_SNAPSHOT_SQL}),
p AS (SELECT CAST(floor({age_sql('AA_NASCIMENTO', 2024)} / 10) * 10 AS INTEGER) AS faixa, count(*) AS pacientes FROM cur GROUP BY 1),
m AS (SELECT CAST(floor(VL_IDADE / 10) * 10 AS INTEGER) AS faixa, count(*) AS linhas_mart FROM ({MART_SQL}) GROUP BY 1)
SELECT coalesce(p.faixa, m.faixa) AS faixa, coalesce(pacientes, 0) AS pacientes, coalesce(linhas_mart, 0) AS linhas_mart
FROM p FULL OUTER JOIN m ON p.faixa IS NOT DISTINCT FROM m.faixa
"""

HISTORY_REPLAY_BY_DAY_SQL = f"""
WITH p AS ({VALID_PATIENTS_SQL}), e AS ({VALID_EXAMS_SQL}),
days AS (SELECT DT_CARGA AS dia FROM pacientes UNION SELECT DT_CARGA FROM exames),
pairs AS (SELECT greatest(e.DT_CARGA, p.DT_CARGA) AS d, e.DE_ANALITO, e.DE_RESULTADO, p.CD_UF
          FROM e JOIN p ON e.ID_PACIENTE = p.ID_PACIENTE)
SELECT dia,
       (SELECT count(*) FROM pairs WHERE d <= dia) AS linhas_mart,
       (SELECT count(*) FROM pairs WHERE d <= dia AND CD_UF = 'SP' AND DE_ANALITO IS NOT NULL
           AND {qualitative_sql('DE_RESULTADO')}) AS qualitativos_sp,
       (SELECT count(DISTINCT DE_ANALITO) FROM pairs WHERE d <= dia AND CD_UF = 'SP' AND DE_ANALITO IS NOT NULL
           AND {qualitative_sql('DE_RESULTADO')}) AS analitos_sp
FROM days
"""
