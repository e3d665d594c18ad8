"""Notices of new cases to the health authority, sent as exam loads stream in.

Each batch compares its positive tests with the notices already sent, and writes
the new ones into a folder of its own. A batch that runs again after a stop sees
only the folders of earlier batches and replaces its own, so no notice is sent
twice. When an earlier load turns up late, a correction follows the notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lablake.functions import collection_date
from lablake.plans.clinical import EXAM_RULES, EXAMS, JOIN_KEY
from lablake.plans.cohorts import DATED_EXAMS_SQL, VIRUS_TEST
from lablake.plans.curation import valid_patients
from lablake.plans.layout import Lake
from lablake.plans.patients import PATIENT_LATEST_SNAPSHOT_SQL, latest_rows
from lablake.plans.profiles import outcome
from lablake.streaming.jobs import DRAIN, Trigger
from lablake.streaming.sources import run_available, stored_table
from lablake.workspace import new_run_dir

NOTICES = "case_notices"
NOTICE_COLUMNS = f"{JOIN_KEY} string, DT_CARGA date, dia_coleta date, CD_UF string, correcao boolean"


def sent_notices(spark: SparkSession, lake: Lake) -> DataFrame:
    """All notices and corrections so far; ``lote`` is the batch that sent them."""
    return spark.read.schema(f"{NOTICE_COLUMNS}, lote long").parquet(lake.table(NOTICES))


def _first_known(notices: DataFrame, name: str) -> DataFrame:
    """Each patient's earliest load date, with the earliest collection date of that load."""
    return notices.groupBy(JOIN_KEY).agg(F.min(F.struct("DT_CARGA", "dia_coleta")).alias(name))


def start_case_notifications(exams: DataFrame, patients: DataFrame, lake: Lake, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Send a notice for each patient's first positive virus test in the stream ``exams``.

    ``patients`` holds valid patient rows; a patient missing there is notified without a state.
    """
    path = lake.table(NOTICES)
    # The folder exists from the start, so that the first batch and an empty stream can read it.
    exams.sparkSession.createDataFrame([], NOTICE_COLUMNS).write.mode("ignore").parquet(f"{path}/lote=-1")
    states = latest_rows(patients).select(JOIN_KEY, "CD_UF")
    day = collection_date("DT_COLETA")
    positive = (F.col("DE_ANALITO") == VIRUS_TEST) & (outcome("DE_RESULTADO") == "pos") & day.isNotNull()
    cases = EXAM_RULES.clean(exams.where(EXAM_RULES.is_valid_raw())).where(positive)

    def send(batch: DataFrame, number: int) -> None:
        earlier = sent_notices(batch.sparkSession, lake).where(F.col("lote") < number)
        found = _first_known(batch, "_caso").join(_first_known(earlier, "_enviado"), JOIN_KEY, "left")
        due = found.where(F.col("_enviado").isNull() | (F.col("_caso") < F.col("_enviado"))).join(states, JOIN_KEY, "left")
        notices = due.select(JOIN_KEY, "_caso.*", "CD_UF", F.col("_enviado").isNotNull().alias("correcao"))
        notices.write.mode("overwrite").parquet(f"{path}/lote={number}")

    writer = cases.select(JOIN_KEY, "DT_CARGA", day.alias("dia_coleta")).writeStream.foreachBatch(send)
    return trigger.apply(writer.option("checkpointLocation", lake.table(f"_checkpoints/{NOTICES}"))).start()


def current_notices(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per notified patient, corrections applied, with the days from collection to load."""
    last = F.min(F.struct("DT_CARGA", "dia_coleta", "CD_UF")).alias("_aviso")
    return sent_notices(spark, lake).groupBy(JOIN_KEY).agg(last).select(
        JOIN_KEY, "_aviso.DT_CARGA", "_aviso.dia_coleta", F.datediff("_aviso.DT_CARGA", "_aviso.dia_coleta").alias("atraso"), "_aviso.CD_UF"
    )


def stream_case_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notify every patient's first positive virus test, with the exam table read as a stream."""
    lake = Lake(new_run_dir(spark, "case_notifications"))
    run_available(start_case_notifications(stored_table(spark, tables_dir, EXAMS), valid_patients(spark, tables_dir), lake))
    return current_notices(spark, lake)


# Reference SQL for the job above, over the raw tables.
STREAM_CASE_NOTIFICATIONS_SQL = f"""
WITH p AS (
  SELECT ID_PACIENTE, DT_CARGA, dia FROM ({DATED_EXAMS_SQL})
  WHERE DE_ANALITO = '{VIRUS_TEST}' AND regexp_replace(DE_RESULTADO, '\\.$', '') IN ('detectado', 'reagente', 'positivo')
  QUALIFY row_number() OVER (PARTITION BY ID_PACIENTE ORDER BY DT_CARGA, dia) = 1)
SELECT p.ID_PACIENTE, p.DT_CARGA, p.dia AS dia_coleta, p.DT_CARGA - p.dia AS atraso, s.CD_UF
FROM p LEFT JOIN ({PATIENT_LATEST_SNAPSHOT_SQL}) s ON p.ID_PACIENTE = s.ID_PACIENTE
"""
