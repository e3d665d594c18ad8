"""One mart from all deliveries together, and an account of every exam line delivered.

Institutions send an archive again under its old name when they correct it. The
latest readable sending of a name counts and replaces the earlier ones whole, so
no exam counts twice. Each row keeps the id of the delivery it came from through
the raw, curated and mart layers, which lets the account be made from counts per
delivery, without looking at single lines again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lablake.operators.joins import semi_join_keys
from lablake.plans.clinical import AS_OF, EXAMS, MART_COLUMNS, PATIENTS, TABLE_RULES
from lablake.plans.curation import check_rules, curate_tables
from lablake.plans.ingestion import KNOWN_LAYOUTS, ingest_archives
from lablake.plans.layout import Lake
from lablake.plans.patients import latest_rows
from lablake.plans.pipeline import delivered_files, stored_tables
from lablake.plans.service import publish_mart
from lablake.sinks import write_table
from lablake.sources.zip_files import ArchiveFile
from lablake.workspace import new_run_dir

DELIVERY = "ID_ENTREGA"


@dataclass(frozen=True)
class Consolidation:
    """The tables of a consolidated lake, read back.

    ``deliveries`` has each archive's id, the reason for which it was refused
    (``motivo``, else NULL) and whether it counts (``vigente``). ``lines`` are the
    parsed lines of all archives that weren't refused, replaced ones included.
    """

    deliveries: DataFrame
    lines: DataFrame
    exams: DataFrame
    mart: DataFrame


def _judged(spark: SparkSession, archives: Sequence[ArchiveFile], failures: DataFrame) -> DataFrame:
    """Each archive with its reason of refusal, and whether it is the latest accepted one of its name."""
    sent = spark.createDataFrame(
        [(a.origin, a.name, a.received) for a in archives], f"{DELIVERY} long, NM_ARQUIVO string, recebido timestamp"
    )
    sent = sent.join(failures.select(F.col("ID_REMESSA").alias(DELIVERY), "motivo"), DELIVERY, "left")
    accepted = sent.where("motivo IS NULL").groupBy("NM_ARQUIVO")
    latest = accepted.agg(F.max(F.struct("recebido", DELIVERY))[DELIVERY].alias("_latest")).select("_latest")
    return sent.join(latest, F.col(DELIVERY) == F.col("_latest"), "left").select(
        DELIVERY, "motivo", F.col("_latest").isNotNull().alias("vigente")
    )


def consolidate(spark: SparkSession, archives: Sequence[ArchiveFile], lake: Lake, as_of: dt.date = AS_OF) -> Consolidation:
    """Load all ``archives`` into ``lake`` as one state, curate it and publish the mart.

    Raw tables hold the lines of every archive that counts, with the columns that
    their rules know. Exams get the latest details of their patient. Refused
    archives are listed with their reasons and change no table. A raw table
    without rules, also one stored by an earlier run, fails the job before it
    writes anything.
    """
    check_rules(stored_tables(spark, lake), TABLE_RULES)
    landing = ingest_archives(spark, archives, lake, tables=list(TABLE_RULES))
    judged = lake.table("entregas")
    write_table(_judged(spark, archives, landing.failures), judged)
    deliveries = spark.read.parquet(judged)
    counting = deliveries.where("vigente").select(F.col(DELIVERY).alias("ID_REMESSA"))
    lines = semi_join_keys(landing.lines, counting, ["ID_REMESSA"])
    raw = {}
    for table in TABLE_RULES:
        fields = [F.col("valores").getItem(c).alias(c) for c in KNOWN_LAYOUTS[table] if c != "DT_CARGA"]
        rows = lines.where(F.col("tabela") == table).select(*fields, "DT_CARGA", F.col("ID_REMESSA").alias(DELIVERY))
        write_table(rows, lake.raw(table))
        raw[table] = spark.read.parquet(lake.raw(table))
    curated = curate_tables(spark, raw, lake)
    exams, patients = curated[EXAMS][0], latest_rows(curated[PATIENTS][0])
    mart, _ = publish_mart(spark, exams, patients, lake, as_of)
    return Consolidation(deliveries, landing.lines, exams, mart)


def line_account(state: Consolidation) -> DataFrame:
    """What became of each delivery's exam lines: replaced, rejected, without a patient, or published."""

    def per_delivery(rows: DataFrame, id_column: str, name: str) -> DataFrame:
        return rows.groupBy(F.col(id_column).alias(DELIVERY)).agg(F.count("*").alias(name))

    counts = state.deliveries
    for rows, id_column, name in [
        (state.lines.where(F.col("tabela") == EXAMS), "ID_REMESSA", "linhas"),
        (state.exams, DELIVERY, "validas"),
        (state.mart, DELIVERY, "publicadas"),
    ]:
        counts = counts.join(per_delivery(rows, id_column, name), DELIVERY, "left")
    counts = counts.fillna(0, ["linhas", "validas", "publicadas"])
    return counts.select(
        DELIVERY,
        "motivo",
        "linhas",
        F.when(F.col("vigente"), 0).otherwise(F.col("linhas")).alias("substituidas"),
        F.when(F.col("vigente"), F.col("linhas") - F.col("validas")).otherwise(0).alias("rejeitadas"),
        (F.col("validas") - F.col("publicadas")).alias("sem_paciente"),
        "publicadas",
    )


def _consolidated(spark: SparkSession, tables_dir: str, purpose: str) -> Consolidation:
    lake = Lake(new_run_dir(spark, purpose))
    return consolidate(spark, delivered_files(spark, tables_dir, lake), lake)


def consolidated_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart of all deliveries together, with the delivery that each exam came from."""
    return _consolidated(spark, tables_dir, "consolidated_mart").mart.select(DELIVERY, *MART_COLUMNS)


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account for the exam lines of every delivery against the consolidated mart."""
    return line_account(_consolidated(spark, tables_dir, "delivery_reconciliation"))
