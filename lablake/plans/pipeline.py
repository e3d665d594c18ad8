"""The whole lake in one call: archives to raw, curated, service and the report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lablake.operators.joins import written
from lablake.plans.clinical import AS_OF, EXAMS, PATIENTS, TABLE_RULES
from lablake.plans.curation import check_rules, curate_tables
from lablake.plans.ingestion import ARCHIVES, DELIVERIES, LOAD, Landing, ingest_archives
from lablake.plans.layout import Lake
from lablake.plans.service import publish_mart, qualitative_counts
from lablake.sinks import write_table
from lablake.sources import read_table
from lablake.sources.archives import put_archives
from lablake.sources.zip_files import ArchiveFile
from lablake.workspace import new_run_dir

#: Tells apart the marts, extracts and reports of several runs.
RUN = "execucao"


def stored_tables(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """The raw tables in the lake, whichever run wrote them and whether or not they have rules."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{lake.root}/raw")
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = sorted(f.getPath().getName() for f in store.listStatus(path) if f.isDirectory()) if store.exists(path) else []
    return {name: spark.read.parquet(f"{lake.root}/raw/{name}") for name in names}


def _serve(
    spark: SparkSession, curated: dict[str, tuple[DataFrame, DataFrame]], lake: Lake, as_of: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Publish mart, extract and report from the curated tables; return mart and report read back."""
    mart, extract = publish_mart(spark, curated[EXAMS][0], curated[PATIENTS][0], lake, as_of)
    report_path = lake.table("service/relatorio_qualitativo")
    write_table(qualitative_counts(extract), report_path)
    return mart, spark.read.parquet(report_path)


def archive_file(path: str, origin: int = 1, received: dt.datetime | None = None) -> ArchiveFile:
    """An archive at a path, named after its file and taken to arrive now unless told otherwise."""
    return ArchiveFile(origin, path.rsplit("/", 1)[-1], received or dt.datetime.now(dt.timezone.utc), path)


def run_lake(
    spark: SparkSession, archives: DataFrame | Sequence[ArchiveFile] | str, lake: Lake, as_of: dt.date = AS_OF
) -> DataFrame:
    """Ingest ``archives`` into ``lake``, curate, publish the mart and write the report.

    ``archives`` may be the path of one archive, a list of archive files, or a
    table that holds archives (see :func:`lablake.plans.ingestion.ingest_archives`).

    Stages run in order and the first failure propagates to the caller:
    ingestion (history before raw), curation (every raw table must have rules,
    checked before any write), the mart and extract, then the report, which is
    written to ``<lake>/service/relatorio_qualitativo`` and returned read back.
    A table that this delivery lacks is taken as an earlier run stored it; one
    without rules fails the run, whichever delivery brought it.
    """
    if isinstance(archives, str):
        archives = [archive_file(archives)]
    raw = stored_tables(spark, lake) | ingest_archives(spark, archives, lake).raw_tables
    check_rules(raw, TABLE_RULES)
    missing = [t for t in (PATIENTS, EXAMS) if t not in raw]
    if missing:
        raise ValueError(f"raw table(s) never written by any successful load: {', '.join(missing)}")
    return _serve(spark, curate_tables(spark, raw, lake, only_changed=True), lake, as_of)[1]


@dataclass(frozen=True)
class LakeState:
    """Valid rows, mart rows and reported results in a lake; 0 for what isn't built yet."""

    pacientes: int = 0
    exames: int = 0
    linhas_mart: int = 0
    qualitativos: int = 0


@dataclass(frozen=True)
class Run:
    """One run of the lake: its archive, why it failed (None if it didn't), and the load it finds in each raw table."""

    archive: int
    failure: str | None
    found: dict[str, int]


def plan_runs(archives: Sequence[ArchiveFile], landing: Landing) -> list[Run]:
    """What each run finds when archives load one after the other, each overwriting the tables it brings.

    An archive that can't load changes no table.
    """
    reasons = {f.ID_REMESSA: f.motivo for f in landing.failures.collect()}
    brought: dict[int, dict[str, int]] = {}
    for load in landing.loads.select("origem_id", "tabela").distinct().collect():
        brought.setdefault(load.origem_id, {})[load.tabela] = load.origem_id
    runs, found = [], {}
    for archive in archives:
        found = found | brought.get(archive.origin, {})
        incomplete = None if len(found) == len(TABLE_RULES) else "tabela_ausente"
        runs.append(Run(archive.origin, reasons.get(archive.origin, incomplete), found))
    return runs


def _serve_runs(
    spark: SparkSession, hot: dict[str, DataFrame], runs: list[Run], lake: Lake, as_of: dt.date
) -> tuple[dict[int, int], dict[int, int]]:
    """Publish mart, extract and report of every run; return each run's mart rows and reported results."""

    def as_found(table: str) -> DataFrame:
        loads = spark.createDataFrame([(r.archive, r.found[table]) for r in runs], f"{RUN} long, {LOAD} long")
        return hot[table].join(written(loads, "run-loads"), LOAD).drop(LOAD)

    mart, extract = publish_mart(spark, as_found(EXAMS), as_found(PATIENTS), lake, as_of, within=[RUN])
    report_path = lake.table("service/relatorio_qualitativo")
    write_table(qualitative_counts(extract, within=[RUN]), report_path)
    reported = spark.read.parquet(report_path).groupBy(RUN).agg(F.sum("contagem"))
    return dict(map(tuple, mart.groupBy(RUN).count().collect())), dict(map(tuple, reported.collect()))


def run_deliveries(
    spark: SparkSession, archives: Sequence[ArchiveFile], lake: Lake, as_of: dt.date = AS_OF
) -> list[tuple[int, str | None, LakeState]]:
    """Run the lake once on each archive, in the given order: (archive, why it failed, the state it leaves).

    A run builds on the tables that earlier ones stored: it replaces those its
    archive brings and takes the others as they stand. So that many deliveries
    don't wait for each other, every layer keeps the tables of all runs side by
    side (raw and curated ones by load, mart, extract and report by run), and
    each layer is written for all runs at once.
    """
    landing = ingest_archives(spark, archives, lake, tables=list(TABLE_RULES), every_load=True)
    runs = plan_runs(archives, landing)
    hot = {t: valid for t, (valid, _) in curate_tables(spark, landing.raw_tables, lake).items()}
    valid_rows = {t: dict(map(tuple, rows.groupBy(LOAD).count().collect())) for t, rows in hot.items()}
    served = [r for r in runs if r.failure is None]
    mart_rows, reported = _serve_runs(spark, hot, served, lake, as_of) if served else ({}, {})
    log, state = [], LakeState()
    for run in runs:
        state = replace(state, **{t: valid_rows[t].get(load, 0) for t, load in run.found.items()})
        if run.failure is None:
            state = replace(state, linhas_mart=mart_rows.get(run.archive, 0), qualitativos=reported.get(run.archive, 0))
        log.append((run.archive, run.failure, state))
    return log


def delivered_files(spark: SparkSession, tables_dir: str, lake: Lake) -> list[ArchiveFile]:
    """The successive deliveries of a folder of tables, written to files, in order of arrival."""
    inbox = lake.table("stage/entregas")
    write_table(put_archives(read_table(spark, tables_dir, DELIVERIES), new_run_dir(spark, "deliveries"), "ID_ENTREGA"), inbox)
    arrivals = spark.read.parquet(inbox).withColumn("micros", F.unix_micros("recebido")).orderBy("recebido", "origem_id")
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return [
        ArchiveFile(d.origem_id, d.origem_nome, start + dt.timedelta(microseconds=d.micros), d.caminho) for d in arrivals.collect()
    ]


def lake_over_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one lake once per delivery, in order of arrival; return the log of what each run left.

    Deliveries are read from files.
    """
    lake = Lake(new_run_dir(spark, "lake_over_runs"))
    log = [(archive, failure, *astuple(state)) for archive, failure, state in run_deliveries(spark, delivered_files(spark, tables_dir, lake), lake)]
    schema = "ID_ENTREGA long, motivo string, pacientes long, exames long, linhas_mart long, qualitativos long"
    write_table(spark.createDataFrame(log, schema), lake.table("execucoes"))
    return spark.read.schema(schema).parquet(lake.table("execucoes"))


def lake_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the lake on every delivered archive, pinned to the lake's run date."""
    lake = Lake(new_run_dir(spark, "lake"))
    return run_lake(spark, read_table(spark, tables_dir, ARCHIVES), lake, AS_OF)
