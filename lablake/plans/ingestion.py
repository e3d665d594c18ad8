"""Ingestion: delivered archives and loose files to dated history and raw tables.

Order of work for one batch of deliveries:

1. inflate every member once, check its length and CRC-32 on the way, and write
   newline-aligned chunks of the top-level ones to a stage table in the run folder;
2. decide from the stage which loads fail (a damaged archive, no CSV member, or a
   CSV name without '_'), before history or raw tables are written;
3. keep the others in the dated history (one folder per day and run; of a name that
   arrives more than once a day, readers see the latest arrival);
4. split the stage's chunks into lines and parse them against each file's own
   header into a map of column name to value;
5. overwrite each raw table with the lines of the latest successful load that
   routes to it, columns matched by header name.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lablake.operators.joins import semi_join_keys, written
from lablake.plans.clinical import EXAM_COLUMNS, PATIENT_COLUMNS
from lablake.plans.layout import Lake
from lablake.sinks import write_table
from lablake.sources import read_table, stamp_load_date
from lablake.sources.archives import (
    DEFAULT_CHUNK_BYTES,
    archive_members,
    checked_chunks,
    chunk_lines,
    damaged_archives,
    member_chunks,
    member_headers,
)
from lablake.sources.delimited import (
    field_values,
    header_names,
    is_csv_name,
    named_values,
    plain_header_names,
    raw_fields,
    route,
)
from lablake.sources.zip_files import ArchiveFile, archive_file_chunks, numbered_ranges, plain_file_ranges
from lablake.workspace import new_run_dir

ARCHIVES = "remessas"
DELIVERIES = "entregas"
FILES = "arquivos"
#: Tells the loads of a raw table apart where it keeps more than one.
LOAD = "_carga"
KNOWN_LAYOUTS = {"pacientes": PATIENT_COLUMNS, "exames": EXAM_COLUMNS}

#: One row for each kept member; ``conteudo`` names its bytes.
HISTORY_SCHEMA = (
    "origem_id long, origem_nome string, recebido timestamp, membro string, tamanho long, sha256 string, conteudo string, "
    "DT_HISTORICO date, lote string"
)
CONTENT_SCHEMA = "conteudo string, parte int, dados binary, lote string"


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def is_top_level(name: Column | str) -> Column:
    name = F.col(name) if isinstance(name, str) else name
    return ~name.contains("/")


def _stem_has_separator(name: Column) -> Column:
    return F.regexp_replace(name, r"\.csv$", "").contains("_")


# ---------------------------------------------------------------- archives


def member_listing(archives: DataFrame) -> DataFrame:
    """Every member of every archive, with its size and whether it routes as CSV."""
    members = archive_members(archives)
    top = is_top_level("membro")
    return members.select(
        F.col("origem_id").alias("ID_REMESSA"),
        F.col("origem_nome").alias("NM_ARQUIVO"),
        "membro",
        "tamanho",
        top.alias("nivel_superior"),
        (top & is_csv_name("membro")).alias("csv"),
    )


def archive_failures(
    archives: DataFrame, members: DataFrame | None = None, tables: Collection[str] | None = None
) -> DataFrame:
    """Archives whose load must fail: (ID_REMESSA, NM_ARQUIVO, motivo).

    'danificado' when ``members`` has a column ``intacto`` that is false anywhere;
    otherwise 'sem_csv' when no top-level member ends in '.csv'; otherwise 'nome_invalido'
    when a CSV member's stem has no '_'; otherwise, if ``tables`` is given,
    'sem_regras' when a CSV member feeds a table that is not among them. ``members`` has ID_REMESSA, membro and
    csv (top-level and ending '.csv'); by default it is read from the ZIP
    directories alone. Only ID and name are read from ``archives`` itself.
    """
    if members is None:
        members = member_listing(archives)
    known = F.lit(True) if tables is None else route("membro").isin(list(tables))
    damaged = F.count_if(~F.col("intacto")) if "intacto" in members.columns else F.lit(0)
    stats = members.groupBy("ID_REMESSA").agg(
        damaged.alias("_damaged"),
        F.count_if("csv").alias("_csv"),
        F.count_if(F.col("csv") & ~_stem_has_separator(F.col("membro"))).alias("_bad"),
        F.count_if(F.col("csv") & known.eqNullSafe(False)).alias("_unknown"),
    )
    base = archives.select("ID_REMESSA", "NM_ARQUIVO")
    joined = base.join(stats, "ID_REMESSA", "left")
    motivo = (
        F.when(F.col("_damaged") > 0, "danificado")
        .when(F.coalesce(F.col("_csv"), F.lit(0)) == 0, "sem_csv")
        .when(F.col("_bad") > 0, "nome_invalido")
        .when(F.col("_unknown") > 0, "sem_regras")
    )
    return joined.select("ID_REMESSA", "NM_ARQUIVO", motivo.alias("motivo")).where(
        F.col("motivo").isNotNull()
    )


def _latest_arrivals(history: DataFrame, *tie: str) -> DataFrame:
    """Of each (day, member name), the row that arrived last."""
    row = F.struct(*[c for c in history.columns if c not in ("DT_HISTORICO", "membro")])
    return (
        history.groupBy("DT_HISTORICO", "membro")
        .agg(F.max_by(row, F.struct("recebido", "origem_id", *tie)).alias("_row"))
        .select("DT_HISTORICO", "membro", "_row.*")
        .select(*history.columns)
    )


def _stored_content(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(CONTENT_SCHEMA).parquet(f"{path}/conteudo")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CONTENT_SCHEMA)


def write_history(chunks: DataFrame, path: str, run: str) -> None:
    """Add a run's members to the dated history, the latest arrival of each (day, member name).

    Bytes are stored once under their SHA-256, whichever run brought them first;
    every arrival of the same bytes adds only a row that names them. Each run
    owns its folders, so running it again replaces what it wrote and touches
    nothing else.
    """
    spark = chunks.sparkSession
    # A file read in ranges has no digest; its bytes are its own.
    content = F.coalesce("sha256", F.concat_ws("-", F.lit(run), "origem_id", "ordem"))
    members = chunks.where("ultima").select(
        "origem_id", "origem_nome", "recebido", "membro", "tamanho", "sha256", content.alias("conteudo"), "ordem",
        utc_date("recebido").alias("DT_HISTORICO"),
    )
    kept = written(_latest_arrivals(members), "history-members")
    others = _stored_content(spark, path).where((F.col("lote") != run) & (F.col("parte") == 0)).select("conteudo")
    first = kept.groupBy("conteudo").agg(F.min(F.struct("origem_id", "ordem")).alias("_of")).join(others, "conteudo", "left_anti")
    new = written(first.select("conteudo", "_of.*"), "new-content")
    write_table(chunks.join(new, ["origem_id", "ordem"]).select("conteudo", "parte", "dados"), f"{path}/conteudo/lote={run}")
    (
        kept.drop("ordem").withColumn("lote", F.lit(run))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy("DT_HISTORICO", "lote")
        .parquet(f"{path}/membros")
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The kept members: of all runs, the latest arrival of each (day, member name)."""
    return _latest_arrivals(spark.read.schema(HISTORY_SCHEMA).parquet(f"{path}/membros"), "lote")


def history_content(spark: SparkSession, path: str) -> DataFrame:
    """(conteudo, parte, dados): the exact bytes behind history rows, in parts to be put together in order."""
    stored = _stored_content(spark, path)
    # Two runs at the same time may both have stored the same bytes.
    owner = stored.where("parte = 0").groupBy("conteudo").agg(F.min("lote").alias("lote"))
    return stored.join(written(owner, "content-owners"), ["conteudo", "lote"]).select("conteudo", "parte", "dados")


def history_summary(history: DataFrame, id_name: str, name_name: str) -> DataFrame:
    """One row per kept member: day, name, origin, size and SHA-256 of its bytes."""
    return history.select(
        "DT_HISTORICO",
        "membro",
        F.col("origem_nome").alias(name_name),
        F.col("origem_id").alias(id_name),
        "tamanho",
        "sha256",
    )


def parsed_lines(chunks: DataFrame) -> DataFrame:
    """Data lines of CSV chunks with their values mapped by the file's header.

    Output: origem_id, origem_nome, recebido, membro, linha, valores, campos,
    esperados, texto.
    """
    split = chunk_lines(chunks).withColumns({"_nomes": header_names("cabecalho"), "_campos": raw_fields("texto")})
    return split.withColumn("_valores", field_values("_campos")).select(
        "origem_id",
        "origem_nome",
        "recebido",
        "membro",
        "linha",
        named_values("_nomes", "_valores").alias("valores"),
        F.size("_campos").alias("campos"),
        F.size("_nomes").alias("esperados"),
        "texto",
    )


@dataclass(frozen=True)
class Landing:
    """What one ingestion run produced, read back from the lake."""

    lines: DataFrame
    failures: DataFrame
    loads: DataFrame
    raw_tables: dict
    winners: dict


def _csv_chunks(stage: DataFrame) -> DataFrame:
    return stage.where(F.col("manter") & is_csv_name("membro"))


def distinct_names(names: list[str]) -> list[str]:
    """Column names that differ in more than case: a later 'Ic_Sexo' beside 'IC_SEXO' becomes 'Ic_Sexo_2'."""
    taken: set[str] = {"_dia", "dt_carga", LOAD}
    out = []
    for name in names:
        free, number = name, 1
        while free.lower() in taken:
            number += 1
            free = f"{name}_{number}"
        taken.add(free.lower())
        out.append(free)
    return out


def land_raw(
    spark: SparkSession,
    lines: DataFrame,
    loads: DataFrame,
    lake: Lake,
    added_by: str | None = None,
    every_load: bool = False,
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Overwrite each raw table with the latest successful load routing to it.

    ``lines`` has origem_id, tabela, valores and DT_CARGA. ``loads`` has one
    row per CSV file of a successful load: origem_id, tabela, recebido and the
    file's header line ``cabecalho``. The winner of each table (one row per
    table name) and the winners' header names are small and are collected; each
    raw table is then written from ``lines`` with a filter that reaches the scan.
    Returns the raw tables read back and the winning load of each table.

    With ``added_by``, the raw tables keep what they have, and all loads are
    added to them, in a folder of that name that only this run writes. With
    ``every_load``, each raw table is overwritten with all loads routing to it,
    and its column ``LOAD`` names the load of each row.
    """
    keep_all = F.lit(every_load or added_by is not None)
    winners = {
        r["tabela"]: r["origem_id"]
        for r in loads.groupBy("tabela")
        .agg(F.max(F.struct("recebido", "origem_id")).alias("_w"))
        .select("tabela", F.col("_w.origem_id").alias("origem_id"))
        .collect()
    }
    if not winners:
        return {}, {}
    chosen = None
    for table, oid in winners.items():
        cond = (F.col("tabela") == table) & (keep_all | (F.col("origem_id") == oid))
        chosen = cond if chosen is None else chosen | cond
    names: dict[str, set[str]] = {t: set() for t in winners}
    for r in (
        loads.where(chosen)
        .select("tabela", F.explode(header_names("cabecalho")).alias("k"))
        .distinct()
        .collect()
    ):
        names[r["tabela"]].add(r["k"])
    out = {}
    for table, oid in winners.items():
        # A known table always has its expected columns (NULL where a load's
        # header lacks them); any other header name is kept after them.
        canonical = [c for c in KNOWN_LAYOUTS.get(table, []) if c != "DT_CARGA"]
        ordered = canonical + sorted(k for k in names[table] if k not in canonical)
        rows = lines.where((F.col("tabela") == table) & (keep_all | (F.col("origem_id") == oid)))
        named = zip(ordered, distinct_names(ordered))
        df = stamp_load_date(
            rows.select(
                *[F.col("valores").getItem(k).alias(n) for k, n in named],
                *([F.col("origem_id").alias(LOAD)] if every_load else []),
                F.col("DT_CARGA").alias("_dia"),
            ),
            F.col("_dia"),
        ).drop("_dia")
        if added_by is None:
            write_table(df, lake.raw(table))
            out[table] = spark.read.parquet(lake.raw(table))
        else:
            write_table(df, f"{lake.raw(table)}/lote={added_by}")
            # Headers differ from load to load.
            out[table] = spark.read.option("mergeSchema", True).parquet(lake.raw(table)).drop("lote")
    return out, winners


def _new_run() -> str:
    return f"carga-{uuid.uuid4().hex}"


def ingest_archives(
    spark: SparkSession,
    archives: DataFrame | Sequence[ArchiveFile],
    lake: Lake,
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
    run: str | None = None,
    tables: Collection[str] | None = None,
    append: bool = False,
    every_load: bool = False,
) -> Landing:
    """Land a batch of delivered archives in ``lake``; see the module docstring.

    ``archives`` are rows that hold them (ID_REMESSA, NM_ARQUIVO, DT_RECEBIMENTO,
    CONTEUDO) or files named by their paths, which may be of any size.

    Runs add to the lake's history, parsed lines, failures and quarantine, each
    in folders named after ``run``. A run that is repeated under its own name
    replaces what it left before. With ``tables``, archives that feed any other
    table fail with 'sem_regras'. With ``append``, raw tables gain every load of
    the run instead of being overwritten by the latest; with ``every_load``, they
    are overwritten with all loads of the run, told apart by their column ``LOAD``.

    An archive that can't be extracted in full fails with 'danificado' and lands
    nothing. Which loads fail is decided from the run's stage table before
    history or raw tables are written.
    """
    run = run or _new_run()
    part = f"remessas/lote={run}"
    if isinstance(archives, DataFrame):
        chunks = checked_chunks(archives, "ID_REMESSA", "NM_ARQUIVO", "DT_RECEBIMENTO", "CONTEUDO", True, chunk_bytes)
        sent = archives.select("ID_REMESSA", "NM_ARQUIVO")
    else:
        chunks = archive_file_chunks(spark, list(archives), chunk_bytes)
        sent = spark.createDataFrame([(a.origin, a.name) for a in archives], "ID_REMESSA long, NM_ARQUIVO string")
    stage_path = lake.table(f"stage/{part}")
    write_table(chunks, stage_path)
    stage = spark.read.parquet(stage_path)
    staged_members = stage.where("ultima").select(
        F.col("origem_id").alias("ID_REMESSA"), "membro", (F.col("manter") & is_csv_name("membro")).alias("csv"), "intacto"
    )
    write_table(archive_failures(sent, staged_members, tables), f"{lake.failures}/{part}")
    failures = spark.read.parquet(f"{lake.failures}/{part}")
    failed = failures.select(F.col("ID_REMESSA").alias("origem_id"), "motivo")
    whole = semi_join_keys(stage.where("manter"), failed.where("motivo = 'danificado'"), ["origem_id"], "left_anti")
    write_history(whole, lake.history + "/remessas", run)

    good = semi_join_keys(stage, failed, ["origem_id"], "left_anti")
    csv = _csv_chunks(good)
    lines = parsed_lines(csv).select(
        F.col("origem_id").alias("ID_REMESSA"),
        F.col("origem_nome").alias("NM_ARQUIVO"),
        "membro",
        route("membro").alias("tabela"),
        F.col("linha").cast("int").alias("linha"),
        "valores",
        utc_date("recebido").alias("DT_CARGA"),
        "campos",
        "esperados",
        "texto",
    )
    lines_path = lake.table(f"raw_lines/{part}")
    write_table(lines, lines_path)
    lines = spark.read.parquet(lines_path)
    write_table(
        lines.where(F.col("campos") != F.col("esperados")).select(
            F.lit("remessas").alias("origem"), F.col("ID_REMESSA").alias("id"),
            F.col("membro").alias("nome"), "linha", "esperados", "campos", "texto",
        ),
        f"{lake.quarantine}/{part}",
    )

    loads = csv.where("ultima").select(
        "origem_id", route("membro").alias("tabela"), "recebido", "cabecalho"
    )
    raw, winners = land_raw(
        spark,
        lines.select(F.col("ID_REMESSA").alias("origem_id"), "tabela", "valores", "DT_CARGA"),
        loads,
        lake,
        run if append else None,
        every_load,
    )
    return Landing(lines=lines, failures=failures, loads=loads, raw_tables=raw, winners=winners)


LINE_TABLE = (
    "ID_REMESSA long, NM_ARQUIVO string, membro string, tabela string, linha int, valores map<string,string>, "
    "DT_CARGA date, campos int, esperados int, texto string"
)
LINE_COLUMNS = ["ID_REMESSA", "NM_ARQUIVO", "membro", "tabela", "linha", "valores", "DT_CARGA"]


def zip_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of every delivered archive, with size and CSV flags."""
    return member_listing(read_table(spark, tables_dir, ARCHIVES))


def archive_load_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives whose load must fail, and why."""
    return archive_failures(read_table(spark, tables_dir, ARCHIVES))


def archive_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successive deliveries that can't be extracted in full, and their damaged members."""
    deliveries = read_table(spark, tables_dir, DELIVERIES)
    return damaged_archives(deliveries, "ID_ENTREGA").withColumnsRenamed(
        {"origem_id": "ID_ENTREGA", "origem_nome": "NM_ARQUIVO"}
    )


def landing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every archive into a new lake's dated history; summarise what it keeps."""
    lake = Lake(new_run_dir(spark, "landing_history"))
    archives = read_table(spark, tables_dir, ARCHIVES)
    stage_path = lake.table("stage/remessas")
    write_table(
        member_chunks(archives, "ID_REMESSA", "NM_ARQUIVO", "DT_RECEBIMENTO", "CONTEUDO", True),
        stage_path,
    )
    write_history(spark.read.parquet(stage_path), lake.history + "/remessas", _new_run())
    return history_summary(read_history(spark, lake.history + "/remessas"), "ID_REMESSA", "NM_ARQUIVO")


def ingest_archives_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every delivered archive; return the parsed lines of all loads that succeed."""
    lake = Lake(new_run_dir(spark, "ingest_archives"))
    landing = ingest_archives(spark, read_table(spark, tables_dir, ARCHIVES), lake)
    return landing.lines.select(*LINE_COLUMNS)


def raw_snapshot_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the latest successful load of each raw table, as left after all loads."""
    lake = Lake(new_run_dir(spark, "raw_snapshot"))
    landing = ingest_archives(spark, read_table(spark, tables_dir, ARCHIVES), lake)
    if not landing.winners:
        return landing.lines.where(F.lit(False)).select(*LINE_COLUMNS)
    keep = None
    for table, oid in landing.winners.items():
        cond = (F.col("tabela") == table) & (F.col("ID_REMESSA") == oid)
        keep = cond if keep is None else keep | cond
    return landing.lines.where(keep).select(*LINE_COLUMNS)


# ------------------------------------------------------------- loose files


def _file_chunks(files: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    return member_chunks(files, "ID_ARQUIVO", "NM_ARQUIVO", "DT_RECEBIMENTO", "CONTEUDO", False, chunk_bytes)


def loose_file_failures(files: DataFrame) -> DataFrame:
    """Arrival days whose load fails: (DT_CARGA, motivo)."""
    dated = files.select(utc_date("DT_RECEBIMENTO").alias("DT_CARGA"), "NM_ARQUIVO")
    csv = is_csv_name("NM_ARQUIVO")
    stats = dated.groupBy("DT_CARGA").agg(
        F.count_if(csv).alias("_csv"),
        F.count_if(csv & ~_stem_has_separator(F.col("NM_ARQUIVO"))).alias("_bad"),
    )
    motivo = F.when(F.col("_csv") == 0, "sem_csv").when(F.col("_bad") > 0, "nome_invalido")
    return stats.select("DT_CARGA", motivo.alias("motivo")).where(F.col("motivo").isNotNull())


def ingest_files(
    spark: SparkSession, files: DataFrame | Sequence[ArchiveFile], lake: Lake, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> Landing:
    """Land loose files, one load per arrival day (UTC).

    ``files`` are rows that hold them (ID_ARQUIVO, NM_ARQUIVO, DT_RECEBIMENTO,
    CONTEUDO), or files named by their paths. The latter are read in byte ranges
    of ``chunk_bytes`` by many tasks, and have no SHA-256 in history.
    """
    named = None if isinstance(files, DataFrame) else list(files)
    if named is not None:
        sent = [(f.origin, f.name, f.received) for f in named]
        files = spark.createDataFrame(sent, "ID_ARQUIVO long, NM_ARQUIVO string, DT_RECEBIMENTO timestamp")
    failures = loose_file_failures(files)
    write_table(failures, lake.failures + "/arquivos")
    failures = spark.read.parquet(lake.failures + "/arquivos")

    stage_path = lake.table("stage/arquivos")
    if named is None:
        write_table(_file_chunks(files, chunk_bytes), stage_path)
        stage = spark.read.parquet(stage_path)
    else:
        write_table(plain_file_ranges(spark, named, chunk_bytes), stage_path)
        stage = numbered_ranges(spark.read.parquet(stage_path))
    write_history(stage, lake.history + "/arquivos", _new_run())

    dated = stage.withColumn("DT_CARGA", utc_date("recebido"))
    # Within a day a repeated name counts once: its latest arrival, ties to the larger id.
    chosen = (
        dated.where("ultima")
        .groupBy("DT_CARGA", "membro")
        .agg(F.max(F.struct("recebido", "origem_id")).alias("_w"))
        .select(F.col("_w.origem_id").alias("origem_id"))
    )
    good = semi_join_keys(
        semi_join_keys(dated, failures, ["DT_CARGA"], "left_anti"), chosen, ["origem_id"]
    ).where(is_csv_name("membro"))
    lines = parsed_lines(good).withColumn("DT_CARGA", utc_date("recebido")).select(
        F.col("origem_id").alias("ID_ARQUIVO"),
        F.col("membro").alias("NM_ARQUIVO"),
        route("membro").alias("tabela"),
        F.col("linha").cast("int").alias("linha"),
        "valores",
        "DT_CARGA",
        "campos",
        "esperados",
        "texto",
    )
    lines_path = lake.table("raw_lines/arquivos")
    write_table(lines, lines_path)
    lines = spark.read.parquet(lines_path)
    # Each day is one load: the latest day routing to a table wins it.
    loads = good.where("ultima").select(
        F.col("DT_CARGA").cast("timestamp").alias("recebido"),
        F.col("DT_CARGA").cast("timestamp").cast("long").alias("origem_id"),
        route("membro").alias("tabela"),
        "cabecalho",
    )
    raw, winners = land_raw(
        spark,
        lines.select(
            F.col("DT_CARGA").cast("timestamp").cast("long").alias("origem_id"), "tabela", "valores", "DT_CARGA"
        ),
        loads,
        lake,
    )
    return Landing(lines=lines, failures=failures, loads=loads, raw_tables=raw, winners=winners)


def ingest_loose_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every loose file; return the parsed lines of the loads that succeed."""
    lake = Lake(new_run_dir(spark, "ingest_files"))
    landing = ingest_files(spark, read_table(spark, tables_dir, FILES), lake)
    return landing.lines.select("ID_ARQUIVO", "NM_ARQUIVO", "tabela", "linha", "valores", "DT_CARGA")


def delimited_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV loose file parsed alone: one row per data line with its fields by name."""
    chunks = _file_chunks(read_table(spark, tables_dir, FILES)).where(is_csv_name("membro"))
    return parsed_lines(chunks).select(
        F.col("origem_id").alias("ID_ARQUIVO"),
        F.col("linha").cast("int").alias("linha"),
        "valores",
        F.col("campos").cast("int").alias("campos"),
    )


def route_by_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed CSV name and the raw table it feeds."""
    members = member_listing(read_table(spark, tables_dir, ARCHIVES)).where("csv").select(
        F.col("membro").alias("nome")
    )
    files = read_table(spark, tables_dir, FILES).select(F.col("NM_ARQUIVO").alias("nome")).where(
        is_csv_name("nome")
    )
    return members.union(files).distinct().select("nome", route("nome").alias("tabela"))


EXPECTED_HEADERS = {
    "pacientes": PATIENT_COLUMNS[:-1],
    "exames": EXAM_COLUMNS[:-1],
}


def _slot_of(name: Column, slots: Column, unit_alias: bool) -> Column:
    """Position of a header name in the expected layout (either unit name counts as the unit)."""
    if unit_alias:
        name = F.when(name == "CD_UNIDADE", F.lit("DE_UNIDADE")).otherwise(name)
    return F.array_position(slots, name)


def header_report(headers: DataFrame) -> DataFrame:
    """Missing, extra and out-of-order names of each header against its table's layout.

    ``headers`` has origem, id, nome, tabela and cabecalho. The exam unit
    column may be named DE_UNIDADE or CD_UNIDADE.
    """
    names = plain_header_names("cabecalho")
    only_cd = F.array_contains(names, "CD_UNIDADE") & ~F.array_contains(names, "DE_UNIDADE")
    parts = []
    for table, expected in EXPECTED_HEADERS.items():
        exams = table == "exames"
        slots = F.array(*[F.lit(c) for c in expected])
        accepted = F.array(*[F.lit(c) for c in expected + (["CD_UNIDADE"] if exams else [])])
        # The names this header should have: the unit under whichever name it uses.
        wanted = slots
        if exams:
            renamed = F.array(*[F.lit("CD_UNIDADE" if c == "DE_UNIDADE" else c) for c in expected])
            wanted = F.when(only_cd, renamed).otherwise(slots)
        present = F.filter(names, lambda n: F.array_contains(accepted, n))
        positions = F.transform(present, lambda n: _slot_of(n, slots, exams))
        parts.append(
            headers.where(F.col("tabela") == table).select(
                "origem", "id", "nome", "tabela",
                F.array_sort(F.array_except(wanted, names)).alias("faltando"),
                F.array_sort(F.array_except(names, accepted)).alias("extras"),
                (positions == F.array_sort(positions)).alias("mesma_ordem"),
            )
        )
    return parts[0].unionByName(parts[1])


def header_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every landed CSV header of patients and exams against the expected columns.

    Only the start of each file is inflated, up to its first line that isn't blank.
    """
    archives = member_headers(read_table(spark, tables_dir, ARCHIVES), "ID_REMESSA", zipped=True)
    files = member_headers(read_table(spark, tables_dir, FILES), "ID_ARQUIVO", zipped=False)
    parts = [
        headers.where(is_top_level("membro") & is_csv_name("membro")).select(
            F.lit(origin).alias("origem"), F.col("origem_id").alias("id"), F.col("membro").alias("nome"),
            route("membro").alias("tabela"), "cabecalho",
        )
        for origin, headers in (("remessas", archives), ("arquivos", files))
    ]
    return header_report(parts[0].unionByName(parts[1]))


def record_changes(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """Records whose number of copies differs between an archive and the latest earlier one of its name.

    ``archives`` has ID_REMESSA, NM_ARQUIVO, DT_RECEBIMENTO and CONTEUDO.
    Archives that can't load are left out. Every line counts once for its own
    archive and once for the next sending, so one aggregation compares all.
    """
    damaged = damaged_archives(archives).select(F.col("origem_id").alias("ID_REMESSA"))
    whole = semi_join_keys(archives, damaged, ["ID_REMESSA"], "left_anti")
    good = semi_join_keys(whole, archive_failures(whole), ["ID_REMESSA"], "left_anti")
    sendings = Window.partitionBy("NM_ARQUIVO").orderBy("DT_RECEBIMENTO", "ID_REMESSA")
    neighbours = (
        good.where(F.col("NM_ARQUIVO").isNotNull())
        .select("ID_REMESSA", F.lag("ID_REMESSA").over(sendings).alias("anterior"), F.lead("ID_REMESSA").over(sendings).alias("proximo"))
        .where("anterior IS NOT NULL OR proximo IS NOT NULL")
    )
    path = new_run_dir(spark, "sendings")
    write_table(neighbours, path)
    neighbours = spark.read.parquet(path)
    resent = semi_join_keys(good, neighbours, ["ID_REMESSA"])
    chunks = member_chunks(resent, "ID_REMESSA", "NM_ARQUIVO", "DT_RECEBIMENTO", "CONTEUDO", True)
    role = lambda later, earlier, before, after: F.struct(
        F.col(later).alias("ID_REMESSA"), F.col(earlier).alias("ID_ANTERIOR"), F.lit(before).alias("antes"), F.lit(after).alias("depois")
    )
    roles = F.array(role("ID_REMESSA", "anterior", 0, 1), role("proximo", "ID_REMESSA", 1, 0))
    lines = parsed_lines(_csv_chunks(chunks)).select(
        "origem_id",
        route("membro").alias("tabela"),
        F.array_sort(F.map_entries(F.map_filter("valores", lambda _, v: v.isNotNull()))).alias("registro"),
    )
    return (
        lines.join(neighbours, F.col("origem_id") == F.col("ID_REMESSA"))
        .select("tabela", "registro", F.inline(roles))
        .where("ID_REMESSA IS NOT NULL AND ID_ANTERIOR IS NOT NULL")
        .groupBy("ID_REMESSA", "ID_ANTERIOR", "tabela", "registro")
        .agg(F.sum("antes").alias("antes"), F.sum("depois").alias("depois"))
        .where("antes <> depois")
        .withColumn("registro", F.map_from_entries("registro"))
        .withColumnRenamed("registro", "valores")
    )


def resend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each re-sent delivery adds, corrects or withdraws against its previous sending."""
    deliveries = read_table(spark, tables_dir, DELIVERIES).withColumnRenamed("ID_ENTREGA", "ID_REMESSA")
    return record_changes(spark, deliveries).withColumnRenamed("ID_REMESSA", "ID_ENTREGA")


def malformed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land everything delivered, and set aside the CSV lines whose field count differs from their header's.

    The lines are copied to a quarantine table; they still land, padded or cut,
    in the raw tables of their loads.
    """
    lake = Lake(new_run_dir(spark, "quarantine"))
    landing = ingest_archives(spark, read_table(spark, tables_dir, ARCHIVES), lake)
    ingest_files(spark, read_table(spark, tables_dir, FILES), lake)
    damaged = landing.failures.where("motivo = 'danificado'").select(F.col("ID_REMESSA").alias("origem_id"))
    stages = {origin: spark.read.parquet(lake.table(f"stage/{origin}")) for origin in ("remessas", "arquivos")}
    stages["remessas"] = semi_join_keys(stages["remessas"], damaged, ["origem_id"], "left_anti")
    parts = [
        parsed_lines(_csv_chunks(stages[origin]))
        .where(F.col("campos") != F.col("esperados"))
        .select(
            F.lit(origin).alias("origem"), F.col("origem_id").alias("id"), F.col("membro").alias("nome"),
            F.col("linha").cast("int").alias("linha"),
            F.col("esperados").cast("int").alias("esperados"),
            F.col("campos").cast("int").alias("campos"), "texto",
        )
        for origin in ("remessas", "arquivos")
    ]
    path = lake.quarantine + "/todas"
    write_table(parts[0].unionByName(parts[1]), path)
    return spark.read.parquet(path)
