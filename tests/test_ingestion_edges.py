"""Ingestion of small archives built here, full of awkward bytes.

All file contents below are made up for the test.
"""

import datetime as dt
import io
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lablake.plans import ingestion
from lablake.plans.layout import Lake
from lablake.sources.archives import member_chunks
from tests import bruteforce as bf
from tests.oracle import _norm

UTC = dt.timezone.utc
PATIENT_HEADER = "ID_PACIENTE|IC_SEXO|AA_NASCIMENTO|CD_PAIS|CD_UF|CD_MUNICIPIO|CD_CEPREDUZIDO"
EXAM_HEADER = "ID_PACIENTE|DT_COLETA|DE_ORIGEM|DE_EXAME|DE_ANALITO|DE_RESULTADO|CD_UNIDADE|DE_VALOR_REFERENCIA"


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def _archives():
    patients = (
        "﻿" + PATIENT_HEADER + "\r\n"
        "A1|F|1980|BR|SP|MMMM|CCCC\r\n"
        "\r\n"
        "A2|M| 1975 |BR| SP|\"SÃO|PAULO\"|01234\r\n"
        "A3|F|AAAA|BR\r\n"
        "A4|F|1990|BR|RJ|X|Y|surplus|more\r\n"
        "A5||||||\r\n"
    ).encode("utf-8")
    exams = (
        "DE_RESULTADO|ID_PACIENTE|DT_COLETA|DE_ORIGEM|DE_EXAME|DE_ANALITO|CD_UNIDADE|DE_VALOR_REFERENCIA|DE_OBSERVACAO\n"
        + "".join(f"Não  detectado|A1|0{i % 9 + 1}/05/2020|HOSP|PCR|Vírus|mg|17 a 49|nota {i}\n" for i in range(40))
        + "\n\n"
        + "\"+++\"|A2|2020-05-02|LAB|PCR|Vírus|||\n"
    ).encode("utf-8")
    latin = (EXAM_HEADER.replace("CD_UNIDADE", "DE_UNIDADE") + "\nA3|01/05/2020|LAB|Sódio|Sódio|ausência|mEq/L|135 a 145\n").encode("latin-1")
    rows = [
        (1, "INST_20200501_1.zip", dt.datetime(2020, 5, 1, 10, tzinfo=UTC),
         _zip([("INST_Pacientes_20200501.csv", patients), ("INST_Exames_20200501_1.csv", exams),
               ("INST_Exames_20200501_2.csv", latin), ("leiame.txt", b"texto\n"),
               ("d/INST_Exames_x.csv", exams), ("INST_Exames_vazio.csv", b"")])),
        (2, "INST_20200501_2.zip", dt.datetime(2020, 5, 1, 12, tzinfo=UTC),
         _zip([("INST_Pacientes_20200501.csv", patients.replace(b"A1|", b"B1|"))])),
        (3, "INST_20200502_3.zip", dt.datetime(2020, 5, 2, 9, tzinfo=UTC), _zip([("INST_Exames.CSV", exams)])),
        (4, "INST_20200502_4.zip", dt.datetime(2020, 5, 2, 9, tzinfo=UTC), _zip([("exames.csv", exams)])),
        (5, "INST_20200503_5.zip", dt.datetime(2020, 5, 3, 9, tzinfo=UTC), _zip([])),
    ]
    return [
        {"ID_REMESSA": i, "NM_ARQUIVO": n, "DT_RECEBIMENTO": t, "CONTEUDO": c} for i, n, t, c in rows
    ]


@pytest.fixture()
def archives(spark):
    rows = _archives()
    df = spark.createDataFrame(
        [(r["ID_REMESSA"], r["NM_ARQUIVO"], r["DT_RECEBIMENTO"], bytearray(r["CONTEUDO"])) for r in rows],
        "ID_REMESSA long, NM_ARQUIVO string, DT_RECEBIMENTO timestamp, CONTEUDO binary",
    )
    return rows, df


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("chunk_bytes", [16, 200, 1 << 20])
def test_lines_match_plain_parse_across_chunk_sizes(spark, archives, tmp_dir, chunk_bytes):
    rows, df = archives
    landing = ingestion.ingest_archives(spark, df, Lake(tmp_dir), chunk_bytes=chunk_bytes)
    got = _rows(landing.lines.select(*ingestion.LINE_COLUMNS))
    assert got == Counter(tuple(_norm(v) for v in r) for r in bf.archive_lines(rows))
    fails = {r.ID_REMESSA: r.motivo for r in landing.failures.collect()}
    assert fails == {3: "sem_csv", 4: "nome_invalido", 5: "sem_csv"}


def test_chunks_restore_member_bytes_exactly(spark, archives):
    rows, df = archives
    chunks = member_chunks(df, "ID_REMESSA", "NM_ARQUIVO", "DT_RECEBIMENTO", "CONTEUDO", True, 16)
    got = {}
    for r in chunks.orderBy("origem_id", "membro", "parte").collect():
        got.setdefault((r.origem_id, r.membro), []).append(bytes(r.dados))
    want = {(r["ID_REMESSA"], n): d for r in rows for n, d in bf.top_members(r["CONTEUDO"])}
    assert {k: b"".join(v) for k, v in got.items()} == want
    digests = {(r.origem_id, r.membro): r.sha256 for r in chunks.where("ultima").collect()}
    assert digests == {k: bf.sha(v) for k, v in want.items()}


def test_history_replaces_same_name_same_day_only(spark, archives, tmp_dir):
    rows, df = archives
    lake = Lake(tmp_dir)
    ingestion.ingest_archives(spark, df, lake, chunk_bytes=64)
    hist = ingestion.history_summary(
        ingestion.read_history(spark, lake.history + "/remessas"), "ID_REMESSA", "NM_ARQUIVO"
    )
    kept = {(r.DT_HISTORICO, r.membro): r.ID_REMESSA for r in hist.collect()}
    assert kept[(dt.date(2020, 5, 1), "INST_Pacientes_20200501.csv")] == 2
    assert kept[(dt.date(2020, 5, 1), "INST_Exames_20200501_1.csv")] == 1
    assert kept[(dt.date(2020, 5, 2), "exames.csv")] == 4
    assert not any("/" in m for _, m in kept)
    # An older archive that comes again does not replace the day's newer copy.
    again = df.where(F.col("ID_REMESSA") == 1)
    ingestion.ingest_archives(spark, again, lake, chunk_bytes=64)
    hist = ingestion.history_summary(
        ingestion.read_history(spark, lake.history + "/remessas"), "ID_REMESSA", "NM_ARQUIVO"
    )
    kept = {(r.DT_HISTORICO, r.membro): r.ID_REMESSA for r in hist.collect()}
    assert kept[(dt.date(2020, 5, 1), "INST_Pacientes_20200501.csv")] == 2
    assert kept[(dt.date(2020, 5, 2), "exames.csv")] == 4


def test_raw_tables_take_the_latest_load_and_keep_unknown_columns(spark, archives, tmp_dir):
    _, df = archives
    landing = ingestion.ingest_archives(spark, df, Lake(tmp_dir), chunk_bytes=200)
    patients = landing.raw_tables["pacientes"]
    assert {r.ID_PACIENTE for r in patients.collect()} == {"B1", "A2", "A3", "A4", "A5"}
    exams = landing.raw_tables["exames"]
    assert {"CD_UNIDADE", "DE_OBSERVACAO", "DE_UNIDADE", "DT_CARGA"} <= set(exams.columns)
    a2 = patients.where("ID_PACIENTE = 'A2'").first()
    assert a2.CD_UF == " SP" and a2.CD_MUNICIPIO == "SÃO|PAULO" and a2.AA_NASCIMENTO == " 1975 "
    a3 = patients.where("ID_PACIENTE = 'A3'").first()
    assert a3.CD_UF is None and a3.CD_CEPREDUZIDO is None
    a5 = patients.where("ID_PACIENTE = 'A5'").first()
    assert a5.IC_SEXO is None and a5.CD_MUNICIPIO is None
    latin = exams.where("DE_UNIDADE = 'mEq/L'").first()
    assert "�" in latin.DE_EXAME


def test_repeated_header_name_keeps_its_first_column(spark):
    from lablake.sources.delimited import field_map

    # Made-up header with a repeated name and a line with a quoted separator.
    df = spark.createDataFrame([("A|B|A", 'x|"y|z"|w')], "h string, l string")
    got = df.select(field_map("h", "l").alias("m")).first().m
    assert got == {"A": "x", "B": "y|z"}


@pytest.mark.parametrize("piece_bytes", [7, 1000])
def test_members_inflate_from_many_compressed_pieces(spark, archives, piece_bytes):
    rows, df = archives
    chunks = member_chunks(df, "ID_REMESSA", "NM_ARQUIVO", "DT_RECEBIMENTO", "CONTEUDO", True, 50, piece_bytes)
    got = {}
    for r in chunks.orderBy("origem_id", "membro", "parte").collect():
        got.setdefault((r.origem_id, r.membro), []).append(bytes(r.dados))
    want = {(r["ID_REMESSA"], n): d for r in rows for n, d in bf.top_members(r["CONTEUDO"])}
    assert {k: b"".join(v) for k, v in got.items()} == want
    digests = {(r.origem_id, r.membro): (r.tamanho, r.sha256) for r in chunks.where("ultima").collect()}
    assert digests == {k: (len(v), bf.sha(v)) for k, v in want.items()}


def test_loose_file_days_fail_or_keep_the_latest_copy(spark, tmp_dir):
    def t(d, h):
        return dt.datetime(2021, 4, d, h, tzinfo=UTC)

    header = PATIENT_HEADER + "\n"
    # Made-up landings: day 1 only a readme; day 2 a CSV without '_' in its stem;
    # day 3 the same name twice (the later arrival wins) plus an exam file.
    rows = [
        (1, "leiame.txt", t(1, 8), b"texto\n"),
        (2, "pacientes.csv", t(2, 8), (header + "A|F|1980|BR|SP|X|Y\n").encode()),
        (3, "I_Pacientes_1.csv", t(3, 8), (header + "OLD|F|1980|BR|SP|X|Y\n").encode()),
        (4, "I_Pacientes_1.csv", t(3, 9), (header + "NEW|F|1980|BR|SP|X|Y\n").encode()),
        (5, "I_Exames_1.csv", t(3, 10), (EXAM_HEADER + "\nNEW|01/04/2021|LAB|PCR|Vírus|Detectado||x\n").encode()),
    ]
    files = spark.createDataFrame(
        [(i, n, ts, bytearray(c)) for i, n, ts, c in rows],
        "ID_ARQUIVO long, NM_ARQUIVO string, DT_RECEBIMENTO timestamp, CONTEUDO binary",
    )
    landing = ingestion.ingest_files(spark, files, Lake(tmp_dir), chunk_bytes=32)
    fails = {r.DT_CARGA: r.motivo for r in landing.failures.collect()}
    assert fails == {dt.date(2021, 4, 1): "sem_csv", dt.date(2021, 4, 2): "nome_invalido"}
    got = {(r.ID_ARQUIVO, r.tabela, r.valores["ID_PACIENTE"]) for r in landing.lines.collect()}
    assert got == {(4, "pacientes", "NEW"), (5, "exames", "NEW")}
    assert [r.ID_PACIENTE for r in landing.raw_tables["pacientes"].collect()] == ["NEW"]
    assert landing.raw_tables["exames"].first().DT_CARGA == dt.date(2021, 4, 3)
