"""Ingestion jobs against a plain-Python restatement of the rules."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lablake.plans import ingestion
from tests import bruteforce as bf
from tests.oracle import _norm


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def _want(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_archive_lines_match_plain_parse(spark, folder):
    got = _rows(ingestion.ingest_archives_to_raw(spark, folder))
    assert got == _want(bf.archive_lines(_table(folder, "remessas")))


def test_landing_history_keeps_latest_member_per_day(spark, folder):
    got = _rows(ingestion.landing_history(spark, folder))
    assert got == _want(bf.history(_table(folder, "remessas")))


def test_zip_members_and_failures(spark, folder):
    import io
    import zipfile

    rows = _table(folder, "remessas")
    want = []
    fails = []
    for r in rows:
        for i in zipfile.ZipFile(io.BytesIO(r["CONTEUDO"])).infolist():
            top = "/" not in i.filename
            want.append((r["ID_REMESSA"], r["NM_ARQUIVO"], i.filename, i.file_size, top, top and i.filename.endswith(".csv")))
        why = bf.archive_failure(r["CONTEUDO"])
        if why:
            fails.append((r["ID_REMESSA"], r["NM_ARQUIVO"], why))
    assert _rows(ingestion.zip_members(spark, folder)) == _want(want)
    assert _rows(ingestion.archive_load_errors(spark, folder)) == _want(fails)


def test_delimited_scan_matches_plain_parse(spark, folder):
    want = []
    for r in _table(folder, "arquivos"):
        if r["NM_ARQUIVO"].endswith(".csv"):
            _, lines = bf.parse_file(r["CONTEUDO"])
            want += [(r["ID_ARQUIVO"], linha, vals, campos) for linha, vals, campos, _ in lines]
    assert _rows(ingestion.delimited_scan(spark, folder)) == _want(want)


def test_loose_files_one_load_per_day(spark, folder):
    files = _table(folder, "arquivos")
    by_day = {}
    for r in files:
        by_day.setdefault(bf.utc_day(r["DT_RECEBIMENTO"]), []).append(r)
    want = []
    for day, rows in by_day.items():
        csv = [r for r in rows if r["NM_ARQUIVO"].endswith(".csv")]
        if not csv or any("_" not in r["NM_ARQUIVO"][:-4] for r in csv):
            continue
        latest = {}
        for r in rows:
            k = r["NM_ARQUIVO"]
            if k not in latest or (r["DT_RECEBIMENTO"], r["ID_ARQUIVO"]) > (latest[k]["DT_RECEBIMENTO"], latest[k]["ID_ARQUIVO"]):
                latest[k] = r
        for r in latest.values():
            if not r["NM_ARQUIVO"].endswith(".csv"):
                continue
            _, lines = bf.parse_file(r["CONTEUDO"])
            want += [(r["ID_ARQUIVO"], r["NM_ARQUIVO"], bf.route(r["NM_ARQUIVO"]), linha, vals, day) for linha, vals, _, _ in lines]
    assert _rows(ingestion.ingest_loose_files(spark, folder)) == _want(want)


def test_malformed_lines_are_quarantined(spark, folder):
    want = []
    sources = [("remessas", r["ID_REMESSA"], n, d) for r in _table(folder, "remessas") for n, d in bf.top_members(r["CONTEUDO"])]
    sources += [("arquivos", r["ID_ARQUIVO"], r["NM_ARQUIVO"], r["CONTEUDO"]) for r in _table(folder, "arquivos")]
    for origem, oid, name, data in sources:
        if not name.endswith(".csv"):
            continue
        header, lines = bf.parse_file(data)
        want += [(origem, oid, name, linha, len(header), campos, texto) for linha, _, campos, texto in lines if campos != len(header)]
    assert _rows(ingestion.malformed_line_quarantine(spark, folder)) == _want(want)


def test_routes(spark, folder):
    names = {n for r in _table(folder, "remessas") for n, _ in bf.top_members(r["CONTEUDO"]) if n.endswith(".csv")}
    names |= {r["NM_ARQUIVO"] for r in _table(folder, "arquivos") if r["NM_ARQUIVO"].endswith(".csv")}
    assert _rows(ingestion.route_by_filename(spark, folder)) == _want([(n, bf.route(n)) for n in names])


EXPECTED = {
    "pacientes": ["ID_PACIENTE", "IC_SEXO", "AA_NASCIMENTO", "CD_PAIS", "CD_UF", "CD_MUNICIPIO", "CD_CEPREDUZIDO"],
    "exames": ["ID_PACIENTE", "DT_COLETA", "DE_ORIGEM", "DE_EXAME", "DE_ANALITO", "DE_RESULTADO", "DE_UNIDADE", "DE_VALOR_REFERENCIA"],
}


def _header_row(origem, oid, name, data):
    table = bf.route(name)
    if table not in EXPECTED:
        return None
    text = data.decode("utf-8", "replace")
    if text.startswith("﻿"):
        text = text[1:]
    first = next((line for line in text.split("\n") if line.rstrip("\r")), "")
    names = first.rstrip("\r").split("|") if first.endswith("\r") else first.split("|")
    names = [n[:-1] if n.endswith("\r") else n for n in names]
    expected = list(EXPECTED[table])
    accepted = set(expected)
    slot = {n: i for i, n in enumerate(expected)}
    if table == "exames":
        accepted.add("CD_UNIDADE")
        slot["CD_UNIDADE"] = slot["DE_UNIDADE"]
        if "CD_UNIDADE" in names and "DE_UNIDADE" not in names:
            expected = ["CD_UNIDADE" if n == "DE_UNIDADE" else n for n in expected]
    missing = sorted(set(expected) - set(names))
    extras = sorted(set(names) - accepted)
    pos = [slot[n] for n in names if n in accepted]
    return (origem, oid, name, table, missing, extras, pos == sorted(pos))


def test_header_conformance(spark, folder):
    want = []
    for r in _table(folder, "remessas"):
        for n, d in bf.top_members(r["CONTEUDO"]):
            if n.endswith(".csv"):
                want.append(_header_row("remessas", r["ID_REMESSA"], n, d))
    for r in _table(folder, "arquivos"):
        if r["NM_ARQUIVO"].endswith(".csv"):
            want.append(_header_row("arquivos", r["ID_ARQUIVO"], r["NM_ARQUIVO"], r["CONTEUDO"]))
    assert _rows(ingestion.header_conformance(spark, folder)) == _want([w for w in want if w])


def test_raw_snapshot_keeps_the_latest_successful_load_per_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = _table(folder, "remessas")
    loads = sorted(rows, key=lambda r: (r["DT_RECEBIMENTO"], r["ID_REMESSA"]))
    winner = {}
    for r in loads:
        if bf.archive_failure(r["CONTEUDO"]):
            continue
        for name, _ in bf.top_members(r["CONTEUDO"]):
            if name.endswith(".csv"):
                winner[bf.route(name)] = r["ID_REMESSA"]
    want = [row for row in bf.archive_lines(rows) if winner.get(row[3]) == row[0]]
    assert _rows(ingestion.raw_snapshot_latest(spark, folder)) == _want(want)
