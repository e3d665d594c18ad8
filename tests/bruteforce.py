"""Plain-Python restatements of the ingestion rules, used as test oracles."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import zipfile


def split_fields(line: str) -> list[str]:
    out, at = [], 0
    while True:
        close = line.find('"', at + 1) if line[at : at + 1] == '"' else -1
        if close > 0 and line[close + 1 : close + 2] in ("", "|"):
            end = close + 1
        else:
            end = line.find("|", at) if "|" in line[at:] else len(line)
        out.append(line[at:end])
        if end >= len(line):
            return out
        at = end + 1


def unquote(f: str) -> str:
    return f[1:-1] if len(f) >= 2 and f[0] == f[-1] == '"' and '"' not in f[1:-1] else f


def parse_file(data: bytes):
    """(header names, [(linha, values dict, campos, texto)]) of one CSV file."""
    text = data.decode("utf-8", "replace")
    if text.startswith("﻿"):
        text = text[1:]
    lines = []
    for piece in text.split("\n"):
        if piece.endswith("\r"):
            piece = piece[:-1]
        if piece:
            lines.append(piece)
    if not lines:
        return [], []
    header = [unquote(h) for h in split_fields(lines[0])]
    rows = []
    for i, line in enumerate(lines[1:], start=1):
        raw = split_fields(line)
        vals = [unquote(v) or None for v in raw]
        values = {}
        for j, h in enumerate(header):
            values.setdefault(h, vals[j] if j < len(vals) else None)
        rows.append((i, values, len(raw), line))
    return header, rows


def route(name: str):
    stem = name[: -len(".csv")] if name.endswith(".csv") else name
    parts = stem.split("_")
    return parts[1].lower() if len(parts) > 1 else None


def utc_day(ts: dt.datetime) -> dt.date:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.date()


def top_members(data: bytes):
    zf = zipfile.ZipFile(io.BytesIO(data))
    return [(i.filename, zf.read(i)) for i in zf.infolist() if "/" not in i.filename]


def archive_failure(data: bytes):
    zf = zipfile.ZipFile(io.BytesIO(data))
    csv = [i.filename for i in zf.infolist() if "/" not in i.filename and i.filename.endswith(".csv")]
    if not csv:
        return "sem_csv"
    if any("_" not in n[: -len(".csv")] for n in csv):
        return "nome_invalido"
    return None


def archive_lines(rows):
    """ingest_archives_to_raw rows from remessas rows (dicts)."""
    out = []
    for r in rows:
        if archive_failure(r["CONTEUDO"]):
            continue
        for name, data in top_members(r["CONTEUDO"]):
            if not name.endswith(".csv"):
                continue
            _, lines = parse_file(data)
            for linha, vals, _, _ in lines:
                out.append((r["ID_REMESSA"], r["NM_ARQUIVO"], name, route(name), linha, vals, utc_day(r["DT_RECEBIMENTO"])))
    return out


def history(rows):
    kept = {}
    for r in rows:
        day = utc_day(r["DT_RECEBIMENTO"])
        for name, data in top_members(r["CONTEUDO"]):
            key = (day, name)
            cand = ((r["DT_RECEBIMENTO"], r["ID_REMESSA"]), r["NM_ARQUIVO"], r["ID_REMESSA"], len(data), hashlib.sha256(data).hexdigest())
            if key not in kept or cand[0] > kept[key][0]:
                kept[key] = cand
    return [(d, m, v[1], v[2], v[3], v[4]) for (d, m), v in kept.items()]


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
