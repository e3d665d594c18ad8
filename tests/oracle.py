"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("pacientes", "exames", "remessas", "arquivos")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, tables_dir: str, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_duck(duck(tables_dir), sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
