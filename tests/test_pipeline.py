"""The whole lake from archives, against SQL over a plain-Python raw snapshot."""

import os

import duckdb
import pandas as pd
import pyarrow.parquet as pq

from lablake.plans import pipeline
from lablake.plans.service import QUALITATIVE_REPORT_SQL
from tests import bruteforce as bf


def _raw_snapshot(remessas):
    loads = sorted(remessas, key=lambda r: (r["DT_RECEBIMENTO"], r["ID_REMESSA"]))
    tables = {}
    for r in loads:
        if bf.archive_failure(r["CONTEUDO"]):
            continue
        written = {}
        for name, data in bf.top_members(r["CONTEUDO"]):
            if name.endswith(".csv"):
                t = bf.route(name)
                _, lines = bf.parse_file(data)
                written.setdefault(t, []).extend(
                    dict(vals, DT_CARGA=bf.utc_day(r["DT_RECEBIMENTO"])) for _, vals, _, _ in lines
                )
        tables.update(written)
    return tables


def test_lake_end_to_end_matches_report_on_raw_snapshot(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    remessas = pq.read_table(os.path.join(folder, "remessas.parquet")).to_pylist()
    raw = _raw_snapshot(remessas)
    con = duckdb.connect()
    for t in ("pacientes", "exames"):
        df = pd.DataFrame(raw[t])
        for c in ("DE_UNIDADE",) if t == "exames" else ():
            if c not in df:
                df[c] = None
        con.register(f"{t}_df", df)
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM {t}_df")
    want = sorted(con.execute(QUALITATIVE_REPORT_SQL).fetchall(), key=lambda r: r[2])
    got = [tuple(r) for r in pipeline.lake_end_to_end(spark, folder).orderBy("posicao").collect()]
    assert got == [tuple(r) for r in want]
    assert len(got) > 0
