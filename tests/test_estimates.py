"""Approximate, sampled and iterative jobs against exact brute-force answers."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from lablake.plans import estimates, service
from lablake.plans.sql import MART_SQL, VALID_EXAMS_SQL, number_sql
from tests.oracle import duck


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_patient_estimates_within_five_percent(spark, folder):
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in duck(folder).execute(
            f"SELECT CD_UF, DE_ANALITO, count(*), count(DISTINCT ID_PACIENTE) FROM ({MART_SQL}) "
            "WHERE DE_ANALITO IS NOT NULL GROUP BY ALL"
        ).fetchall()
    }
    got = {(r.CD_UF, r.DE_ANALITO): (r.linhas, r.pacientes_aprox) for r in estimates.approx_distinct_patients(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (rows, approx) in got.items():
        assert rows == exact[k][0]
        assert abs(approx - exact[k][1]) <= 0.05 * exact[k][1]


def test_quantiles_within_rank_bounds(spark, folder):
    values = defaultdict(list)
    sql = f"SELECT DE_ANALITO, DE_UNIDADE, {number_sql('DE_RESULTADO')} FROM ({VALID_EXAMS_SQL})"
    for a, u, v in duck(folder).execute(sql).fetchall():
        if v is not None:
            values[(a, u)].append(v)
    got = estimates.approx_result_quantiles(spark, folder).collect()
    assert {(r.DE_ANALITO, r.DE_UNIDADE) for r in got} == set(values)
    for r in got:
        vs = sorted(values[(r.DE_ANALITO, r.DE_UNIDADE)])
        n = len(vs)
        assert r.n == n
        for q, ans in ((0.05, r.p05), (0.5, r.mediana), (0.95, r.p95)):
            lo = vs[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = vs[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= ans <= hi


def test_top_results_bounds(spark, folder):
    counts = Counter(
        r[0] for r in duck(folder).execute(f"SELECT DE_RESULTADO FROM ({VALID_EXAMS_SQL})").fetchall()
    )
    total = sum(counts.values())
    got = estimates.approx_top_results(spark, folder).collect()
    assert len(got) <= 20 and len({r.DE_RESULTADO for r in got}) == len(got)
    for r in got:
        assert abs(r.contagem_aprox - counts[r.DE_RESULTADO]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[:20][-1]
    names = {r.DE_RESULTADO for r in got}
    for value, c in counts.items():
        if c > twentieth + 0.002 * total:
            assert value in names


def test_sample_is_reproducible_sub_multiset_of_right_size(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    mart = service.mart_frame(spark, folder)
    full = Counter(tuple(r) for r in mart.collect())
    a = estimates.sample_mart_by_state(spark, folder, seed=7).collect()
    b = estimates.sample_mart_by_state(spark, folder, seed=7).collect()
    assert Counter(tuple(r) for r in a) == Counter(tuple(r) for r in b)
    assert not (Counter(tuple(r) for r in a) - full)
    per_state = Counter(r[-1] for r in full.elements())
    got = Counter(r.CD_UF for r in a)
    for state, n in per_state.items():
        assert abs(got[state] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def _trim(vs):
    vs = np.array(vs, dtype=float)
    passes = 0
    while True:
        m, s = vs.mean(), vs.std()
        keep = ~(np.abs(vs - m) > 3 * s)
        if keep.all():
            return len(vs), passes, m, s
        vs = vs[keep]
        passes += 1


def test_trimmed_intervals_match_numpy(spark, folder):
    values = defaultdict(list)
    sql = f"SELECT DE_ANALITO, DE_UNIDADE, {number_sql('DE_RESULTADO')} FROM ({VALID_EXAMS_SQL})"
    for a, u, v in duck(folder).execute(sql).fetchall():
        if v is not None:
            values[(a, u)].append(v)
    got = {(r.DE_ANALITO, r.DE_UNIDADE): r for r in estimates.reference_interval_trimmed(spark, folder).collect()}
    assert set(got) == set(values)
    for k, vs in values.items():
        n_final, passes, m, s = _trim(vs)
        r = got[k]
        assert (r.n_inicial, r.n_final, r.iteracoes) == (len(vs), n_final, passes)
        assert r.media == pytest.approx(m, rel=1e-9, abs=1e-9)
        assert r.desvio == pytest.approx(s, rel=1e-6, abs=1e-9)
        assert r.limite_inferior == pytest.approx(m - 1.96 * s, rel=1e-6, abs=1e-6)
