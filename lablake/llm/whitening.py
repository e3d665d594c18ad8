"""Whiten embeddings by a singular value decomposition that never forms a covariance.

Vectors become whole numbers on a fixed grid. Each distinct vector counts once in
the fit. Tasks reduce their centred rows to small triangular factors by QR
decomposition, block by block, and the factors are reduced in turn until one R
is left. Where the job started, R (as wide as a vector, however many rows there
are) is brought to bidiagonal form by Householder reflections, differential qd
steps with shifts find its singular values to high relative accuracy, and twisted
factorisations give the directions. Each row is then projected on its own.

Odd rows: a vector that is null or holds null or non-finite entries is left out,
and so is one whose length differs from the most common one. Repeated rows each
get their result but count once in the fit. Directions without variance, as when
there are fewer distinct vectors than dimensions, can't be whitened and give no
rows. An empty table gives no rows. Only the id and the vector are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from lablake.llm.order import stored
from lablake.sources.shipping import ship_package
from lablake.sources.tables import read_table

ship_package()

GRID, SHIFT = 64, 1_000_000
BLOCK_ROWS = 4096
EPS = np.finfo(np.float64).eps


# ------------------------------------------------- a small matrix, locally


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections from both sides: diagonal, superdiagonal, and V with r = U B V'."""
    a, n = r.astype(np.float64).copy(), r.shape[1]
    v = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray | None:
        """Unit normal of the reflection that moves ``x`` onto its first axis."""
        size = np.linalg.norm(x)
        if size == 0 or not np.any(x[1:]):
            return None
        u = x / size
        u[0] += math.copysign(1.0, u[0])
        return u / np.linalg.norm(u)

    for k in range(n):
        if (u := mirror(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < n - 2 and (u := mirror(a[k, k + 1 :])) is not None:
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd step with a shift; None if the shift passes the smallest value."""
    d, new_q, new_e = q[0] - shift, [], []
    for link, following in zip(e, q[1:]):
        if d < 0:
            return None
        top = d + link
        share = following / top if top > 0 else 1.0
        new_q.append(top)
        new_e.append(link * share)
        d = d * share - shift
    return None if d < 0 else ([*new_q, d], new_e)


def singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Singular values of a bidiagonal matrix, largest first, by differential qd steps.

    Without a shift a step only adds, multiplies and divides, so small values
    keep their digits. A shift that passes the smallest value is tried again
    at a quarter, and at last left out.
    """
    parts = [((np.asarray(diagonal, float) ** 2).tolist(), (np.asarray(above, float) ** 2).tolist(), 0.0)]
    found = []
    while parts:
        q, e, moved = parts.pop()
        while e:
            small = [i for i, link in enumerate(e) if link <= EPS**2 * max(q[i], q[i + 1], moved)]
            if small:
                cut = small[-1] + 1
                parts.append((q[:cut], e[: cut - 1], moved))
                q, e = q[cut:], e[cut:]
                continue
            if q[-1] > 2 * q[0]:  # steps settle the small end first, so put it last
                q, e = q[::-1], e[::-1]
            shift = max(0.0, q[-1] + e[-1] - math.sqrt(q[-2] * e[-1]))
            while (done := _qd_step(q, e, shift)) is None:
                shift = shift / 4 if shift > EPS * (moved + q[-1]) else 0.0
            (q, e), moved = done, moved + shift
        found += [math.sqrt(x + moved) for x in q]
    return np.array(sorted(found, reverse=True))


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Factor B'B - value from both ends; return how well each row is a meeting point, and the factors."""
    n, square, ratio = len(diagonal), diagonal**2, above / diagonal[:-1]
    tiny = np.finfo(np.float64).tiny / EPS
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    from_top, from_end = np.zeros(n), np.zeros(n)
    s = -value
    for i in range(n - 1):
        from_top[i] = s
        pivot = s + square[i] or tiny
        down[i] = square[i] * ratio[i] / pivot
        s = down[i] * ratio[i] * s - value
    from_top[-1] = s
    p = square[-1] - value
    for i in reversed(range(n - 1)):
        from_end[i + 1] = p
        share = square[i] / (square[i] * ratio[i] ** 2 + p or tiny)
        up[i] = ratio[i] * share
        from_end[i] = p = p * share - value
    meeting = from_top + np.append([from_end[i + 1] * up[i] / ratio[i] for i in range(n - 1)], square[-1])
    return meeting, [down, up]


def directions(diagonal: np.ndarray, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values, largest first, and the right singular vectors of a bidiagonal matrix, as columns.

    A vector is solved outwards from the row where the factorisations from both
    ends meet best. Values closer than a thousandth share a subspace; there,
    vectors are made orthogonal to those before them.
    """
    n, scale = len(diagonal), max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    diagonal = np.where(np.abs(diagonal) <= EPS**2 * scale, EPS**2 * scale, diagonal)
    cuts = [0, *(np.flatnonzero(np.abs(above) <= EPS * scale) + 1).tolist(), n]
    values, vectors = [], []
    for start, end in zip(cuts, cuts[1:]):
        d, b = diagonal[start:end], above[start : end - 1]
        own: list[tuple[float, np.ndarray]] = []
        for value in singular_values(d, b):
            near = [v for other, v in own if other - value <= 1e-3 * other]
            z = np.ones(1)
            if end - start > 1:
                meeting, (down, up) = _twisted(d, b, value**2)
                for at in np.argsort(np.abs(meeting)):
                    z = np.zeros(end - start)
                    z[at] = 1.0
                    for i in reversed(range(at)):
                        z[i] = -down[i] * z[i + 1]
                    for i in range(at, end - start - 1):
                        z[i + 1] = -up[i] * z[i]
                    z /= np.linalg.norm(z)
                    for _ in range(2):
                        for v in near:
                            z -= (v @ z) * v
                    if np.linalg.norm(z) > 0.01:
                        break
            own.append((value, z / np.linalg.norm(z)))
        for value, z in own:
            values.append(value)
            vectors.append(np.concatenate([np.zeros(start), z, np.zeros(n - end)]))
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.array(vectors)[order].T


# ------------------------------------------------------------ all vectors


@dataclass(frozen=True)
class Whitening:
    """What a fit found: ``rows`` distinct grid vectors with their sums, and the directions to keep."""

    rows: int
    totals: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    components: np.ndarray


def grid_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, ``x``): usable vectors as whole numbers, 64 steps to the unit.

    Entries beyond 2^40 steps don't fit the grid; their vectors are left out like non-finite ones.
    """
    steps = lambda c: c.cast("double") * GRID
    usable = F.forall(vector_column, lambda c: F.coalesce(F.abs(steps(c)) < 2.0**40, F.lit(False)))
    rows = vectors.select(id_column, vector_column).where(F.col(vector_column).isNotNull() & usable)
    lengths = rows.groupBy(F.size(vector_column).alias("_size")).count().orderBy(F.desc("count"), F.desc("_size"))
    usual = lengths.first()
    rows = rows.where(F.size(vector_column) == (usual._size if usual else 0))
    return rows.select(id_column, F.transform(vector_column, lambda c: F.floor(steps(c)) + SHIFT).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _centred(x: np.ndarray, rows: int, totals: np.ndarray) -> np.ndarray:
    """n * (x - mean), exact in 64-bit whole numbers."""
    return x * rows - totals


def triangular_factor(fit: DataFrame, rows: int, totals: np.ndarray, fan_in: int = 32) -> np.ndarray:
    """R of the QR decomposition of all centred rows; ``fan_in`` factors are reduced to one at a time."""
    width = len(totals)
    schema = pa.schema([("r", pa.list_(pa.float64()))])

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for block in blocks:
            for start in range(0, len(block), BLOCK_ROWS):
                r = np.linalg.qr(np.vstack([r, block[start : start + BLOCK_ROWS]]), mode="r")
        yield pa.record_batch([pa.array(list(r), schema.field(0).type)], schema=schema)

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(_centred(_matrix(b.column(0), width), rows, totals) / rows for b in batches)

    def of_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(_matrix(b.column(0), width) for b in batches)

    factors = fit.select("x").mapInArrow(of_rows, "r array<double>")
    parts = fit.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // fan_in)
        factors = factors.repartition(parts).mapInArrow(of_factors, "r array<double>")
    r = np.array([row.r for row in factors.collect()]).reshape(-1, width)
    return np.vstack([r, np.zeros((width - len(r), width))])


def fit_whitening(fit: DataFrame, most: int = 16) -> Whitening | None:
    """Fit on the distinct vectors in column ``x``; None if there are none. ``fit`` is read several times."""
    first = fit.first()
    if not first:
        return None
    sums = fit.agg(F.count("*"), *[F.sum(F.get("x", F.lit(i))) for i in range(len(first.x))]).first()
    rows, totals = sums[0], np.array(sums[1:], np.int64)
    diagonal, above, reflections = bidiagonal(triangular_factor(fit, rows, totals))
    values, vectors = directions(diagonal, above)
    variances = values**2 / rows
    varied = (values > len(totals) * EPS * values.max(initial=0)) & (values > 0)
    keep = np.flatnonzero(varied)[:most]
    explained = variances[keep] / variances.sum() if len(keep) else variances[keep]
    return Whitening(rows, totals, variances[keep], explained, (reflections @ vectors)[:, keep])


def whitened(rows: DataFrame, model: Whitening) -> DataFrame:
    """Replace ``x`` by ``deviation`` and ``whitened``, one number per component.

    ``deviation`` is the sum over dimensions of (n * x - total)^2; null where it exceeds 64 bits.
    """
    width, kept = len(model.totals), [c for c in rows.columns if c != "x"]
    scale = model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _centred(_matrix(batch.column("x"), width), model.rows, model.totals)
            fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            far = pa.array((away**2).sum(axis=1), mask=~fits)
            flat = pa.array(((away / model.rows) @ scale).ravel())
            ends = pa.array(np.arange(len(away) + 1, dtype=np.int32) * scale.shape[1])
            columns = [*(batch.column(c) for c in kept), far, pa.ListArray.from_arrays(ends, flat)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "deviation", "whitened"])

    out = StructType([rows.schema[c] for c in kept]).add("deviation", "long").add("whitened", ArrayType(DoubleType()))
    return rows.select(*kept, "x").mapInArrow(project, out)


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """The largest absolute entry of the whitened fit's covariance minus the identity."""
    size = len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            w = _matrix(batch.column(0), size)
            total += w.T @ w
        yield pa.record_batch([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], names=["at", "value"])

    sums = whitened(fit.select("x"), model).select("whitened").mapInArrow(products, "at int, value double")
    entries = sums.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()
    covariance = np.array([e.value for e in entries]).reshape(size, size) / model.rows
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitened embeddings, one row per vector and component."""
    rows = grid_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fit)
    if model is None or not len(model.variances):
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    explained = F.lit(model.explained.tolist())
    return whitened(rows, model).select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(explained, "pos").alias("explained"),
        F.lit(identity_error(fit, model)).alias("identity_error"),
    )
