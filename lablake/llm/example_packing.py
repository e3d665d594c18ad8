"""Pack training examples under several limits at once, by the dot-product heuristic.

A sequence may hold so many tokens, so many segments and so many tokens that
bear loss. An open sequence repeatedly takes the example whose needs point most
in the direction of what it has left: the largest sum, over the limits, of need
times room. Examples that are too long for any limit are cut, and every id lies
in exactly one piece.

Odd rows: a null or empty text has only its end token; an example with no parts
likewise. Repeated rows are packed as often as they occur, and an empty table
gives no rows. Only ``id`` and ``parts`` are read.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lablake.llm.tokens import encoder, packed_in_windows, sequence_base, token_ids, vocabulary_json
from lablake.sources.tables import read_table

WINDOW = 2048


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], dtype=np.float64)


def fill_by_dot_product(pieces: list, limits: Limits) -> list[tuple[float, list]]:
    """Sequences of pieces, each with the share of its tokens used. A piece ends with (ids, loss tokens)."""
    if not pieces:
        return []
    most = limits.vector()
    needs = np.array([(len(p[-2]), 1, p[-1]) for p in pieces]) / most
    order = np.argsort(-needs.sum(axis=1), kind="stable")
    needs, left, packed = needs[order], order, []
    while len(left):
        room, row, open_ = np.ones(3), [], np.ones(len(left), bool)
        while True:
            fits = open_ & (needs <= room + 1e-9).all(axis=1)
            if not fits.any():
                break
            best = int(np.argmax(np.where(fits, needs @ room, -1.0)))
            row.append(pieces[left[best]])
            room, open_[best] = room - needs[best], False
        packed.append((1 - room[0], row))
        needs, left = needs[open_], left[open_]
    return packed


def _pieces(ids: np.ndarray, trained: np.ndarray, limits: Limits) -> Iterator[tuple[int, np.ndarray, int]]:
    """Cut one example so that each piece fits an empty sequence."""
    loss = np.concatenate([[0], np.cumsum(trained)])
    start = 0
    while start < len(ids):
        enough = int(np.searchsorted(loss, loss[start] + limits.loss_tokens, side="right")) - 1
        end = max(start + 1, min(start + limits.tokens, enough, len(ids)))
        yield start, ids[start:end], int(loss[end] - loss[start])
        start = end


def pack_examples(examples: DataFrame, vocabulary: str, limits: Limits = Limits(), end_id: int = 1) -> DataFrame:
    """One row for each piece: where it comes from, its ids, and its place in a sequence.

    ``examples`` has a bigint ``id`` and ``parts``, an array of structs
    (``text``, ``trained``) in order; only the tokens of trained parts bear
    loss. ``ids`` are little-endian unsigned 32-bit numbers.
    """
    schema = pa.schema(
        [("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
        + [(c, pa.int64()) for c in ("loss_tokens", "example_tokens", "sequence_id", "offset")]
    )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoding = encoder(vocabulary)
        for batch in batches:
            for example_id, parts in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts = [p for p in parts.as_py() or [] if p]
                each = [token_ids(encoding, p["text"]) for p in parts]
                trained = [np.full(len(ids), bool(p["trained"])) for ids, p in zip(each, parts)]
                ids = np.concatenate([*each, np.array([end_id], np.uint32)])
                trained = np.concatenate([*trained, [bool(parts[-1]["trained"]) if parts else True]])
                for start, own, loss in _pieces(ids, trained, limits):
                    yield example_id, start, len(ids), own, loss

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        packed = packed_in_windows(pieces(batches), lambda p: fill_by_dot_product(p, limits), WINDOW)
        for sequence_id, sequence in enumerate(packed, sequence_base()):
            offset = 0
            for example_id, start, total, ids, loss in sequence:
                yield example_id, start, len(ids), ids.tobytes(), loss, total, sequence_id, offset
                offset += len(ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in itertools.batched(rows(batches), 1024):
            yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*some), schema)], schema=schema)

    return examples.select("id", "parts").mapInArrow(
        pack,
        "id bigint, start bigint, length bigint, ids binary, loss_tokens bigint, example_tokens bigint, "
        "sequence_id bigint, offset bigint",
    )


#: Plain documents may be as short as their end token, so only the tokens limit how many a sequence takes.
PLAIN = Limits(segments=Limits.tokens)


def pack_documents(docs: DataFrame, vocabulary: str, limits: Limits = PLAIN) -> DataFrame:
    """Pack plain documents, all of whose tokens bear loss."""
    part = F.struct(F.col("text").cast("string").alias("text"), F.lit(True).alias("trained"))
    examples = docs.select(F.col("doc_id").cast("long").alias("id"), F.array(part).alias("parts"))
    return pack_examples(examples, vocabulary, limits)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; ids are given by their checksum."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_json())
    return packed.select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "loss_tokens",
    )
