"""Packed token-id matrices by best-fit decreasing, ready for a training loader.

Documents longer than a row are cut into row-sized pieces and a rest, without
losing a token. Pieces are placed longest first, each into the open row with the
least room that still takes it; a segment tree over the rooms finds that row.
Every row of the result is one matrix row: padded ids, where each document
piece ends, and positions that start again at 0 with each piece.

Odd rows: a null or empty text has only its end token. Repeated rows are packed
as often as they occur. An empty table gives no rows. Only the id and the text
are read, so further columns don't matter.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lablake.llm.tokens import encoder, packed_in_windows, sequence_base, token_ids, vocabulary_json
from lablake.sources.tables import read_table

ROW_TOKENS = 2048
WINDOW = 4096


class Rooms:
    """Open rows by the room they have left: a segment tree of counts over all possible rooms."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list] = [[] for _ in range(most + 1)]

    def add(self, room: int, row: list) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, least: int) -> tuple[int, list] | None:
        """Remove and return the row with the smallest room of at least ``least``."""
        node = least + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child has nothing larger beside it
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(pieces: list, capacity: int) -> list[tuple[float, list]]:
    """Rows of pieces (whose last item is the array of ids), each with the share it fills."""
    rooms = Rooms(capacity)
    for piece in sorted(pieces, key=lambda p: -len(p[-1])):
        room, row = rooms.take(len(piece[-1])) or (capacity, [])
        row.append(piece)
        rooms.add(room - len(piece[-1]), row)
    return [(1 - room / capacity, row) for room, rows in enumerate(rooms.rows) for row in rows]


def token_matrices(
    docs: DataFrame,
    vocabulary: str,
    end_id: int = 1,
    pad_id: int = 0,
    row_tokens: int = ROW_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Rows of ``row_tokens`` ids with their segments.

    ``ids`` and ``positions`` are little-endian unsigned 32-bit numbers.
    ``ends`` holds cumulative segment lengths from 0 on; ``doc_ids`` and
    ``starts`` say which document a segment is from and how many of its ids
    come before.
    """
    id_type = docs.schema[id_column].dataType
    schema = pa.schema(
        [
            ("sequence_id", pa.int64()),
            ("ids", pa.binary()),
            ("positions", pa.binary()),
            ("ends", pa.list_(pa.int32())),
            ("doc_ids", pa.list_(pa.int64() if id_type.typeName() == "long" else pa.string())),
            ("starts", pa.list_(pa.int64())),
        ]
    )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoding = encoder(vocabulary)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(encoding, text.as_py(), end_id)
                for start in range(0, len(ids), row_tokens):
                    yield doc_id, start, ids[start : start + row_tokens]

    def matrix_row(sequence_id: int, row: list) -> tuple:
        lengths = [len(ids) for _, _, ids in row]
        pad = row_tokens - sum(lengths)
        ids = np.concatenate([*(ids for _, _, ids in row), np.full(pad, pad_id, np.uint32)])
        positions = np.concatenate([np.arange(n, dtype=np.uint32) for n in [*lengths, pad]])
        ends = [0, *itertools.accumulate(lengths)]
        doc_ids, starts, _ = zip(*row)
        return sequence_id, ids.tobytes(), positions.tobytes(), ends, list(doc_ids), list(starts)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = packed_in_windows(pieces(batches), lambda p: best_fit_decreasing(p, row_tokens), WINDOW)
        made = (matrix_row(i, row) for i, row in enumerate(rows, sequence_base()))
        for some in itertools.batched(made, 256):
            yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*some), schema)], schema=schema)

    key = F.col(id_column) if id_type.typeName() == "long" else F.col(id_column).cast("string")
    kind = "bigint" if id_type.typeName() == "long" else "string"
    return docs.select(key.alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(
        pack,
        f"sequence_id bigint, ids binary, positions binary, ends array<int>, doc_ids array<{kind}>, starts array<bigint>",
    )


def document_token_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids."""
    return token_matrices(read_table(spark, tables_dir, "documents"), vocabulary_json())
