"""Find the phrases of each language whose words keep company far more than by chance.

Frequent word runs are found in two steps. First, every run is counted under a
64-bit hash in Misra-Gries summaries, one for each hash partition, which tasks
fill in parts and which are then merged. A summary has room for more entries than
its partition's total count divided by the threshold, so no frequent run can fall
out. What stays is marked in a table of bits. Second, the texts are read again,
and the marked runs are counted exactly, by their words. Runs of three words and
more enter only where all their pairs were marked.

Phrases are then scored with whole numbers alone, and those that mostly occur
inside a longer phrase are dropped.

Odd rows: a null, empty or blank text has no words. A null language counts as
``und``. Repeated rows count as often as they occur, texts may be of any length,
and an empty table gives no rows. Only the text and the language are read, so
further columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lablake.llm.order import stored
from lablake.sources.shipping import ship_package
from lablake.sources.tables import read_table

ship_package()

#: Tasks read texts in stretches of about so many bytes, and hand on counts of about so many runs at a time.
STRETCH_BYTES = 4 << 20
RUNS_AT_ONCE = 2 << 20

BLANKS = b" \t"
BREAKS = b".,;:!?\n\x0b\x0c\r"


@dataclass(frozen=True)
class Mining:
    """What counts as a phrase: how often it occurs, how long it is, and how much of it may lie in a longer one.

    ``table_bits`` is the binary logarithm of the size of the table that marks
    frequent runs; 27 makes 16 MB, whatever the input. A fuller table marks more
    rare runs by chance, which costs time in the second step but changes no result.
    """

    threshold: int = 30
    longest: int = 4
    covered_percent: int = 80
    most: int = 2000
    table_bits: int = 27


# ------------------------------------------------------- words of many texts


@dataclass(frozen=True)
class Words:
    """All words of some texts in order: their number in ``spelling``, their piece and their language."""

    word: np.ndarray
    piece: np.ndarray
    lang: np.ndarray
    spelling: pa.Array
    langs: list[str]


def _split(texts: pa.Array, langs: pa.Array) -> Words:
    """Lower-case A-Z and cut UTF-8 texts into pieces and words, all at once."""
    kind, lower = np.zeros(256, np.uint8), np.arange(256, dtype=np.uint8)
    kind[list(BLANKS)], kind[list(BREAKS)] = 1, 2
    lower[65:91] += 32
    texts = pa.concat_arrays([texts.fill_null(b"")])
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    kinds = kind[data]
    in_word = kinds == 0
    opens = np.zeros(len(data) + 1, bool)
    opens[ends] = True
    opens = opens[:-1]
    starts = in_word.copy()
    starts[1:] &= ~in_word[:-1] | opens[1:]
    at = np.flatnonzero(starts)
    pieces = np.cumsum((kinds == 2) | opens, dtype=np.int32)[at]
    letters = np.cumsum(in_word, dtype=np.int32)
    offsets = np.append(letters[at] - 1, letters[-1:] if len(at) else 0).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(lower[data[in_word]])]
    ).dictionary_encode()
    langs = langs.fill_null("und").dictionary_encode()
    each = np.diff(np.searchsorted(at, ends))
    return Words(
        words.indices.to_numpy().astype(np.int64),
        pieces,
        np.repeat(langs.indices.to_numpy().astype(np.int64), each),
        words.dictionary,
        langs.dictionary.to_pylist(),
    )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of (text, lang) batches, in stretches of bounded size."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(0)).fill_null(0).to_numpy().astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + STRETCH_BYTES, side="right")))
            yield _split(*(c.slice(start, stop - start) for c in batch.columns))
            pa.default_memory_pool().release_unused()
            start = stop


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _run_hashes(words: Words, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... words from each word on: their hash, and whether they stay in one piece."""
    digest = lambda values: np.array([xxhash.xxh3_64_intdigest(v) for v in values], np.uint64)
    own = digest(words.spelling.to_pylist())[words.word] if len(words.word) else np.zeros(0, np.uint64)
    run = _mixed(own ^ digest(words.langs)[words.lang]) if len(own) else own
    for length in range(1, longest + 1):
        if length > 1:
            run = _mixed(run[: len(own) - length + 1] * np.uint64(0xBF58476D1CE4E5B9) + own[length - 1 :])
        yield run, words.piece[: len(run)] == words.piece[len(words.piece) - len(run) :]
        if len(run) < 2:
            return


def _marked(table: np.ndarray, bits: int, run: np.ndarray) -> np.ndarray:
    at = run >> np.uint64(64 - bits)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


# -------------------------------------------------- first step: the summaries


class Summary:
    """A Misra-Gries summary of counted hashes; ``lost`` bounds by how much any count may be too low."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.held += len(keys)
        if self.held > max(self.capacity, 1 << 18):
            self.merge()

    def merge(self) -> None:
        """Add up what was added since; beyond the capacity, take the next largest count off all."""
        keys, counts = (np.concatenate(x) for x in zip((self.keys, self.counts), *self.waiting))
        self.waiting, self.held = [], 0
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
        keys, counts = keys[first], np.add.reduceat(counts[order], first) if len(first) else counts
        if len(keys) > self.capacity:
            cut = np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1]
            self.lost += int(cut)
            keys, counts = keys[counts > cut], counts[counts > cut] - cut
        self.keys, self.counts = keys, counts

    def frequent(self, threshold: int) -> np.ndarray:
        """All keys that may have been counted ``threshold`` times or more."""
        self.merge()
        return self.keys[self.counts + self.lost >= threshold]


def mark_frequent(docs: DataFrame, lengths: range, mining: Mining, partitions: int, table: np.ndarray | None) -> np.ndarray:
    """A table of bits in which every frequent run of these lengths is marked.

    With the ``table`` of pairs, only runs all of whose pairs are marked there are counted.
    ``partitions`` is a power of two; each covers a range of hashes.
    """
    bits, threshold, shift = mining.table_bits, mining.threshold, 64 - (partitions.bit_length() - 1)

    def runs(words: Words) -> Iterator[np.ndarray]:
        allowed = None
        for length, (run, whole) in enumerate(_run_hashes(words, lengths[-1]), 1):
            if table is not None and length == 2:
                allowed = _marked(table, bits, run) & whole
            elif table is not None and length > 2:
                allowed = allowed[:-1] & allowed[1:]
                whole = whole & allowed
            if length in lengths:
                yield run[whole]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> Iterator[pa.RecordBatch]:
            keys, counts = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            part = (keys >> np.uint64(shift)).astype(np.int64) if partitions > 1 else np.zeros(len(keys), np.int64)
            edges = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(keys) else np.zeros(0, int)
            spans = list(zip(edges, [*edges[1:], len(keys)]))
            kinds = {"part": pa.int64(), "mass": pa.int64(), "keys": pa.binary(), "counts": pa.binary()}
            for a, b in spans:
                # A row that only tells how much is to come; it is sorted before the counts themselves.
                ahead = {"part": int(part[a]), "mass": int(counts[a:b].sum())}
                found = {"part": int(part[a]), "mass": 0, "keys": keys[a:b].tobytes(), "counts": counts[a:b].astype("<u4").tobytes()}
                yield pa.RecordBatch.from_pylist([ahead, found], schema=pa.schema(kinds))

        for words in _stretches(batches):
            for run in runs(words):
                waiting.append(run)
                if sum(map(len, waiting)) >= RUNS_AT_ONCE:
                    yield from counted()
        if waiting:
            yield from counted()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marks(part: int, summary: Summary) -> pa.RecordBatch:
            own = np.zeros(max(1, (1 << bits) // partitions), bool)
            own[(summary.frequent(threshold) >> np.uint64(64 - bits)).astype(np.int64) % len(own)] = True
            return pa.record_batch([pa.array([part]), pa.array([np.packbits(own, bitorder="little").tobytes()])], names=["part", "marks"])

        current, mass, summary = None, 0, None
        for batch in batches:
            for part, more, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if part != current:
                    if summary:
                        yield marks(current, summary)
                    current, mass, summary = part, 0, None
                if keys is None:
                    mass += more
                else:
                    summary = summary or Summary(mass // threshold + 1)
                    summary.add(np.frombuffer(keys, np.uint64), np.frombuffer(counts, "<u4").astype(np.int64))
        if summary:
            yield marks(current, summary)

    parts = (
        docs.mapInArrow(summarise, "part long, mass long, keys binary, counts binary")
        .repartition(partitions, "part")
        .sortWithinPartitions("part", F.col("keys").isNotNull())
        .mapInArrow(merge, "part long, marks binary")
    )
    marked = np.zeros((1 << bits) // 8, np.uint8)
    size = len(marked) // partitions
    for row in parts.toLocalIterator():
        marked[row.part * size : (row.part + 1) * size] = np.frombuffer(row.marks, np.uint8)
    return marked


# --------------------------------------------------- second step: exact counts


def frequent_runs(docs: DataFrame, mining: Mining = Mining()) -> DataFrame:
    """(lang, phrase, words, count) of every run of words that reaches the threshold.

    ``docs`` has text and lang. One row for each language, without a phrase,
    counts all its words.
    """
    docs = docs.select(F.col("text").cast("string").cast("binary").alias("text"), F.col("lang").cast("string").alias("lang"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Room for a million entries in a partition's summary.
    partitions = 1 << max(6, min(20, mining.table_bits - 3, (size // mining.threshold >> 20).bit_length()))
    bits, longest = mining.table_bits, mining.longest
    table = mark_frequent(docs, range(1, min(2, longest) + 1), mining, partitions, None)
    if longest > 2:
        table |= mark_frequent(docs, range(3, longest + 1), mining, partitions, table)
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("words", pa.int32()), ("count", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _stretches(batches):
            langs = pa.array(words.langs, pa.string())
            total = np.bincount(words.lang, minlength=len(langs))
            none = pa.nulls(len(langs), pa.binary())
            yield pa.record_batch([langs, none, pa.array(np.zeros(len(langs), np.int32)), pa.array(total)], schema=schema)
            # A number for each distinct run that starts here, one word shorter; -1 where it isn't frequent.
            shorter = words.lang
            for length, (run, whole) in enumerate(_run_hashes(words, longest), 1):
                shorter = shorter[: len(run)]
                at = np.flatnonzero(whole & (shorter >= 0) & _marked(table, bits, run))
                pair = (shorter[at] << 32) | words.word[at + length - 1]
                _, first, number, counts = np.unique(pair, return_index=True, return_inverse=True, return_counts=True)
                shorter = np.full(len(run), -1)
                shorter[at] = number
                spelt = [words.spelling.take(pa.array(words.word[at[first] + i])) for i in range(length)]
                phrase = pc.binary_join_element_wise(*spelt, b" ")
                sizes = pa.array(np.full(len(first), length, np.int32))
                yield pa.record_batch([langs.take(pa.array(words.lang[at[first]])), phrase, sizes, pa.array(counts)], schema=schema)

    counted = docs.mapInArrow(count, "lang string, phrase binary, words int, count long")
    sums = counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("count").alias("count"))
    return sums.where((F.col("count") >= mining.threshold) | (F.col("words") == 0))


def collocations(docs: DataFrame, mining: Mining = Mining()) -> DataFrame:
    """The best phrases of each language; see :class:`Mining`.

    A phrase that occurs ``a`` times is cut in two where that looks least
    fitting: ``l`` and ``r`` count its parts, and the score is
    floor(2,000,000 * a / (l + r)), a million for parts that only occur together.
    """
    runs = stored(frequent_runs(docs, mining), "frequent-runs")
    totals = runs.where("words = 0").select("lang", F.col("count").alias("n"))
    phrases = runs.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))
    spelt = phrases.withColumn("_w", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("_w", start, length), " ")
    cuts = spelt.select(
        "lang", "phrase", "a",
        F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
            k.alias("k"), part(F.lit(1), k).alias("first"), part(k + 1, F.col("words") - k).alias("rest")
        ))).alias("cut"),
    ).select("lang", "phrase", "a", "cut.*")
    known = lambda name, count: runs.where("words > 0").select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    scored = cuts.join(known("first", "l"), ["lang", "first"]).join(known("rest", "r"), ["lang", "rest"]).withColumn(
        "score", F.expr("CAST(a AS DECIMAL(19, 0)) * 2000000 div (CAST(l AS DECIMAL(19, 0)) + r)")
    )
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
    inner = spelt.where("words > 2").select(
        "lang", "a",
        F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda m: F.transform(
            F.sequence(F.lit(1), F.col("words") - m + 1), lambda i: part(i, m)
        )))).alias("phrase"),
    ).groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    covered = F.col("_longer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * mining.covered_percent
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a language's phrases first, so that no task ranks them all.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    share = F.pmod(F.xxhash64("phrase"), F.lit(shares))
    return (
        worst.join(inner, ["lang", "phrase"], "left")
        .where(~F.coalesce(covered, F.lit(False)))
        .select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order)))
        .where(F.col("rank") <= mining.most)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("rank") <= mining.most)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of each language in all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
