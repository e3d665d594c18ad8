"""Byte-pair encoding and decoding by an index of where each pair occurs.

A task gathers the distinct words of its texts that it has not met before and
encodes them together. An index holds, for each pair of neighbouring symbols
that a merge rule joins, all its places in those words. The rules that have
places are applied in ascending rank, each to all its places at once; a merge only
changes the lists of the two pairs beside it, so a word of any length costs
little more than its letters.

Vocabularies are JSON files of the ``tokenizers`` library that drop white space,
such as those with word-end marks. The file's own rules clean the text and cut
it into words. Ids equal those of the library.

Odd rows: a null, empty or blank text has no ids and decodes to ''. Texts may be
of any length. Repeated rows are encoded as often as they occur, an empty table
gives no rows, and only the id and the text are read, so further columns don't
matter.
"""

from __future__ import annotations

import heapq
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from lablake.sources.shipping import ship_package
from lablake.sources.tables import read_table

ship_package()

VOCABULARY_FILE = "word_bpe_49k.json"

#: A task forgets its words beyond this many, to bound its memory; they are then encoded anew.
KNOWN_WORDS = 1_000_000
#: Rows leave a task in batches of about so many bytes.
BATCH_BYTES = 4 << 20

_BORDER, _GONE = -1, -2


def word_vocabulary(folder: str | None = None, file: str = VOCABULARY_FILE) -> str:
    """The vocabulary file's contents, read where the job starts and sent along with its tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as source:
        return source.read()


class PairIndex:
    """Merge rules of a vocabulary, applied to many words at once."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        """``rules`` are (left id, right id, merged id) in ascending rank, each joining what earlier ones made."""
        made: dict[int, int] = {}
        for rank, (left, right, merged) in enumerate(rules):
            if merged in made or left == merged or right == merged:
                raise ValueError(f"merge rule {rank} makes a token that another rule makes or uses before")
            made[merged] = rank
        if any(max(made.get(left, -1), made.get(right, -1)) >= rank for rank, (left, right, _) in enumerate(rules)):
            raise ValueError("a merge rule joins tokens that only later rules make")
        self.rules = rules
        pairs = np.array([(left << 32) | right for left, right, _ in rules], np.int64)
        order = np.argsort(pairs, kind="stable")
        # The last entry stops searches beyond all pairs.
        self.rank_of, self.pairs = np.append(order, -1), np.append(pairs[order], np.iinfo(np.int64).max)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, -1 where no rule joins them."""
        pair = np.where((left >= 0) & (right >= 0), (left << 32) | right, _GONE)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.rank_of[at], -1)

    def merge(self, words: list[list[int]]) -> list[bytes]:
        """The ids of every word after all merges, as little-endian unsigned 32-bit numbers."""
        symbols = np.array([_BORDER, *itertools.chain.from_iterable((*w, _BORDER) for w in words)], np.int64)
        after = np.arange(1, len(symbols) + 1)
        before = np.arange(-1, len(symbols) - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(starts: np.ndarray) -> None:
            """Enter the pairs that now start at these places into the index."""
            ranks = self._ranks(symbols[starts], symbols[after[starts]])
            order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0) :]
            ranks, starts = ranks[order], starts[order]
            edges = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])).tolist() if len(ranks) else []
            for a, b in zip(edges, [*edges[1:], len(ranks)]):
                rank = int(ranks[a])
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(starts[a:b])

        note(np.arange(len(symbols) - 1))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.rules[rank]
            at = np.concatenate(places.pop(rank))
            at = np.unique(at[(symbols[at] == left) & (symbols[after[at]] == right)])
            if left == right:
                at = _every_other(at, after)
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = merged, _GONE
            after[at] = after[gone]
            before[after[at]] = at
            note(np.concatenate([before[at], at]))
        left_over = symbols[symbols != _GONE]
        borders = (4 * np.flatnonzero(left_over == _BORDER)).tolist()
        ids = left_over.astype("<u4").tobytes()
        return [ids[a + 4 : b] for a, b in itertools.pairwise(borders)]


def _every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """In a run like 'aaaa', where pairs overlap, the first pair, the third and so on."""
    kept, taken = [], -1
    for place, following in zip(at.tolist(), after[at].tolist()):
        if place != taken:
            kept.append(place)
            taken = following
    return np.array(kept, np.int64)


class Encoder:
    """Texts to ids for one task; remembers the words it has met."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        self.tokenizer = Tokenizer.from_str(vocabulary)
        if [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str("a b")] != ["a", "b"]:
            raise ValueError("this vocabulary keeps white space; words can't be encoded one by one")
        self.ids, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.index = PairIndex([(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs])
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        names = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self.cut = re.compile(f"({names})" if names else r"(?!)()")
        self.known: dict[bytes, bytes] = {}

    def _cleaned(self, text: str) -> tuple[str, list[tuple[str, tuple[int, int]]]]:
        """A text and its parts with their places, by the vocabulary's own rules."""
        clean = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return clean, self.tokenizer.pre_tokenizer.pre_tokenize_str(clean)

    def _parts(self, words: list[str]) -> list[list[str]]:
        """The parts of each of these words, none of which holds white space."""
        clean, parts = self._cleaned("\n".join(words))
        borders = [m.start() for m in re.finditer(r"\s", clean)]
        found: list[list[str]] = [[] for _ in words]
        for (part, _), word in zip(parts, np.searchsorted(borders, [start for _, (start, _) in parts]).tolist()):
            found[word].append(part)
        return found

    def _odd_parts(self, word: str) -> list[str]:
        """The parts of a word with special tokens, or with white space beyond ASCII."""
        pieces = (p for p in self.cut.split(word) if p)
        return [x for p in pieces for x in ([p] if p in self.special else [part for part, _ in self._cleaned(p)[1]])]

    def learn(self, words: set[bytes]) -> None:
        """Encode new words together and remember them."""
        found: dict[bytes, list[str]] = {}
        for some in itertools.batched(words, 1000):
            texts = b"\n".join(some).decode("utf-8", "replace")
            if self.cut.search(texts) or len(texts.split()) != len(some):
                odd = [w for w in some if self.cut.search(t := w.decode("utf-8", "replace")) or t.split() != [t]]
                found |= {w: self._odd_parts(w.decode("utf-8", "replace")) for w in odd}
                some = [w for w in some if w not in found]
                texts = b"\n".join(some).decode("utf-8", "replace")
            if some:
                found |= zip(some, self._parts(texts.split("\n")))
        parts = list({p for own in found.values() for p in own if p not in self.special})
        symbol, last = self.ids.get, self.end
        symbols = ([symbol(x) for x in (*p[:-1], p[-1] + last)] for p in parts)
        ids = dict(zip(parts, self.index.merge([[i for i in word if i is not None] for word in symbols])))
        ids |= {p: np.array([i], "<u4").tobytes() for p, i in self.special.items()}
        self.known |= {word: b"".join(map(ids.__getitem__, own)) for word, own in found.items()}

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each UTF-8 text."""
        # Only ASCII white space is cut here; what else counts as such is up to the vocabulary.
        words = [(t or b"").split() for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.learn({w for text in words for w in text if w not in self.known})
        return [b"".join(map(self.known.__getitem__, text)) for text in words]


def _slices(values: pa.Array, size: int = BATCH_BYTES) -> Iterator[slice]:
    """Cut a binary column into stretches of about ``size`` bytes."""
    start, total = 0, 0
    for i, value in enumerate(values):
        total += len(value.as_buffer() or b"") if value.is_valid else 0
        if total >= size:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(values):
        yield slice(start, len(values))


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ``ids``): every text's ids as little-endian unsigned 32-bit numbers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for s in _slices(batch.column(1)):
                part = batch.slice(s.start, s.stop - s.start)
                ids = encoder.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], [id_column, "ids"])

    schema = StructType([docs.schema[id_column], StructField("ids", BinaryType())])
    text = F.col(text_column).cast("string").cast("binary")
    return docs.select(F.col(id_column), text.alias("_text")).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``: its tokens as the vocabulary spells them, joined by blanks."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(vocabulary)
        spelling = {i: token for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        for batch in batches:
            column = batch.schema.get_field_index("ids")
            for s in _slices(batch.column(column)):
                part = batch.slice(s.start, s.stop - s.start)
                ids = (np.frombuffer(x or b"", "<u4").tolist() for x in part.column(column).to_pylist())
                texts = pa.array([" ".join(map(spelling.__getitem__, x)) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))


def document_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents; ids and texts are given by their checksums."""
    vocabulary = word_vocabulary()
    coded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
