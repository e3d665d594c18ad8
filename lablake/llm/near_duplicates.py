"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

1. Every text becomes a set of word shingles, the minima of that set under many
   universal hashes, and a key for each band of minima. Texts with equal sets
   are one from here on.
2. Texts that share a band key are compared with the first text under that key
   by their minima. If that one turns any away, the others under the key are
   compared with each other too. Those that are roughly alike form families.
3. Inside a family, full sets are compared exactly. Large families are cut into
   blocks, one task each. A few of a family's texts, its guides, go to every
   block and join the copies of all blocks. How far each text is from the
   guides tells which links may still be missing; only the texts of such links
   are compared again, block by block. Step 2 treats large keys likewise.
4. Connected components of these links are the groups of near duplicates; the
   smallest id of each is kept.

With the default bands, a pair right at the threshold misses all band keys once
in a hundred thousand times, and a closer pair more rarely still.

Odd rows: texts without words (or null) are linked with nothing, not even each
other. Repeated rows, and rows with the same id, get one result each. An empty
table gives no rows. Only the id and the text are read.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lablake.llm.bloom import BloomFilter
from lablake.llm.components import connected_components
from lablake.llm.order import running_total, stored
from lablake.llm.shingle_sets import Minima, ShingleHasher, _mixed
from lablake.sources.shipping import ship_package
from lablake.sources.tables import read_table

ship_package()

#: Most that the filter of family members may take on each executor.
FILTER_BYTES = 1 << 24


@dataclass(frozen=True)
class Likeness:
    """When two documents are near duplicates: shingle length and least similarity in percent."""

    words: int = 5
    percent: int = 80
    bands: int = 24
    rows: int = 4
    #: Share of equal minima that puts a text into the family of another.
    family: float = 0.4
    #: Shingles and documents that a block of a family may hold.
    block_shingles: int = 400_000
    block_documents: int = 2048
    #: Texts of a large family or key that every block of it also gets.
    guides: int = 8


def _marks(docs: DataFrame, like: Likeness) -> DataFrame:
    """Set size, a 128-bit digest of the set, band keys and shortened minima of each text."""
    schema = pa.schema(
        [("id", pa.int64()), ("n", pa.int64()), ("d1", pa.int64()), ("d2", pa.int64())]
        + [("keys", pa.list_(pa.int64())), ("minima", pa.binary())]
    )

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, minima = ShingleHasher(like.words), Minima(like.bands, like.rows)

        def row(doc_id: int, text: str | None) -> tuple:
            found = hasher.shingles(text)
            if not len(found):
                return doc_id, 0, doc_id, 0, None, None
            digest = np.array([found.sum(dtype=np.uint64), _mixed(found + np.uint64(1)).sum(dtype=np.uint64)])
            least = minima.of(found)
            return doc_id, len(found), *digest.view(np.int64).tolist(), minima.band_keys(least), least.astype(np.uint8).tobytes()

        for batch in batches:
            rows = (row(i.as_py(), t.as_py()) for i, t in zip(batch.column(0), batch.column(1)))
            for some in itertools.batched(rows, 1024):
                yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*some), schema)], schema=schema)

    return docs.mapInArrow(mark, "id bigint, n bigint, d1 bigint, d2 bigint, keys array<bigint>, minima binary")


def _families(sets: DataFrame, like: Likeness) -> DataFrame:
    """``node`` and ``component`` of all texts that are roughly like another."""
    keyed = sets.select("id", F.explode("keys").alias("key"))
    firsts = keyed.groupBy(F.col("key").alias("shared")).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    under = keyed.join(firsts.where("n > 1"), F.col("key") == F.col("shared")).where("id <> first")
    under = stored(under.select("id", "first", "key", "n"), "shared-keys")
    minima = sets.select(F.col("id").alias("of"), "minima")
    both = under.select("id", "first").distinct().join(minima, F.col("id") == F.col("of")).drop("of").withColumnRenamed("minima", "a")
    both = both.join(minima, F.col("first") == F.col("of")).withColumnRenamed("minima", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8) for i in (2, 3))
            share = (a == b).reshape(batch.num_rows, -1).mean(axis=1) if batch.num_rows else np.empty(0)
            yield batch.select(["id", "first"]).append_column("share", pa.array(share, pa.float64()))

    shares = both.select("id", "first", "a", "b").mapInArrow(compare, "id bigint, first bigint, share double")
    shares = stored(shares, "first-comparisons")
    alike = shares.where(F.col("share") >= like.family).select("id", "first")
    return connected_components(alike.union(_among_others(under, shares, minima, like)))


def _among_others(under: DataFrame, shares: DataFrame, minima: DataFrame, like: Likeness) -> DataFrame:
    """Links between texts under a key whose first text turned some of them away."""
    # Near copies of a text this close to the first one are in its family themselves.
    close = like.family + 1.2 - like.percent / 100
    found = shares.select(F.col("id").alias("_id"), F.col("first").alias("_first"), "share")
    others = under.where("n > 2").join(found, (F.col("id") == F.col("_id")) & (F.col("first") == F.col("_first")))
    others = stored(others.where(F.col("share") < close).select("id", "key", "share"), "other-texts")
    keys = others.groupBy(F.col("key").alias("shared")).agg(F.count("*").alias("size"), F.min("share").alias("least"))
    keys = keys.where((F.col("size") > 1) & (F.col("least") < like.family))
    blocks = F.ceil(F.col("size") / like.block_documents)
    placed = others.join(keys, F.col("key") == F.col("shared")).select("id", "key", (blocks - 1).alias("last"))
    placed = placed.withColumns({"order": F.xxhash64("id"), "block": F.pmod(F.xxhash64("id"), F.col("last") + 1)})
    placed = stored(placed, "other-blocks")

    def compare(group: pa.Table) -> pa.Table:
        ids, guide = group.column("id").to_numpy(), group.column("guide").to_numpy()
        marks = np.frombuffer(b"".join(group.column("minima").to_pylist()), np.uint8).reshape(len(ids), -1)
        linked = _first_connected((marks == own).mean(axis=1) >= like.family for own in marks)
        # Near copies of a text this close to a guide are linked with that guide themselves.
        settled = guide | (group.column("last").to_numpy() == 0)
        for one in marks[guide]:
            settled |= (marks == one).mean(axis=1) >= close
        return pa.table({"a": ids, "b": ids[linked], "key": group.column("key"), "settled": settled})

    def compared(seats: DataFrame, *task: str) -> DataFrame:
        seats = seats.join(minima, F.col("id") == F.col("of")).select("id", "minima", "key", "last", "guide", *task)
        return seats.groupBy("key", *task).applyInArrow(compare, "a bigint, b bigint, key bigint, settled boolean")

    found = stored(compared(_with_guides(placed, "key", like), "block"), "other-links")
    open_ids = stored(found.where("NOT settled").select(F.col("a").alias("id"), "key"), "open-others")
    sizes = open_ids.groupBy(F.col("key").alias("shared")).agg((F.ceil(F.count("*") / like.block_documents) - 1).alias("last"))
    again = open_ids.join(sizes, F.col("key") == F.col("shared")).withColumn("guide", F.lit(False))
    again = again.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.col("last") + 1))
    again = again.withColumn("partner", F.explode(_partners())).withColumns(_ends())
    return found.union(compared(again, "low", "high")).where("a <> b").select("a", "b")


def _with_guides(placed: DataFrame, group: str, like: Likeness) -> DataFrame:
    """``placed`` with ``guide`` false, and the guides of each group of several blocks once more for every block."""
    first = Window.partitionBy(group).orderBy("order", "id")
    guides = placed.where("last > 0 AND block = 0").withColumn("rank", F.row_number().over(first))
    guides = guides.where(F.col("rank") <= like.guides).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    return placed.withColumn("guide", F.lit(False)).union(guides.select(*placed.columns, F.lit(True)))


def _partners() -> Column:
    """The blocks that ``block`` meets: with one block there is one task; with more, each pair of blocks meets in one."""
    return F.when(F.col("last") == 0, F.array(F.col("last"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), "last"), F.col("block"))
    )


def _ends() -> dict[str, Column]:
    return {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}


def _first_connected(links: Iterable[np.ndarray]) -> np.ndarray:
    """For each item, the place of the first one it is connected with; ``links`` has a row of truth values for each."""
    group = None
    for row in links:
        group = np.arange(len(row)) if group is None else group
        met = np.unique(group[row])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
    return group


def _overlaps(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How many items each pair of sets has in common, and in total."""
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        lo, hi = np.searchsorted(column, [at, at + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[lo:hi], column[lo:hi] - at] = 1
        common += part @ part.T
    return common, sizes[:, None] + sizes - common


def _blocks(members: DataFrame, keys: list[str], like: Likeness) -> DataFrame:
    """Number the blocks of each group: one ends after so many shingles, and a text weighs at least its part of a block."""
    weight = F.greatest(F.col("n"), F.lit(like.block_shingles // like.block_documents))
    before = running_total(members, keys, "order", weight, "before")
    return before.withColumn("block", F.floor(F.col("before") / like.block_shingles)).drop("before")


def _with_texts(placed: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` to placed ids. Most texts aren't placed; a small filter keeps nearly all of those out of the shuffle."""
    needed = BloomFilter(placed.select(F.col("id").alias("key")), placed.count(), 0.05, most_bytes=FILTER_BYTES)
    texts = docs.where(needed.accepts(F.col("id"))).withColumnRenamed("id", "doc")
    return texts.join(placed, F.col("doc") == F.col("id")).drop("doc")


def _confirmed(docs: DataFrame, sets: DataFrame, families: DataFrame, like: Likeness) -> DataFrame:
    """Links between texts of a family, from full sets."""
    roots = families.select(F.col("component").alias("node"), "component").distinct()
    members = families.union(roots).join(sets.select("id", "n"), F.col("node") == F.col("id"))
    members = stored(members.select("id", "component", "n", F.xxhash64("id").alias("order")), "family-members")
    blocks = stored(_blocks(members, ["component"], like), "family-blocks")
    last = blocks.groupBy(F.col("component").alias("of")).agg(F.max("block").alias("last"))
    placed = stored(blocks.join(last, F.col("component") == F.col("of")).drop("of"), "family-places")
    # Guides are copied to all blocks, so very long texts don't serve.
    short = placed.where(F.col("n") <= like.block_shingles // (2 * like.guides))
    guides = _with_guides(short, "component", like).where("guide")
    seats = placed.withColumn("guide", F.lit(False)).union(guides)

    def compare(group: pa.Table) -> pa.Table:
        hasher = ShingleHasher(like.words)
        ids, guide = group.column("id").to_numpy(), group.column("guide").to_numpy()
        common, total = _overlaps([hasher.shingles(t.as_py()) for t in group.column("text")])
        linked = _first_connected((100 * common >= like.percent * total) & (common > 0))
        at = np.flatnonzero(guide)
        same = linked[:, None] == linked[at]
        settled = guide | (group.column("last").to_numpy() == 0) | same.any(axis=1)
        own = np.flatnonzero(~guide)
        apart = 1 - common[np.ix_(own, at)] / np.maximum(total[np.ix_(own, at)], 1)
        size = len(own) * len(at)
        return pa.table(
            {
                "a": np.concatenate([ids, np.repeat(ids[own], len(at))]),
                "b": np.concatenate([ids[linked], np.tile(ids[at], len(own))]),
                "apart": pa.array([None] * len(ids) + apart.ravel().tolist(), pa.float64()),
                "settled": np.concatenate([settled, same[own].ravel()]) if size else settled,
            }
        )

    texts = _with_texts(seats, docs).select("id", "text", "component", "block", "last", "guide")
    found = texts.groupBy("component", "block").applyInArrow(compare, "a bigint, b bigint, apart double, settled boolean")
    found = stored(found, "family-links")
    links = found.where("apart IS NULL AND a <> b").select("a", "b")
    return links.union(_links_across_blocks(docs, placed, found, like))


def _links_across_blocks(docs: DataFrame, placed: DataFrame, found: DataFrame, like: Likeness) -> DataFrame:
    """Links that the guides of large families leave open.

    One minus the likeness of two sets is a distance. So a text outside a
    guide's group can only be linked with texts inside whose distances to the
    guide differ from its own by no more than a link allows. Texts in no guide's
    group are compared with each other.
    """
    reach = 1 - like.percent / 100 + 1e-5
    seen = found.where("apart IS NOT NULL").select("a", F.col("b").alias("pool"), "apart", "settled")
    inside, outside = seen.where("settled"), seen.where("NOT settled")
    farthest = inside.groupBy(F.col("pool").alias("guide")).agg(F.max("apart").alias("far"))
    outside = outside.join(farthest, F.col("pool") == F.col("guide")).where(F.col("apart") <= F.col("far") + reach)
    nearest = outside.groupBy(F.col("pool").alias("guide")).agg(F.min("apart").alias("near"))
    inside = inside.join(nearest, F.col("pool") == F.col("guide")).where(F.col("apart") >= F.col("near") - reach)
    alone = found.where("apart IS NULL AND NOT settled").select("a")
    places = placed.select("id", "component", "n", "order")
    open_texts = (
        alone.select("a", F.lit(None).cast("long").alias("pool"), F.lit(False).alias("inner"))
        .union(outside.select("a", "pool", F.lit(False)))
        .union(inside.select("a", "pool", F.lit(True)))
        .distinct()
        .join(places, F.col("a") == F.col("id"))
        .select("id", "n", "order", F.col("pool").isNull().alias("all"), F.coalesce("pool", "component").alias("pool"), "inner")
    )
    blocks = stored(_blocks(stored(open_texts, "open-texts"), ["all", "pool", "inner"], like), "open-blocks")
    last = blocks.groupBy(F.col("all").alias("_all"), F.col("pool").alias("_pool")).agg(
        F.max(F.when(~F.col("inner"), F.col("block"))).alias("last"), F.max(F.when(F.col("inner"), F.col("block"))).alias("last_inner")
    )
    blocks = blocks.join(last, (F.col("all") == F.col("_all")) & (F.col("pool") == F.col("_pool")))
    # Within a pool of unsettled texts all blocks meet; around a guide, each outer block meets each inner one.
    across = F.sequence(F.lit(0).cast("long"), F.when(F.col("inner"), F.col("last")).otherwise(F.col("last_inner")))
    blocks = blocks.withColumn("partner", F.explode(F.when(F.col("all"), _partners()).otherwise(across)))
    ends = _ends()
    low = F.when(F.col("all"), ends["low"]).when(F.col("inner"), F.col("partner")).otherwise(F.col("block"))
    high = F.when(F.col("all"), ends["high"]).when(F.col("inner"), F.col("block")).otherwise(F.col("partner"))
    seats = stored(blocks.select("id", "all", "pool", low.alias("low"), high.alias("high")), "open-seats")
    if seats.isEmpty():
        return found.select("a", "b").limit(0)

    def compare(group: pa.Table) -> pa.Table:
        hasher = ShingleHasher(like.words)
        ids = group.column("id").to_numpy()
        common, total = _overlaps([hasher.shingles(t.as_py()) for t in group.column("text")])
        linked = _first_connected((100 * common >= like.percent * total) & (common > 0))
        own = linked != np.arange(len(ids))
        return pa.table({"a": ids[own], "b": ids[linked[own]]})

    texts = _with_texts(seats, docs).select("id", "text", "all", "pool", "low", "high")
    return texts.groupBy("all", "pool", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """``id``, set size ``n`` and ``component`` (smallest id of its group) for each row of ``id`` and ``text``."""
    docs = docs.select(F.col("id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    marks = stored(_marks(docs, like), "minhash")
    same_set = ["n", "d1", "d2"]
    firsts = stored(marks.groupBy(*same_set).agg(F.min("id").alias("first")), "equal-sets")
    first_ids = firsts.where("n > 0").select(F.col("first").alias("id")).distinct()
    sets = marks.where("n > 0").dropDuplicates(["id"]).join(first_ids, "id", "left_semi")
    sets = stored(sets, "distinct-sets")
    unique_docs = docs.where("id IS NOT NULL")
    links = _confirmed(unique_docs, sets, stored(_families(sets, like), "families"), like)
    groups = connected_components(links)
    named = firsts.join(groups, F.col("first") == F.col("node"), "left").select(
        *[F.col(c).alias(f"_{c}") for c in same_set], F.coalesce("component", "first").alias("component")
    )
    # The digest of a text without words is its own id, so it stays alone.
    same = [F.col(c) == F.col(f"_{c}") for c in same_set]
    return marks.join(named, same).select("id", "n", "component")


def keep_one_each(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """One row of each group of near copies, that with the smallest ``doc_id``, with its columns as they came.

    Rows are told apart by a number of their own, as a ``doc_id`` may repeat or be null.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    found = stored(near_duplicates(rows.select(F.col("_row").alias("id"), "text"), like), "near-groups")
    shared = found.where("id <> component").select(F.col("component").alias("_group")).distinct()
    members = found.join(shared, F.col("component") == F.col("_group")).select("id", "_group")
    members = stored(members.join(rows.select("_row", "doc_id"), F.col("id") == F.col("_row")), "near-members")
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = members.groupBy("_group").agg(least.alias("_kept")).select("_kept")
    copies = members.select(F.col("_row").alias("_copy")).join(kept, F.col("_copy") == F.col("_kept"), "left_anti")
    return rows.join(stored(copies, "near-copies"), F.col("_row") == F.col("_copy"), "left_anti").drop("_row")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share at least 85 % of their three-word shingles with another."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    found = near_duplicates(docs, Likeness(words=3, percent=85, bands=20, rows=5))
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )
