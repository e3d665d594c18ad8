"""Balanced label propagation: linked documents gather in few shards of equal size.

Documents that share a group key are linked. Each starts in a shard of its own
choosing by rank, so all shards are even. In every round a document wants to
move to the shard that holds most of its group. Flows between shards are cut to
quotas that never push a shard over its capacity, so crowds swap places rather
than pile up. Rounds end when no document can move. Documents without links then
fill every shard to its exact size.

Members of a group are interchangeable, so the rounds work on counts per group
and shard; only the last join assigns single documents. A group larger than a
shard spreads over as many shards as it needs.

Odd rows: null texts are one group, and so are empty ones. Repeated rows are
linked like any equal texts, and rows without an id are kept. An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lablake.llm.order import running_total, stored
from lablake.sources.tables import read_table

SHARDS = 24


def _ring(flows: dict[tuple[int, int], int], start: int) -> list[tuple[int, int]]:
    """A shortest way along the flows from a shard back to itself, or nothing."""
    came, reached = {}, [start]
    for a in reached:
        for b in sorted(b for x, b in flows if x == a):
            if b == start:
                ring = [(a, b)]
                while ring[0][0] != start:
                    ring.insert(0, (came[ring[0][0]], ring[0][0]))
                return ring
            if b not in came:
                came[b] = a
                reached.append(b)
    return []


def _quotas(wanted: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """Flows that leave no shard with more than its room, and after which nothing else wanted could move.

    Both arguments are bounded by the number of shards. Shards first swap
    members in rings, which needs no room. What is still wanted then has no
    rings, so shards are filled one after the other, each once its own leavers
    are known.
    """
    left, room, flows = {k: n for k, n in wanted.items() if n}, list(room), Counter()

    def move(a: int, b: int, n: int) -> None:
        flows[a, b] += n
        left[a, b] -= n
        if not left[a, b]:
            del left[a, b]

    for start in range(len(room)):
        while ring := _ring(left, start):
            n = min(left[k] for k in ring)
            for a, b in ring:
                move(a, b, n)
    waiting = set(range(len(room)))
    while waiting:
        shard = next(s for s in sorted(waiting) if not any(a == s and b in waiting for a, b in left))
        waiting.remove(shard)
        for a, b in sorted(k for k in left if k[1] == shard):
            n = min(left[a, b], room[b])
            if n > 0:
                move(a, b, n)
                room[a], room[b] = room[a] + n, room[b] - n
    return dict(flows)


def _first_labels(groups: DataFrame, shards: int) -> DataFrame:
    """Deal the members of all groups to the shards in turn; a row for each group and shard."""
    first = running_total(groups, [], "order", F.col("n"), "before")
    turn = F.explode(F.sequence(F.lit(0).cast("long"), F.least(F.col("n"), F.lit(shards)) - 1))
    return first.withColumn("turn", turn).select(
        "group",
        ((F.col("before") + F.col("turn")) % shards).cast("int").alias("shard"),
        (F.floor((F.col("n") - 1 - F.col("turn")) / shards) + 1).alias("n"),
    )


def propagate(groups: DataFrame, capacity: list[int]) -> DataFrame:
    """How many members of each group lie in each shard after the last round.

    ``groups`` has ``group``, its size ``n`` and a hash ``order``; ``capacity``
    bounds the members each shard may hold. Members only move to where at least
    as many of their group are, so every move joins more links than it cuts, and
    the rounds come to an end.
    """
    shards = len(capacity)
    pieces = stored(_first_labels(groups, shards), "shard-pieces")
    with_room_only = False
    for turn in count():
        held = {r["shard"]: r["n"] for r in pieces.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = [capacity[s] - held.get(s, 0) for s in range(shards)]
        # Full shards take members in exchange for others. What that leaves scattered gathers where there is room.
        is_open = F.col("shard").isin([s for s in range(shards) if room[s] > 0 or not with_room_only])
        # Even pieces of a group choose their direction anew each round, so that those left over find others to swap with.
        rank = F.struct("n", is_open.alias("open"), F.xxhash64("group", "shard", F.lit(turn)).alias("tie"), "shard")
        crowd = pieces.where(is_open)
        best = crowd.groupBy("group").agg(F.max(rank).alias("best")).withColumnRenamed("group", "of")
        moves = (
            pieces.join(best, F.col("group") == F.col("of"))
            .where(rank < F.col("best"))
            .select("group", "shard", F.col("best.shard").alias("to"), "n", F.xxhash64("group").alias("order"))
        )
        moves = stored(moves, "shard-moves")
        wanted = {(r["shard"], r["to"]): r["n"] for r in moves.groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()}
        quotas = _quotas(wanted, room)
        if not quotas:  # settled
            if with_room_only:
                break
            with_room_only = True
            continue
        allowed = F.create_map(*[F.lit(x) for (a, b), n in quotas.items() for x in (a * shards + b, n)])
        quota = F.coalesce(F.get(F.array(allowed), F.lit(0))[F.col("shard") * shards + F.col("to")], F.lit(0))
        moved = running_total(moves, ["shard", "to"], "order", F.col("n"), "before").select(
            "group", "shard", "to", F.least(F.col("n"), quota - F.col("before")).alias("n")
        )
        moved = moved.where(F.col("n") > 0)
        change = F.inline(
            F.array(
                F.struct("group", "shard", (-F.col("n")).alias("n")),
                F.struct("group", F.col("to").alias("shard"), F.col("n").alias("n")),
            )
        )
        pieces = pieces.union(moved.select(change)).groupBy("group", "shard").agg(F.sum("n").alias("n"))
        pieces = stored(pieces.where(F.col("n") > 0), "shard-pieces")
    return pieces


def assign_shards(members: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every row of ``members`` a shard and a slot in it, in place of its ``group``.

    Shards differ by one row at most, and slots count from 0 without gaps. The
    other columns travel with their row, so they may repeat or be null.
    """
    row = F.struct(*[c for c in members.columns if c != "group"]).alias("row")
    members = stored(members.select(row, "group").withColumn("order", F.xxhash64("row", F.lit(1))), "shard-members")
    total = members.count()
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    groups = members.groupBy(F.col("group").alias("of")).agg(F.count("*").alias("size")).where(F.col("size") > 1)
    groups = stored(groups, "shard-groups")
    sized = members.join(groups, F.col("group") == F.col("of"), "left").select("row", "group", "order", "size")

    labels = groups.select(F.col("of").alias("group"), F.col("size").alias("n"), F.xxhash64("of").alias("order"))
    pieces = propagate(labels, capacity)
    held = {r["shard"]: r["n"] for r in pieces.groupBy("shard").agg(F.sum("n").alias("n")).collect()}

    # A piece takes the members of its group from `start` on, and the slots of its shard from `slot` on.
    placed = running_total(pieces.withColumn("order", F.xxhash64("group")), ["shard"], "order", F.col("n"), "slot")
    spans = placed.groupBy(F.col("group").alias("of")).agg(F.array_sort(F.collect_list(F.struct("shard", "n", "slot"))).alias("p"))
    at = lambda i: F.aggregate(F.slice("p", 1, i), F.lit(0).cast("long"), lambda s, x: s + x["n"])
    spans = spans.select("of", F.transform("p", lambda x, i: F.struct(at(i).alias("start"), x.alias("piece"))).alias("p"))
    linked = running_total(
        stored(sized.where("size IS NOT NULL").drop("size"), "linked-members"), ["group"], "order", F.lit(1), "rank"
    )
    own = F.element_at(F.filter("p", lambda x: x["start"] <= F.col("rank")), -1)
    linked = linked.join(spans, F.col("group") == F.col("of")).withColumn("own", own)
    linked = linked.select("row.*", "own.piece.shard", (F.col("own.piece.slot") + F.col("rank") - F.col("own.start")).alias("slot"))

    # The rest fills what is free in each shard, in order of rank.
    free, fills = 0, []
    for s in range(shards):
        fills.append((free, s, held.get(s, 0)))
        free += capacity[s] - held.get(s, 0)
    single = running_total(stored(sized.where("size IS NULL").select("row", "order"), "single-members"), [], "order", F.lit(1), "rank")
    steps = F.array(*[F.struct(F.lit(a).cast("long").alias("start"), F.lit(s).alias("shard"), F.lit(h).cast("long").alias("held")) for a, s, h in fills])
    fill = F.element_at(F.filter(steps, lambda x: x["start"] <= F.col("rank")), -1)
    single = single.withColumn("own", fill).select("row.*", "own.shard", (F.col("own.held") + F.col("rank") - F.col("own.start")).alias("slot"))
    return linked.union(single)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 24 shards of equal row count, with equal texts together."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.coalesce(F.md5("text"), F.lit("")).alias("group"),
    )
    return assign_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
