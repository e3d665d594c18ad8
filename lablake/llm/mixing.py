"""Mix sources to target weights by temperature, and lay the mix out in even blocks.

Each source's share of tokens is raised to one common exponent: 1 keeps the
corpus as it is, 0 gives all sources the same weight. The exponent is found by
bisection, as the lowest that keeps every source within a repetition limit and
brings the mix down to a target entropy, if one is given; beyond 1 it favours
large sources. The weights then become a sequence of
blocks of equal token budget. Every block holds each source in its target
share, drawn from a new pseudo-random permutation of the source for each pass.

Without a budget the mix is as short as it can be while it reads every document
at least once: small sources repeat, and nothing is left out.

Odd rows: a null source is a source of its own. A document without words
counts as one token, so it is placed too. Repeated rows are drawn as often as
they occur. An empty table gives an empty mix. Further columns are kept as
they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lablake.llm.order import running_total, stored
from lablake.llm.words import WORD_CHAR
from lablake.sources.tables import read_table

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000


def token_count(text: Column) -> Column:
    """Words of a text as a measure of its tokens, 1 at least."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_CHAR + "+")), F.lit(1)).cast("long")


def _mix_at(shares: DataFrame, exponents: list[float]) -> DataFrame:
    """Entropy and highest repetition of the mix at each exponent, from one aggregate.

    Repetition counts passes over a source when every source is read at least once.
    """
    raised = shares.select("share", F.explode(F.array(*[F.lit(e) for e in exponents])).alias("exponent"))
    raised = raised.withColumn("weight", F.pow("share", "exponent"))
    total = F.sum("weight")
    per_token = F.col("weight") / F.col("share")
    return raised.groupBy("exponent").agg(
        (F.log(total) - F.sum(F.col("weight") * F.log("weight")) / total).alias("entropy"),
        (F.max(per_token) / F.min(per_token)).alias("repeats"),
    )


def find_exponent(
    shares: DataFrame, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None
) -> float:
    """The lowest exponent whose mix keeps to the limits.

    Up to 1, both limits get easier to meet as the exponent rises, so it can be
    bisected; each pass over the shares tests the 31 midpoints of five bisections
    at once. An entropy below the corpus's own needs an exponent above 1, which
    repeats large sources. Limits that no mix meets raise a ValueError.
    """

    def meeting(exponents: list[float]) -> list[float]:
        return [
            r["exponent"]
            for r in _mix_at(shares, exponents).collect()
            # A mix above 1 is held against the repetition limit once it is found.
            if (max_repeats is None or r["exponent"] >= 1 or r["repeats"] <= max_repeats)
            and (target_entropy is None or r["entropy"] <= target_entropy + 1e-9)
        ]

    low, high = 0.0, 1.0
    if target_entropy is not None and not shares.isEmpty() and not meeting([1.0]):
        high = min(meeting([2.0, 4.0, 8.0, 16.0, 32.0]), default=0.0)
        if not high:
            raise ValueError(f"no temperature brings the mix down to an entropy of {target_entropy}")
        low = high / 2
    for _ in range(6):
        tried = [low + (high - low) * i / 32 for i in range(0 if low == 0.0 else 1, 32)]
        step = (high - low) / 32
        high = min(meeting(tried), default=high)
        low = max(0.0, high - step)
        if high == 0.0:
            break
    if high > 1 and max_repeats is not None and _mix_at(shares, [high]).first()["repeats"] > max_repeats:
        raise ValueError(f"an entropy of {target_entropy} repeats a source more than {max_repeats} times")
    return high


def source_weights(
    sizes: DataFrame, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None
) -> DataFrame:
    """Tokens, share and normalised target weight of every source."""
    total = sizes.agg(F.sum("tokens")).first()[0] or 1
    shares = stored(
        sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")).withColumn("share", F.col("tokens") / F.lit(total)),
        "source-shares",
    )
    exponent = find_exponent(shares, max_repeats, target_entropy)
    raised = F.pow("share", F.lit(exponent))
    norm = shares.agg(F.sum(raised)).first()[0] or 1.0
    return shares.withColumn("weight", raised / F.lit(norm))


def draw_mix(
    sizes: DataFrame,
    max_repeats: float | None = MAX_REPEATS,
    target_entropy: float | None = None,
    budget: int | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Draws of documents that realise the target weights.

    ``sizes`` has ``id``, ``source`` and ``tokens``. Each draw has the id, the
    source, the pass over the source, the block and a place inside the block.
    """
    weights = source_weights(sizes, max_repeats, target_entropy)
    if budget is None:
        budget = weights.agg(F.max(F.col("tokens") / F.col("weight"))).first()[0] or 0
    quotas = weights.select(
        F.col("source").alias("of"),
        F.col("tokens").alias("source_tokens"),
        "weight",
        # Rounding must not cut the last document of a source that is read exactly once.
        F.greatest(F.round(F.col("weight") * F.lit(float(budget)), 3), F.lit(0.0)).alias("quota"),
    )
    # Sources number far fewer than documents; a hot one stays spread over its tasks if this is a broadcast join,
    # and is split by adaptive execution if not.
    passes = F.greatest(F.ceil(F.col("quota") / F.col("source_tokens")), F.lit(1))
    drawn = (
        sizes.join(quotas, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), passes - 1)))
        .withColumn("order", F.xxhash64(F.lit(seed), "pass", "id"))
        .select("id", "source", "tokens", "source_tokens", "weight", "quota", "pass", "order")
    )
    drawn = running_total(stored(drawn, "draws"), ["source", "pass"], "order", F.col("tokens"), "earlier")
    start = F.col("pass") * F.col("source_tokens") + F.col("earlier")
    block = F.floor(start / (F.col("weight") * F.lit(block_tokens)))
    return drawn.where(start < F.col("quota")).select("id", "source", "tokens", "pass", block.alias("block"), "order")


def mixed_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents in the order and number that the mix asks for, with their columns as they came."""
    # Ids may repeat in a damaged table; rows that agree in all three columns are interchangeable.
    row = F.xxhash64("doc_id", "source", "text").alias("id")
    sizes = docs.select(row, "source", token_count(F.col("text")).alias("tokens")).distinct()
    draws = draw_mix(stored(sizes, "document-sizes"), **limits).select("id", "block", "order")
    whole = docs.select(row.alias("row"), F.struct(*docs.columns).alias("doc"))
    joined = whole.join(draws, F.col("row") == F.col("id"))
    return joined.repartitionByRange("block", "order").sortWithinPartitions("block", "order").select("doc.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents by source so that no source is read more than twice as often as another."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = docs.select(F.col("doc_id").alias("id"), "source", token_count(F.col("text")).alias("tokens"))
    return draw_mix(stored(sizes, "document-sizes")).withColumnRenamed("id", "doc_id")
