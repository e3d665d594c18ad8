"""Bottom-k fingerprints: the k smallest hashes of a document's five-word shingles.

A fingerprint is a sorted array of at most ``k`` 64-bit hashes. Those of two
parts merge into that of the whole, and two fingerprints alone tell how alike
the texts are, how much of one lies in the other, and how many distinct
shingles a text has.

Odd rows: a text without words (or null) has an empty fingerprint, which is
like another empty one (1.0) and unlike all others (0.0). A text of fewer than
five words is one shingle. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lablake.llm.order import with_next
from lablake.llm.words import let, shingle_hashes, words
from lablake.sources.tables import read_table

K = 128
WORDS = 5


def fingerprint(text: Column, k: int = K) -> Column:
    """The ``k`` smallest shingle hashes of a text, ascending."""
    return let(words(text), lambda w: F.slice(F.sort_array(shingle_hashes(w, WORDS)), 1, k))


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def distinct_shingles(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(sketch, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise(F.lit(k - 1.0) / share)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all shingles of both texts."""

    def shared(whole: Column) -> Column:
        both = F.array_intersect(whole, F.array_intersect(a, b))
        return F.when(F.size(whole) == 0, 1.0).otherwise(F.size(both) / F.size(whole))

    return let(merged(a, b, k), shared)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1.0 for an empty ``a``."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def merged_by(parts: DataFrame, key: str, sketch: str, k: int = K) -> DataFrame:
    """One fingerprint for each key from those of its parts, however many there are."""
    smallest = Window.partitionBy(key).orderBy("hash")
    return (
        parts.select(key, F.explode_outer(sketch).alias("hash"))
        .distinct()
        .withColumn("place", F.row_number().over(smallest))
        .where(F.col("place") <= k + 1)  # a key may also have one null, from an empty part
        .groupBy(key)
        .agg(F.slice(F.sort_array(F.collect_list("hash")), 1, k).alias(sketch))
    )


def as_text(sketch: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, and show how it reacts when half of the text changes.

    The edited text has its second half replaced by the start of the next
    document. Likeness to the edited text should stay well above likeness to
    the next document itself.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.length("text") - half),
        F.substring(F.col("next_text"), F.lit(1), half),
    )
    rows = with_next(docs, "doc_id", ["text"]).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        fingerprint(F.col("text")).alias("own"),
        fingerprint(F.col("next_text")).alias("following"),
        edited.alias("edited"),
    )
    rows = rows.withColumn("changed", fingerprint(F.col("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("following")).alias("near_next"),
        distinct_shingles(F.col("own")).alias("n_shingles"),
        containment(F.col("own"), F.col("changed")).alias("kept_share"),
    )
