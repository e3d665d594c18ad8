"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet and read again, so a lost executor never costs a finished
stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lablake.llm.example_packing import pack_documents
from lablake.llm.language import keep_known_languages
from lablake.llm.mixing import mixed_documents
from lablake.llm.near_duplicates import keep_one_each
from lablake.llm.order import stored
from lablake.llm.quality_ledger import keep_passing
from lablake.llm.tokens import vocabulary_json
from lablake.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return keep_known_languages(docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy."""
    return keep_passing(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources towards their target weights; every document stays at least once."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences."""
    return pack_documents(docs, vocabulary_json()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("mixing", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
