"""A text quality classifier made of readable rules.

Shallow trees are grown on statistics of labelled texts. Every path in a tree,
from the root to any node, is a rule: a conjunction of thresholds. A logistic
regression with a lasso penalty weighs the rules and drops most of them. What is
left compiles into one column expression, so scoring is part of an ordinary
query plan.

Odd rows: a null text counts as an empty one and gets a score like any other.
Rows without a label are scored but not learned from. With labels of one kind
only, or none, every text gets the share of good labels (0.5 without labels).
An empty table gives no rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lablake.llm.order import stored
from lablake.llm.words import WORD_CHAR, let, words
from lablake.sources.tables import read_table

STATISTICS = [
    "n_words",
    "word_length",
    "distinct_words",
    "letter_words",
    "symbols",
    "capital_runs",
    "exclamations",
    "digits",
    "repeated_lines",
    "line_words",
]


def statistics(text: Column) -> Column:
    """The statistics of a whole text as an array of doubles, in the order of ``STATISTICS``."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR))

    def shares(w: Column, of_lines: Column) -> Column:
        n = F.greatest(F.size(w), F.lit(1))
        n_lines = F.greatest(F.size(of_lines), F.lit(1))
        values = [
            F.size(w),
            F.length(F.array_join(w, "")) / n,
            F.size(F.array_distinct(w)) / n,
            F.size(F.filter(w, lambda x: x.rlike(r"\p{L}"))) / n,
            count(r"[#*$%&|<>=_{}\[\]\\^~]") / n,
            count(r"\p{Lu}{2,}") / n,
            count("!") / n,
            count(r"\d") / n,
            (F.size(of_lines) - F.size(F.array_distinct(of_lines))) / n_lines,
            F.size(w) / n_lines,
        ]
        return F.array(*[v.cast("double") for v in values])

    return let(words(text), lambda w: let(lines, lambda of_lines: shares(w, of_lines)))


@dataclass(frozen=True)
class Rule:
    """Holds where every statistic lies on its side of a threshold: (index, above, threshold)."""

    terms: tuple[tuple[int, bool, float], ...]

    def column(self, values: Column) -> Column:
        holds = F.lit(True)
        for index, above, threshold in self.terms:
            value = F.get(values, F.lit(index))
            holds = holds & ((value > threshold) if above else (value <= threshold))
        return holds

    def __str__(self) -> str:
        return " and ".join(f"{STATISTICS[i]} {'>' if above else '<='} {t:.4g}" for i, above, t in self.terms)


def tree_rules(description: str) -> list[Rule]:
    """All paths of the trees in a forest's printed description, each once."""
    found, path = {}, []
    for line in description.splitlines():
        node = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if node:
            depth = len(node[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(node[2]), node[3] == ">", float(node[4])))]
            found[Rule(tuple(term for _, term in path))] = None
    return list(found)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and a base value, in log odds."""

    base: float
    weights: dict[Rule, float]

    def score(self, values: Column) -> Column:
        """The probability of good quality from an array of statistics."""
        total = F.lit(self.base)
        for rule, weight in self.weights.items():
            total = total + F.when(rule.column(values), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001) -> RuleEnsemble:
    """Learn from ``values`` (statistics) and ``label`` (0.0 or 1.0) of all given rows."""
    from math import log

    counts = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        return RuleEnsemble(log((good + 0.01) / (bad + 0.01)), {})
    rows = labelled.select("label", "values", array_to_vector("values").alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, minInstancesPerNode=5).fit(rows)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleEnsemble(log(good / bad), {})
    held = F.array(*[r.column(F.col("values")).cast("double") for r in rules])
    rows = stored(rows.select("label", held.alias("held")), "rule-table")
    # Unscaled, so that the penalty falls on a rule's weight and rare rules must earn theirs.
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    model = lasso.fit(rows.select("label", array_to_vector("held").alias("features")))
    weights = {rule: float(w) for rule, w in zip(rules, model.coefficients) if w}
    return RuleEnsemble(float(model.intercept), weights)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, for measuring what was learned from the others."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document by rules learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", statistics(F.col("text")).alias("values"))
    docs = stored(docs, "text-statistics")
    labels = read_table(spark, tables_dir, "labels").where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    labels = labels.select(F.col("doc_id").alias("of"), F.col("quality").cast("double").alias("label"))
    ensemble = fit_rules(docs.join(labels, F.col("doc_id") == F.col("of")).select("values", "label"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), ensemble.score(F.col("values")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
