"""Quality rules as a ledger: measure once, store failure bits, decide later.

Every rule is evaluated once per document. Its outcome is one bit of
``failures``, kept beside the measurements it was judged on. A policy is a
versioned set of rules, so changing a policy or asking what a rule costs
(``ablation``) only takes bitwise work on the ledger, never another pass over
the texts.

Odd rows: a null text counts as an empty one, has zero measurements and fails
``few_words``. Repeated rows are judged alike, and an empty table gives an
empty ledger. Documents' further columns never mix with the ledger's own,
whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lablake.llm.words import SPACE, WORD_CHAR, let, window_hashes, words
from lablake.sources.tables import read_table

WINDOW = 8


def _covered_words(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more."""

    def repeated_positions(ordered: Column) -> Column:
        same = lambda i, j: F.get(ordered, i)["hash"].eqNullSafe(F.get(ordered, j)["hash"])
        hits = F.filter(
            F.sequence(F.lit(0), F.size(ordered) - 1),
            lambda i: same(i, i + 1) | ((i > 0) & same(i, F.greatest(i - 1, F.lit(0)))),
        )
        return F.array_sort(F.transform(hits, lambda i: F.get(ordered, i)["at"]))

    def covered(starts: Column) -> Column:
        # A window adds its own length, or only what lies before the next one.
        state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("before"))
        return F.aggregate(
            starts,
            state,
            lambda s, at: F.struct(
                (s["n"] + F.least(F.lit(WINDOW), at - s["before"])).alias("n"), at.alias("before")
            ),
            lambda s: s["n"],
        )

    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), let(let(ordered, repeated_positions), covered)
    ).otherwise(F.lit(0).cast("long"))


def measurements(text: Column) -> Column:
    """A struct of counts over the whole text; all zero for a null text."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            let(window_hashes(w, WINDOW), _covered_words).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.rlike(r"\p{L}"))).cast("long").alias("n_letter_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR))
    parts = F.struct(
        let(words(text), of_words).alias("w"),
        let(lines, of_lines).alias("l"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        count(r"\p{Lu}{2,}").alias("n_capital_runs"),
        count(r"!").alias("n_exclamations"),
        count(rf"(?:\.\.\.|…){SPACE}*(?:\n|$)").alias("n_cut_lines"),
    )
    names = {
        "w": ["n_words", "word_chars", "n_repeat_words", "n_letter_words"],
        "l": ["n_lines", "n_dup_lines"],
    }
    return let(
        parts,
        lambda p: F.struct(
            *[p[group][name].alias(name) for group, fields in names.items() for name in fields],
            *[p[n].alias(n) for n in ("n_symbols", "n_capital_runs", "n_exclamations", "n_cut_lines")],
        ),
    )


#: Each rule is true for a document that fails it. A rule's bit is its place in this list: append only.
RULES = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "repeated_lines": lambda m: (m["n_dup_lines"] > 2) & (100 * m["n_dup_lines"] > 30 * m["n_lines"]),
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "capitals": lambda m: 10 * m["n_capital_runs"] > 3 * m["n_words"],
    "exclamations": lambda m: 10 * m["n_exclamations"] > 2 * m["n_words"],
    "few_letters": lambda m: 10 * m["n_letter_words"] < 7 * m["n_words"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    "cut_lines": lambda m: 10 * m["n_cut_lines"] > 3 * m["n_lines"],
}


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


@dataclass(frozen=True)
class Policy:
    """A named version of the rules a document must pass."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(rule_bit(r) for r in self.rules)


BASE = Policy("base", ("few_words", "repeated_passages"))
PROSE_V1 = Policy("prose-1", (*BASE.rules, "repeated_lines", "symbols", "word_length"))
PROSE_V2 = Policy("prose-2", tuple(RULES))


def failure_bits(measured: Column) -> Column:
    """One bit for each rule that fails on a struct of ``measurements``."""
    bits = [F.when(fails(measured), F.lit(rule_bit(r))).otherwise(F.lit(0)) for r, fails in RULES.items()]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return total.cast("long")


def passes(failures: Column, policy: Policy) -> Column:
    return failures.bitwiseAND(F.lit(policy.mask)) == 0


def quality_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, all measurements and the failure bits of every document."""
    judged = let(
        measurements(F.col(text_column)),
        lambda m: F.struct(m.alias("measured"), failure_bits(m).alias("failures")),
    )
    return docs.select(F.col(id_column), judged.alias("judged")).select(
        id_column, "judged.measured.*", "judged.failures"
    )


def keep_passing(docs: DataFrame, policy: Policy = PROSE_V2, text_column: str = "text") -> DataFrame:
    """The documents that pass ``policy``, with their columns as they came."""
    return docs.where(let(measurements(F.col(text_column)), lambda m: passes(failure_bits(m), policy)))


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those that only it rejects."""
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    sums = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(failed.bitwiseAND(F.lit(rule_bit(rule))) != 0).alias("failed"),
            F.count_if(failed == rule_bit(rule)).alias("rejected_alone"),
            F.count_if(failed != 0).alias("rejected_by_policy"),
        )
        for rule in policy.rules
    ]
    return ledger.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def document_quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the current prose policy, with the measurements behind the verdict."""
    ledger = quality_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.withColumns(
        {"base_failed": ~passes(F.col("failures"), BASE), "kept": passes(F.col("failures"), PROSE_V2)}
    )
