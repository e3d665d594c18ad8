"""Language identification that weighs a text against what its address and markup say.

Four kinds of evidence are multiplied, as in Bayes' rule:

* how likely the whole text is in each language, by its letter trigrams;
* the language that the markup declares, which is right most of the time;
* what other pages under the same address suffix, site and host are written in.
  Each level is smoothed with the one above it, so a host with few pages leans
  on its site, and the site on its suffix. A page's own vote is left out.

The trigram model is learned from a bounded sample of texts with a declared
language (``SAMPLE`` for each, and every declared language takes part); all
counts behind the priors cover every row. The model is sparse: it holds at most
``MODEL_TRIGRAMS`` entries a language, and a text carries on only the languages
that the other evidence could still make the likeliest.
One more candidate, ``und``, stands for text that is like no known language.

Odd rows: a text without letters says nothing, so the other evidence decides;
with none of it either, the language is ``und``. A null host or declaration is
missing evidence. Codes of two and three letters for one language (``en`` and
``eng``) are the same. Repeated rows are judged alike, very long texts are read
whole, other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lablake.llm.order import stored
from lablake.llm.url_filters import address
from lablake.llm.words import page_text
from lablake.sources.shipping import ship_package
from lablake.sources.tables import read_table

ship_package()

SAMPLE = 1000
#: The most frequent trigrams of a language that its model knows one by one.
MODEL_TRIGRAMS = 1 << 14
UNKNOWN = "und"
CODES = 1 << 16
#: Trigrams overlap, so they count as evidence only in part.
TEXT_WEIGHT = 0.3
#: How often a declared language is taken to be right.
DECLARED_RIGHT = 0.9
#: Pages that a level's parent counts for.
SMOOTHING = 5.0
#: No prior is taken to be lower.
LEAST_PRIOR = 1e-9
#: A text like none of the languages spreads its trigrams over about so many.
FLAT_TRIGRAMS = 20_000

#: Three-letter codes from the English names of languages, beside those from their own names.
ENGLISH_CODES = {
    "alb": "sq", "arm": "hy", "baq": "eu", "bur": "my", "chi": "zh", "cze": "cs", "dut": "nl", "fre": "fr", "geo": "ka", "ger": "de",
    "gre": "el", "ice": "is", "mac": "mk", "mao": "mi", "may": "ms", "per": "fa", "rum": "ro", "slo": "sk", "tib": "bo", "wel": "cy",
}

_FOLD = np.full(256, 32, np.uint32)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def trigram_codes(text: str | None) -> np.ndarray:
    """A 16-bit code for each trigram of letters and word ends."""
    data = _FOLD[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    if len(data) < 3:
        return np.empty(0, np.uint32)
    code = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(16)
    return code[(data[1:-1] != 32)]


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities of trigram codes in each language, stored only where a language has the code."""

    languages: list[str]
    #: Where the entries of each code start; one more marks the end.
    starts: np.ndarray
    #: The language of each entry, and how far the code's log probability there lies above ``unseen``.
    language: np.ndarray
    gain: np.ndarray
    #: Each language's log probability of a code that it lacks.
    unseen: np.ndarray

    def likelihoods(self, text: str | None) -> np.ndarray:
        """Log likelihood of the text in each language and, last, as text of no known language."""
        codes = trigram_codes(text)
        found = len(codes) * self.unseen
        for at in range(0, len(codes), 4096):
            some = codes[at : at + 4096]
            first, n = self.starts[some], self.starts[some + 1] - self.starts[some]
            entries = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            found += np.bincount(self.language[entries], self.gain[entries], len(found))
        return np.append(found, -len(codes) * np.log(FLAT_TRIGRAMS))


def learn_trigrams(texts: DataFrame, sample: int = SAMPLE) -> TrigramModel:
    """The trigram model of all declared languages; from ``id``, ``text`` and ``declared``."""
    told = texts.where(F.col("declared") != UNKNOWN)
    # A language code has two or three letters, so this table has 18,252 rows at most.
    sizes = told.groupBy(F.col("declared").alias("_code")).agg(F.count("*").alias("_size"))
    lot = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    order = Window.partitionBy("declared").orderBy(F.xxhash64("id"), "id")
    # Only about twice the sample of each language is shuffled, however large the corpus is.
    chosen = told.join(F.broadcast(sizes), F.col("declared") == F.col("_code")).where(lot * F.col("_size") < 2 * sample)
    chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            for name in set(names):
                codes = [trigram_codes(batch.column(1)[int(i)].as_py()) for i in np.flatnonzero(names == name)]
                at, n = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.record_batch({"language": [name] * len(at), "code": at.astype(np.int32), "n": n})

    counted = chosen.select("declared", "text").mapInArrow(count, "language string, code int, n bigint")
    counted = counted.groupBy("language", "code").agg(F.sum("n").alias("n"))
    within = Window.partitionBy("language")
    counted = counted.withColumns({"total": F.sum("n").over(within), "rank": F.row_number().over(within.orderBy(F.desc("n"), "code"))})
    rows = counted.where(F.col("rank") <= MODEL_TRIGRAMS).orderBy("code", "language").select("language", "code", "n", "total").toArrow()
    names = rows.column("language").combine_chunks().dictionary_encode()
    code, n, total = (rows.column(c).to_numpy() for c in ("code", "n", "total"))
    # Half a count for each code that a language lacks.
    language, every = names.indices.to_numpy().astype(np.int32), np.zeros(len(names.dictionary))
    every[language] = total + CODES / 2
    starts = np.searchsorted(code, np.arange(CODES + 1))
    return TrigramModel(names.dictionary.to_pylist(), starts, language, np.log(2 * n + 1).astype(np.float32), np.log(0.5 / every))


def _text_evidence(texts: DataFrame, model: TrigramModel) -> DataFrame:
    """Replace ``text`` by ``vote``, its likeliest language, and ``candidates`` with their evidence from the text.

    Left out are languages so unlike the text that no other evidence could make
    up for it; all of them together have less than a billionth of the probability.
    """
    n = len(model.languages) + 1
    margin = np.log(n * DECLARED_RIGHT / (1 - DECLARED_RIGHT) / LEAST_PRIOR) + np.log(n * 1e9)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, kept, weights = [], [np.empty(0, np.int64)], [np.empty(0)]
            for text in batch.column("text"):
                found = TEXT_WEIGHT * model.likelihoods(text.as_py())
                votes.append(int(found.argmax()))
                kept.append(np.flatnonzero(found >= found.max() - margin))
                weights.append(found[kept[-1]])
            ends = pa.array(np.cumsum([len(k) for k in kept]), pa.int32())
            fields = [pa.array(np.concatenate(kept), pa.int32()), pa.array(np.concatenate(weights), pa.float64())]
            candidates = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["language", "weight"]))
            rest = batch.drop_columns(["text"]).append_column("vote", pa.array(votes, pa.int32()))
            yield rest.append_column("candidates", candidates)

    fields = ", ".join(f"{c} {t}" for c, t in texts.dtypes if c != "text")
    return texts.mapInArrow(weigh, f"{fields}, vote int, candidates array<struct<language: int, weight: double>>")


def _host_votes(votes: DataFrame) -> DataFrame:
    """For each host, the votes per language of its pages, its site's and its suffix's, as maps, with their totals."""
    levels = ["suffix", "site", "host"]
    counts = stored(votes.groupBy(*levels, "vote").agg(F.count("*").alias("n")), "host-votes")
    found = None
    for i, level in enumerate(levels, 1):
        keys = levels[:i]
        by_vote = counts.groupBy(*keys, "vote").agg(F.sum("n").alias("n"))
        entries = F.map_from_entries(F.collect_list(F.struct("vote", "n")))
        maps = by_vote.groupBy(*keys).agg(entries.alias(f"n_{level}"), F.sum("n").alias(f"all_{level}"))
        found = maps if found is None else maps.join(found, keys[:-1])
    return found.drop("suffix", "site")


def _declared_code(spark: SparkSession, declared: Column) -> Column:
    """The language code of a declaration, with two letters where the language has such a code; null if it holds none."""
    locale = spark.sparkContext._jvm.java.util.Locale
    short = {locale(code).getISO3Language(): code for code in locale.getISOLanguages()} | ENGLISH_CODES
    code = F.nullif(F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]{2,3})(?:[-_].*)?\s*$", 1)), F.lit(""))
    same = F.create_map(*[F.lit(x) for pair in short.items() for x in pair])
    return F.coalesce(F.when(F.length(code) == 3, same[code]), code)


def identify(texts: DataFrame) -> DataFrame:
    """``id``, ``language``, ``probability``, ``text_language`` and ``declared`` for every row.

    ``texts`` has ``id``, ``text``, ``declared`` (a language code or null) and ``host``.
    """
    parts = F.split(F.col("host"), r"\.")
    texts = texts.select(
        "id",
        F.col("text").cast("string").alias("text"),
        _declared_code(texts.sparkSession, F.col("declared")).alias("declared"),
        F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce(F.element_at(parts, -1), F.lit("")).alias("suffix"),
        F.coalesce(F.array_join(F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), 2), "."), F.lit("")).alias("site"),
    )
    model = learn_trigrams(texts)
    names = [*model.languages, UNKNOWN]
    read = stored(_text_evidence(texts, model), "text-evidence")
    whole = dict(read.groupBy("vote").count().collect())  # one row for each language
    start = [whole.get(i, 0) + 1.0 for i in range(len(names))]
    start = F.lit([n / sum(start) for n in start])
    declared = F.array_position(F.lit(names), F.col("declared")) - 1

    def evidence(candidate: Column) -> Column:
        i = candidate["language"]
        prior = F.get(start, i)
        for level in ("suffix", "site", "host"):
            own = (i == F.col("vote")).cast("int") if level == "host" else F.lit(0)  # its own vote is no evidence
            others = F.col(f"all_{level}") - (1 if level == "host" else 0)
            prior = (F.coalesce(F.col(f"n_{level}")[i], F.lit(0)) - own + SMOOTHING * prior) / (others + SMOOTHING)
        told = F.when(F.coalesce(declared, F.lit(-1)) < 0, 1.0).when(declared == i, DECLARED_RIGHT)
        told = told.otherwise((1 - DECLARED_RIGHT) / max(1, len(names) - 1))
        total = candidate["weight"] + F.log(told) + F.log(F.greatest(prior, F.lit(LEAST_PRIOR)))
        return F.struct(total.alias("total"), (-i).alias("place"))

    votes = _host_votes(read).withColumnRenamed("host", "of")
    joined = read.join(votes, F.col("host") == F.col("of")).withColumn("evidence", F.transform("candidates", evidence))
    joined = joined.withColumn("best", F.array_max("evidence"))
    share = F.lit(1.0) / F.aggregate("evidence", F.lit(0.0), lambda a, e: a + F.exp(e["total"] - F.col("best.total")))
    name = lambda i: F.get(F.lit(names), i)
    return joined.select(
        "id", name(-F.col("best.place")).alias("language"), share.alias("probability"), name(F.col("vote")).alias("text_language"), "declared"
    )


def letter_share(text: Column) -> Column:
    """The share of letters in what isn't white space; 0 for a null or blank text."""
    length = lambda pattern: F.length(F.regexp_replace(F.coalesce(text, F.lit("")), pattern, ""))
    return length(r"[^\p{L}\p{M}]") / F.greatest(length(r"[\s\p{Z}]"), F.lit(1))


def keep_known_languages(docs: DataFrame, wanted: list[str] | None = None) -> DataFrame:
    """The documents in a wanted language (by default all in any language), with their columns as they came.

    Only languages that some document declares have a name here. By default, a
    text that is like none of them stays undecided and is kept if at least half
    of it are letters. What goes is noise, and texts without any letter.
    """
    row = F.xxhash64("doc_id", "text", "lang", "source")
    texts = docs.select(row.alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    found = identify(texts)
    unwanted = F.col("language") == UNKNOWN if wanted is None else ~F.col("language").isin(wanted)
    rejected = stored(found.where(unwanted).select(F.col("id").alias("_rejected")).distinct(), "rejected-languages")
    if wanted is not None:
        return docs.join(rejected, row == F.col("_rejected"), "left_anti")
    letters = letter_share(F.col("text"))
    return docs.where(letters > 0).join(rejected, (row == F.col("_rejected")) & (letters < 0.5), "left_anti")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, from its text, its declared language and its address."""
    pages = read_table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("id"),
        page_text(F.col("html")).alias("text"),
        F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z_-]+)", 1).alias("declared"),
        address(F.col("url"))["host"].alias("host"),
    )
    return identify(pages).withColumnRenamed("id", "page_id")
