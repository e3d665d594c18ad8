"""Limits of the corpus operators: unheard-of languages, very short texts, target entropies. All texts are made up."""

import itertools
import math

import numpy as np
import pytest

from lablake.llm import example_packing, language, mixing
from lablake.llm.tokens import vocabulary_json

GREEK = "η θάλασσα και ο ουρανός είναι γαλάζια το καλοκαίρι "
ENGLISH, GERMAN = "the house and the garden of the old man ", "das haus und der garten von dem alten mann "
NOISE = "## $$ %% 12 @@ ~~ 99 {} "


@pytest.mark.parametrize("declared", [True, False])
def test_clean_texts_stay_whatever_language_is_declared(spark, declared):
    rows = [(i, (ENGLISH if i % 2 else GERMAN) * 5, ("en" if i % 2 else "de") if declared else None, "a") for i in range(40)]
    rows += [(100 + i, GREEK * (i + 1), None, "a") for i in range(10)]
    rows += [(200 + i, NOISE * (i + 5), None, "b") for i in range(5)] + [(300, "", None, "b"), (301, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in language.keep_known_languages(docs).collect()}
    assert kept >= {*range(40), *range(100, 110)} and not kept & {*range(200, 205)}


def _made_up_text(number, seed):
    """Words of a made-up language; each number has its own stems and endings."""
    rng = np.random.default_rng(number)
    letters = rng.permutation(list("abcdefghijklmnopqrstuvwxyz"))[:9]
    words = ["".join(rng.choice(letters, rng.integers(3, 8))) for _ in range(40)]
    return " ".join(np.random.default_rng(seed).choice(words, 60))


def test_every_declared_language_is_known(spark):
    # Codes from qaa to qtz are reserved for private use.
    codes = ["q" + a + b for a, b in itertools.product("abcdefghijklmnopqrst", repeat=2)][:300]
    rows = [(i * 10 + k, _made_up_text(i, i * 10 + k), code if k < 4 else None, None) for i, code in enumerate(codes) for k in range(5)]
    found = language.identify(spark.createDataFrame(rows, "id long, text string, declared string, host string")).collect()
    assert len(found) == 1500 and all(r.language == codes[r.id // 10] for r in found)


def test_two_codes_of_one_language_are_the_same(spark):
    codes = ["en", "eng", "EN-gb", "de", "deu", "ger"]
    rows = [(i, (ENGLISH if i % 6 < 3 else GERMAN) * 3, codes[i % 6], "a.org") for i in range(60)]
    found = language.identify(spark.createDataFrame(rows, "id long, text string, declared string, host string")).collect()
    assert all(r.language == r.declared == ("en" if r.id % 6 < 3 else "de") for r in found)


def test_short_texts_fill_sequences(spark):
    docs = spark.range(5120).selectExpr("id AS doc_id", "'one' AS text").coalesce(1)
    rows = example_packing.pack_documents(docs, vocabulary_json()).select("sequence_id").distinct()
    assert rows.count() == 5


def test_examples_keep_all_three_limits(spark):
    rows = [(i, [("ask " * (i % 40), False), ("tell " * (i * 7 % 90 + 1), True)]) for i in range(300)]
    examples = spark.createDataFrame(rows, "id long, parts array<struct<text string, trained boolean>>").coalesce(1)
    limits = example_packing.Limits(tokens=256, segments=5, loss_tokens=150)
    packed = example_packing.pack_examples(examples, vocabulary_json(), limits).collect()
    assert sum(r.length for r in packed) > sum(r.loss_tokens for r in packed) > 0
    for _, group in itertools.groupby(sorted(packed, key=lambda r: r.sequence_id), key=lambda r: r.sequence_id):
        group = list(group)
        assert len(group) <= 5 and sum(r.length for r in group) <= 256 and sum(r.loss_tokens for r in group) <= 150
    for i in range(300):
        own = sorted((r.start, r.length) for r in packed if r.id == i)
        assert [s for s, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]]


def test_a_target_entropy_is_met_or_refused(spark):
    shares = spark.createDataFrame([("a", 0.6), ("b", 0.4)], "source string, share double")
    exponent = mixing.find_exponent(shares, max_repeats=None, target_entropy=0.3)
    weights = np.array([0.6, 0.4]) ** exponent
    weights /= weights.sum()
    assert exponent > 1 and -(weights * np.log(weights)).sum() == pytest.approx(0.3, abs=1e-3)
    assert mixing.find_exponent(shares, None, math.log(2)) == 0.0
    with pytest.raises(ValueError):
        mixing.find_exponent(shares, max_repeats=2.0, target_entropy=0.3)
    with pytest.raises(ValueError):
        mixing.find_exponent(spark.createDataFrame([("a", 0.5), ("b", 0.5)], shares.schema), None, 0.1)
    assert mixing.find_exponent(shares.limit(0), None, 0.1) == 1.0
