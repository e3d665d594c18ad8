"""Near duplicates in families and under keys of many blocks. All texts are made up."""

import collections

import numpy as np
import pytest

from lablake.llm import near_duplicates
from lablake.llm.near_duplicates import Likeness

SMALL_BLOCKS = Likeness(words=3, percent=85, bands=20, rows=5, block_shingles=4000, block_documents=16, guides=3)


def _edited(words, changes, rng):
    words = list(words)
    for at in rng.choice(len(words), changes, replace=False):
        words[at] = f"new{rng.integers(10**9)}"
    return words


def _family(rng):
    """Close copies of one text, texts ever further from it, and unlike texts that share its first half."""
    base = [f"w{i}" for i in rng.integers(0, 10**6, 150)]
    texts = [_edited(base, int(rng.integers(0, 3)), rng) for _ in range(200)]
    step = base
    for _ in range(40):
        step = _edited(step, 2, rng)
        texts.append(step)
    texts += [base[:100] + [f"x{i}" for i in rng.integers(0, 10**6, 50)] for _ in range(60)]
    texts += [_edited(texts[i], 2, rng) for i in range(240, 300, 2)]
    return [" ".join(t) for t in texts]


def _groups(texts, like):
    sets = [{tuple(w[i : i + like.words]) for i in range(len(w) - like.words + 1)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if group[i] != group[j] and 100 * common >= like.percent * (len(one) + len(sets[j]) - common):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("seed", [1, 2])
def test_families_of_many_blocks_lose_no_link(spark, seed):
    rng = np.random.default_rng(seed)
    texts = _family(rng) + _family(rng)
    texts = [texts[i] for i in rng.permutation(len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: r.component for r in near_duplicates.near_duplicates(docs, SMALL_BLOCKS).collect()}
    assert [found[i] for i in range(len(texts))] == _groups(texts, SMALL_BLOCKS)


def test_copies_of_a_text_stay_few_in_a_large_family(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(_edited(base, int(rng.integers(0, 3)), rng)) for _ in range(600)]
    rows = collections.Counter()
    stored = near_duplicates.stored

    def counted(df, purpose):
        result = stored(df, purpose)
        rows[purpose] += result.count()
        return result

    monkeypatch.setattr(near_duplicates, "stored", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = near_duplicates.near_duplicates(docs, SMALL_BLOCKS).select("component").distinct()
    assert found.count() == 1
    # Comparing all pairs of the family's 38 blocks would take 37 copies of each text.
    assert rows["family-places"] <= 600 and rows["open-seats"] <= 2 * 600


def test_texts_under_one_common_key_lose_no_link(spark):
    rng = np.random.default_rng(4)
    marks = rng.integers(0, 256, (120, 100), dtype=np.uint8)
    marks = np.concatenate([marks, marks])
    marks[120:, :10] += 1
    rows = [(i, [7], bytearray(m.tobytes())) for i, m in enumerate(marks)]
    sets = spark.createDataFrame(rows, "id long, keys array<long>, minima binary")
    found = {r.node: r.component for r in near_duplicates._families(sets, SMALL_BLOCKS).collect()}
    assert found == {i + 120: i for i in range(120)}
