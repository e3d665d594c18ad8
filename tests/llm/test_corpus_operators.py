"""Corpus operators on small tables, with odd rows. All texts, addresses and labels are made up for the test."""

import itertools
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lablake.llm import example_packing, language, mixing, near_duplicates, quality_ledger, rule_ensemble
from lablake.llm import sharding, sketches, token_matrices, url_filters
from lablake.llm.tokens import VOCABULARY_FILE, vocabulary_json

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, n string"
PROSE = " ".join(f"word{i} and other{i * 7 % 50}" for i in range(60))
TEXTS = [PROSE, PROSE, PROSE.replace("word9 ", "changed "), None, "", " \t\n", "one", "two words", "é" * 3000 + " end",
         "same eight words stand here twice in row " * 8, PROSE[::-1], "a<|endoftext|>b  c\n\n"]


@pytest.fixture(scope="module")
def docs(spark):
    # `size` and `n` clash with names that operators use themselves.
    rows = [(i, t, ["en", None][i % 2], [None, "a", "b"][i % 3], 0, "s", "n") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tables(docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    docs.limit(0).write.parquet(os.path.join(folder, "none", "documents.parquet"))
    return folder


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_ledger_matches_plain_counts(docs):
    got = {r.doc_id: r for r in quality_ledger.quality_ledger(docs).collect()}
    for i, text in enumerate(TEXTS):
        words, covered = _words(text), set()
        runs = [tuple(words[j : j + 8]) for j in range(len(words) - 7)]
        for j, run in enumerate(runs):
            covered |= set(range(j, j + 8)) if runs.count(run) > 1 else set()
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered))
        assert got[i].word_chars == sum(map(len, words))
        assert bool(got[i].failures & quality_ledger.rule_bit("few_words")) == (len(words) < 20)
    kept = quality_ledger.keep_passing(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {0, 1, 2}
    alone = {r.rule: r for r in quality_ledger.ablation(quality_ledger.quality_ledger(docs), quality_ledger.BASE).collect()}
    assert alone["few_words"].failed == sum(len(_words(t)) < 20 for t in TEXTS)


def test_near_duplicates_match_brute_force(docs):
    like = near_duplicates.Likeness(words=3, percent=85, bands=20, rows=5)
    got = {r.id: (r.n, r.component) for r in near_duplicates.near_duplicates(docs.withColumnRenamed("doc_id", "id"), like).collect()}
    sets = []
    for text in TEXTS:
        w = _words((text or "").lower())
        sets.append({tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicates.keep_one_each(docs).columns == docs.columns


def test_near_copies_are_found_behind_an_unlike_first_text(spark):
    # Under the only key, text 1 is unlike the others, and 2 and 3 are alike.
    sets = [(1, [7], bytes(range(100))), (2, [7], bytes([0] * 100)), (3, [7], bytes([0] * 95 + [9] * 5)), (4, [8], bytes([0] * 100))]
    sets = spark.createDataFrame(sets, "id long, keys array<long>, minima binary")
    found = near_duplicates._families(sets, near_duplicates.Likeness()).collect()
    assert [(r.node, r.component) for r in found] == [(3, 2)]


def test_one_row_of_each_group_is_kept_whatever_its_id(spark):
    other = PROSE[::-1]
    rows = [(3, PROSE), (7, PROSE), (7, other), (5, "five words stand here alone"), (5, "five words stand here alone"), (None, PROSE), (None, None)]
    kept = near_duplicates.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], rows[2], rows[3], rows[6]]))


def test_fingerprints_tell_likeness(docs):
    f = docs.select("doc_id", sketches.fingerprint(F.col("text")).alias("f")).collect()
    by = {r.doc_id: r.f for r in f}
    assert by[0] == by[1] and by[3] == by[4] == by[5] == [] and len(by[6]) == 1
    pair = docs.sparkSession.createDataFrame([(by[0], by[2], by[10])], "a array<long>, b array<long>, c array<long>")
    near, far, part = pair.select(
        sketches.resemblance(F.col("a"), F.col("b")), sketches.resemblance(F.col("a"), F.col("c")),
        sketches.containment(F.col("a"), sketches.merged(F.col("a"), F.col("c"))),
    ).first()
    assert near > 0.8 and far == 0.0 and part > 0.8


def test_shards_are_even_and_keep_groups(spark):
    # A third of all rows are one group; the others come in pairs or alone.
    rows = [(i, "hot" if i < 400 else f"g{i // 2}" if i < 800 else f"s{i}") for i in range(1201)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "id long, group string"), 6).collect()
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(6)}
    assert {len(x) for x in slots.values()} == {200, 201} and all(x == list(range(len(x))) for x in slots.values())
    where = {r.id: r.shard for r in placed}
    assert len({where[i] for i in range(400)}) <= 3
    assert sum(where[i] != where[i + 1] for i in range(400, 800, 2)) <= 6


def test_few_links_among_many_rows_are_kept(spark):
    rows = spark.range(4000).selectExpr("id", "CAST(IF(id < 8, id DIV 2, id) AS STRING) AS group")
    where = {r.id: r.shard for r in sharding.assign_shards(rows, 6).where("id < 8").collect()}
    assert all(where[i] == where[i + 1] for i in range(0, 8, 2))


def test_flows_leave_no_move_undone():
    # Many single wishes into full shards: rings swap them all, and the one free place is used.
    ring = {(a, b): 1 for a in range(5) for b in range(5) if a != b}
    assert sharding._quotas(ring, [0] * 5) == ring
    assert sharding._quotas({(0, 1): 3, (1, 2): 3}, [0, 0, 1]) == {(0, 1): 1, (1, 2): 1}


def test_rows_with_null_or_repeated_ids_get_one_slot_each(spark, tmp_dir):
    rows = [(None, "a"), (None, "b"), (None, "b"), (7, "c"), (7, "c"), (7, "d"), (8, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(tmp_dir, "documents.parquet"))
    placed = sharding.document_shards(spark, tmp_dir).collect()
    assert sorted(str(r.doc_id) for r in placed) == ["7", "7", "7", "8", "None", "None", "None"]
    assert len({(r.shard, r.slot) for r in placed}) == len(rows)


def test_mix_meets_weights_and_leaves_nothing_out(spark, docs):
    sizes = spark.createDataFrame([(i, "big" if i < 800 else "small", 10) for i in range(900)], "id long, source string, tokens long")
    draws = mixing.draw_mix(sizes, max_repeats=4.0, block_tokens=1000).toPandas()
    assert set(draws.id) == set(range(900)) and (draws.source == "small").sum() == pytest.approx(400, abs=2)
    share = draws[draws.block < draws.block.max()].groupby("block").source.apply(lambda s: (s == "small").mean())
    assert ((share - 1 / 3).abs() < 0.05).all()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} == set(range(len(TEXTS)))


def test_packing_loses_no_token(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], np.uint32) for t in TEXTS]
    limits = example_packing.Limits(tokens=256, segments=3, loss_tokens=200)
    rows = example_packing.pack_documents(docs, vocabulary_json(), limits).collect()
    for i, whole in enumerate(ids):
        own = sorted((r.start, r.ids) for r in rows if r.id == i)
        assert b"".join(x for _, x in own) == whole.tobytes()
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        group = list(group)
        assert len(group) <= 3 and sum(r.length for r in group) <= 256 and sum(r.loss_tokens for r in group) <= 200
        assert [r.offset for r in group] == [sum(r.length for r in group[:k]) for k in range(len(group))]
    found = {}
    for r in token_matrices.token_matrices(docs, vocabulary_json(), row_tokens=128).collect():
        row, at = np.frombuffer(r.ids, np.uint32), np.frombuffer(r.positions, np.uint32)
        assert len(row) == 128
        for doc_id, start, a, b in zip(r.doc_ids, r.starts, r.ends, r.ends[1:]):
            found[doc_id, start] = row[a:b].tobytes()
            assert at[a:b].tolist() == list(range(b - a))
    assert all(b"".join(found[k] for k in sorted(found) if k[0] == i) == x.tobytes() for i, x in enumerate(ids))


def test_url_rules_and_exact_lists(spark):
    urls = {"http://a.Example.NET/en/x": ("a.example.net", "/en/x", "example.net/en/"), "ftp://x.net": ("x.net", "", None),
            "https://x.net/?q": ("x.net", "/", "net/"), "no address": ("", "", None), None: ("", "", None),
            "http://b.org/fr/1#t": ("b.org", "/fr/1", "org/fr/"), "http://badexample.com/de/": ("badexample.com", "/de/", None)}
    at = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_filters.address(F.col("url")).alias("a"))
    got = at.select("url", "a.*", url_filters.longest_rule(F.col("a.host"), F.col("a.path"), url_filters.RULES)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == urls
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    cascade = url_filters.BloomCascade(keys, keys.where("key % 31 = 0"), error=0.1)
    assert len(cascade.levels) > 1 and keys.where(cascade.contains(F.col("key")) != F.expr("key % 31 = 0")).isEmpty()


def test_rules_learn_what_is_noise(spark):
    rows = [(float(i % 2), PROSE[i:] if i % 2 else "## $$ %% " * (20 + i)) for i in range(80)]
    df = spark.createDataFrame(rows, "label double, text string").select("label", rule_ensemble.statistics(F.col("text")).alias("values"))
    model = rule_ensemble.fit_rules(df)
    wrong = df.where((model.score(F.col("values")) > 0.5) != (F.col("label") == 1))
    assert model.weights and wrong.isEmpty()
    assert rule_ensemble.fit_rules(df.limit(0)).weights == {}


def test_languages_use_all_evidence(spark, docs):
    en, de = "the house and the garden of the old man ", "das haus und der garten von dem alten mann "
    rows = [(i, (en if i % 2 else de) * 3, "en" if i % 2 else "de", "x.com" if i % 2 else "y.de") for i in range(40)]
    rows += [(100, None, None, "y.de"), (101, de * 9, "en", "x.com"), (102, "", "en", None)]
    got = {r.id: r.language for r in language.identify(spark.createDataFrame(rows, "id long, text string, declared string, host string")).collect()}
    assert [got[i] for i in (0, 1, 100, 101, 102)] == ["de", "en", "de", "de", "en"] and len(got) == 43
    assert language.keep_known_languages(docs).columns == docs.columns


def test_texts_stay_when_no_language_is_declared(spark):
    rows = [(1, PROSE, None, "a"), (2, "\u00e9t\u00e9", "English", None), (3, "12 34", None, "a"), (4, None, None, None)]
    kept = language.keep_known_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


@pytest.mark.parametrize("job", [sketches.document_fingerprints, near_duplicates.document_groups, sharding.document_shards,
                                 mixing.document_mix, quality_ledger.document_quality_ledger, example_packing.document_packing,
                                 token_matrices.document_token_matrices])
def test_jobs_take_empty_and_odd_tables(spark, tables, job):
    assert job(spark, os.path.join(tables, "none")).count() == 0
    rows = job(spark, tables)
    if "doc_id" in rows.columns:
        assert {r.doc_id for r in rows.select("doc_id").collect()} == set(range(len(TEXTS)))


def test_packed_ids_have_the_stated_checksum(spark, tables):
    row = example_packing.document_packing(spark, tables).where("doc_id = 4").first()
    assert row.ids_crc32 == zlib.crc32(np.array([1], np.uint32).tobytes())
