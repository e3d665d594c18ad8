"""Whole corpus jobs on small tables with odd rows. All texts, pages and labels are made up for the test."""

import os

import pytest

import corpus_pipeline
from lablake.llm import language, rule_ensemble, url_filters

WORDS = ["house", "garden", "river", "old", "man", "walks", "slowly", "under", "green", "trees", "while", "rain", "falls", "on", "the", "town"]


def _prose(seed):
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i // 3) % len(WORDS)] + ("," if i % 9 == 8 else "") for i in range(60)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus-jobs"))
    docs = [(i, _prose(i), "en", "ab"[i % 2], 0, "clash") for i in range(60)]
    docs += [(100 + i, "## $$ %% | " * (i + 20), "en", "b", 0, "clash") for i in range(20)]
    docs += [(200, None, None, None, None, None), (201, "", "en", "a", 0, ""), (202, _prose(1), None, None, 0, ""), (203, "long " * 50_000, "en", "a", 0, "")]
    labels = [(i, int(i < 60), 0) for i in [*range(60), *range(100, 120)]]
    page = lambda text: f"<html lang='en'><script>x()</script><p>{text}</p></html>"
    pages = [(i, f"http://{'bare' if i % 2 else 'good'}.example.com/{i}", page("menu" if i % 2 else _prose(i))) for i in range(20)]
    pages += [(50, None, None), (51, "no address", ""), (52, "http://x.net/", page("text")), (53, "http://bare.example.com/", page(_prose(3)))]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long, id string"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "pages": (pages, "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, "none", f"{name}.parquet"))
    return root


def test_hosts_are_blocked_for_pages_without_text(spark, folder):
    got = {r.page_id: (r.rule, r.verdict) for r in url_filters.page_url_verdicts(spark, folder).collect()}
    assert {got[i] for i in range(0, 20, 2)} == {(None, "allow")} and {got[i] for i in (*range(1, 20, 2), 53)} == {(None, "block")}
    assert got[50] == got[51] == (None, "allow") and got[52] == ("net/", "block") and len(got) == 24


def test_quality_scores_tell_noise_from_prose(spark, folder):
    got = {r.doc_id: r for r in rule_ensemble.document_quality_scores(spark, folder).collect()}
    assert len(got) == 84 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    held_out = [i for i in range(120) if i in got and got[i].held_out]
    assert held_out and all(got[i].predicted == (i < 60) for i in held_out)


def test_every_page_gets_a_language(spark, folder):
    got = {r.page_id: r.language for r in language.page_languages(spark, folder).collect()}
    assert len(got) == 24 and all(got[i] == "en" for i in range(0, 20, 2))


def test_the_pipeline_keeps_clean_texts(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    assert len(kept & set(range(60))) >= 20 and not kept & {*range(100, 120), 200, 201}


@pytest.mark.parametrize("job", [url_filters.page_url_verdicts, rule_ensemble.document_quality_scores, language.page_languages, corpus_pipeline.run])
def test_empty_tables_give_no_rows(spark, folder, job):
    assert job(spark, os.path.join(folder, "none")).count() == 0
