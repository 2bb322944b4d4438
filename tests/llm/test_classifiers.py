"""Held-out accuracy of the learned operators, and their behaviour without anything to learn from."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from voltaframe.llm import language_codes, quality_ranking, queries


def test_quality_scores_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.quality_scores(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_fit_holds_few_pairs_at_once():
    rng = np.random.default_rng(8)
    x = rng.random((20_000, 67))
    tracemalloc.start()
    model = quality_ranking.fit_preferences(x, x[:, 0] > 0.5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6
    assert ((model.scores(x) >= quality_ranking.CUT_SCORE) == (x[:, 0] > 0.5)).mean() > 0.95


def test_languages_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = queries.languages(spark, folder).join(docs, "doc_id").filter("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.98 * len(rows)


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame([(1, None, "en"), (2, "", None), (3, "123 !?", "en"), (4, "x", None), (5, "some words", "en")], "doc_id long, text string, lang string")


def test_nothing_to_learn_from(spark, odd):
    empty = language_codes.train(odd.limit(0))
    assert {r.lang_pred for r in language_codes.identify_language(odd, empty).collect()} == {"und"}
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_ranking.train(odd, labels)
    assert {r.score for r in quality_ranking.score_quality(odd, model).collect()} == {0.5}


def test_texts_without_letters_have_no_language(odd):
    model = language_codes.train(odd)
    got = {r.doc_id: r.lang_pred for r in language_codes.identify_language(odd, model).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en", 5: "en"}


def test_codewords_of_many_languages_differ():
    for n in (2, 4, 7, 20):
        codes = language_codes.codewords(n)
        assert len({tuple(c) for c in codes.tolist()}) == n
        assert (abs(codes.sum(0)) < n).all()
