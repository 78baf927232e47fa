"""Language identification: held-out accuracy, odd texts, and the filter's lookups."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from stoplens.llm import language, queries


def test_held_out_accuracy(spark, small_tables):
    truth = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "lang").filter("lang IS NOT NULL")
    found = queries.document_languages(spark, small_tables).filter("held_out").join(truth, "doc_id").toPandas()
    assert len(found) > 200
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97
    assert found["score"].between(0, 1).all()


def test_grams_are_counted_across_blocks(spark, monkeypatch):
    # Made-up texts, some repeated, empty or missing.
    rows = [("the road", "en"), ("the road", "en"), ("the end", "en"), ("", "en"), (None, "en"), ("der Halt", "de"), ("the", None)]
    expected = Counter((lang, int(gram)) for text, lang in rows * 9 if text and lang for gram in language.grams(text))
    texts = spark.createDataFrame(rows * 9, "text string, lang string").coalesce(1)

    monkeypatch.setattr(language, "BLOCK", 20)
    assert {(r.lang, r.gram): r["count"] for r in language.gram_counts(texts).collect()} == expected


def test_filter_returns_all_languages_of_a_gram():
    languages = [f"l{i}" for i in range(70)]
    gram = int(language.grams("the")[0])
    model = language.LanguageFilter.build(languages, pd.DataFrame({"lang": ["l1", "l69"], "gram": [gram, gram]}))
    assert np.flatnonzero(model.shares("the")).tolist() == [1, 69]


@pytest.mark.parametrize("count, size", [(0, 1), (1, 1), (8, 1), (9, 2), (33, 8), (64, 8), (65, 8)])
def test_masks_are_as_wide_as_the_languages_need(count, size):
    languages = [f"l{i}" for i in range(count)]
    gram = int(language.grams("the")[0])
    model = language.LanguageFilter.build(languages, pd.DataFrame({"lang": languages, "gram": gram}))
    assert model.masks.itemsize == size
    assert model.shares("the") == pytest.approx([0.5] * count, abs=0.001)  # one of its two n-grams


def test_odd_texts_and_labels(spark):
    rows = [(1, "the road and the stop", "en"), (2, "die Straße und der Halt", "de"), (3, None, "en"), (4, "the", None)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = spark.createDataFrame(
        [(1, None), (2, ""), (3, "12 !? 34"), (4, "der Halt"), (5, "漢字"), (6, "the " * 9000), (None, "a")], "doc_id long, text string"
    )
    got = {r.doc_id: r.lang_pred for r in language.identify(tests, model).collect()}
    assert (got[1], got[2], got[3], got[4], got[6]) == ("und", "und", "und", "de", "en")
    assert got[5] in ("en", "de") and got[None] in ("en", "de")
    nothing = language.train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.identify(tests, nothing).collect()} == {"und"}
