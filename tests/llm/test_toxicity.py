"""Toxicity scores: held-out accuracy, disguised words, harmless phrases and odd input."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stoplens.llm import queries, toxicity
from stoplens.llm.toxicity import Lexicon, folded_words

SCHEMA = "doc_id long, text string, score string"


def test_held_out_documents(spark, small_tables):
    truth = spark.read.parquet(f"{small_tables}/labels.parquet").select("doc_id", "toxic").filter("toxic IS NOT NULL")
    found = queries.document_toxicity(spark, small_tables)
    assert found.count() == spark.read.parquet(f"{small_tables}/documents.parquet").count()
    judged = found.filter("held_out").join(truth, "doc_id").toPandas()
    assert judged["score"].between(0, 1).all()
    assert ((judged["predicted"] == 1) == (judged["score"] >= 0.7)).all()
    assert judged.loc[judged["toxic"] == 0, "predicted"].mean() < 0.01
    assert judged.loc[judged["toxic"] == 1, "predicted"].mean() > 0.6


def test_disguised_words():
    assert folded_words("An 1D10T, ｉｄｉｏｔ іdіоt i​diot; 10 id1ot5!") == ["an", "idiot", "idiot", "idiot", "idiot", "idiots"]


def test_matches():
    lexicon = Lexicon({" trash ": 2.0, " idio": 3.0}, frozenset({" trash can "}), 0.5)
    words = folded_words("Trash can, trash; an idiotic trash idiot. Trashy!")
    assert [term for _, term in lexicon.find(words)] == [" trash ", " idio", " trash ", " idio"]
    assert lexicon.density(words) == 10 / 8
    assert lexicon.score("idiot one two three four five") == toxicity.LIMIT
    assert lexicon.score(None) == lexicon.score("") == lexicon.score("12 !?") == Lexicon().score("idiot") == 0


def made_up_texts(rng: random.Random) -> list[tuple[str, int]]:
    """Texts invented for the test: insults only in toxic ones, "rubbish bin" in a few of all kinds, and many copies of one toxic text."""
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    texts = []
    for i in range(600):
        toxic = int(i % 6 == 0)
        text = rng.choices(words, k=40)
        if toxic:
            text[3:3] = [rng.choice(["blockhead", "rubbish", "dimwit" + rng.choice(["s", "ted", "ry"])])] * 2
        if i % 20 == 0:
            text[20:20] = ["rubbish", "bin"]
        texts.append((" ".join(text), toxic))
    return texts + [("copied words of a harsh text " * 5, 1)] * 200


def test_learned_lexicon(spark):
    texts = made_up_texts(random.Random(1))
    documents = spark.createDataFrame([(i, text, "x") for i, (text, _) in enumerate(texts)], SCHEMA).repartition(4)
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(texts)], "doc_id long, toxic int")
    lexicon = toxicity.train(documents, labels)
    assert {term.strip()[:6] for term in lexicon.weights} == {"blockh", "rubbis", "dimwit"}
    assert " rubbish bin " in lexicon.exceptions
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(documents, lexicon).collect()}
    assert all(got[i] == toxic for i, (_, toxic) in enumerate(texts[:600]))


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "b", "x"), (3, None, "x"), (4, "w " * 50_000, "x")], SCHEMA)
    for labels in ([], [(1, 1), (None, 0)], [(1, 1), (1, 0), (4, None), (3, 1)]):
        lexicon = toxicity.train(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        got = toxicity.score_toxicity(documents, lexicon)
        assert got.count() == 5 and got.filter("score = 0 AND predicted = 0").count() == 5
    assert toxicity.score_toxicity(documents.filter(F.lit(False)), lexicon).count() == 0
