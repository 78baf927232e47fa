"""The quality model: a proper probability, and good documents kept where bad ones are not."""

from __future__ import annotations

import numpy as np

from stoplens.llm import passages, quality, queries


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    counts = np.zeros((quality.SYMBOLS,) * 3, np.int64)
    np.add.at(counts, tuple(rng.zipf(1.5, (3, 5000)) % quality.SYMBOLS), 1)
    table = quality.kneser_ney(counts).reshape(counts.shape)
    assert np.allclose(np.exp2(table.astype(float)).sum(-1), 1, atol=5e-3)


def test_labelled_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet").dropDuplicates(["doc_id"])
    found = queries.document_quality(spark, tables).join(labels, "doc_id").toPandas()
    good = (found["quality"] == 1) & (found["toxic"] == 0)
    assert found[good]["keep"].mean() > 0.98
    assert found[found["quality"] == 0]["keep"].mean() < 0.35


def test_odd_rows(spark):
    rows = [(1, "a good text", "en"), (2, None, "en"), (3, " ", None), (4, "a good text", None), (None, "a", "xx"), (5, "É" * 9999, "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.keep for r in quality.judge(documents, labels).collect()}
    assert (got[1], got[2], got[3], got[4]) == (True, False, False, True)
    assert all(r.keep or r.doc_id in (2, 3) for r in quality.judge(documents, labels.limit(0)).collect())


def test_every_trusted_document_teaches(spark, monkeypatch):
    documents = spark.range(30_000).selectExpr("id AS doc_id", "if(id < 25000, 'abcd', 'wxyz') AS text", "'en' AS lang")
    trusted = spark.range(25_000).toDF("doc_id")
    for bits in (passages.ID_BITS, 1 << 14):  # the second bitmap lets many others through
        monkeypatch.setattr(passages, "ID_BITS", bits)
        counts = {r.gram: r["count"] for r in quality.trusted_counts(documents, trusted).collect()}
        assert counts == {gram: 25_000 for gram in quality.codes("abcd").tolist()}
