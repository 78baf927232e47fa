"""Items found in documents against plain scoring of every passage and item."""

from __future__ import annotations

import random

from stoplens.llm import decontamination as d


def test_retrieval_equals_scoring_every_item():
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    index = d.ItemIndex([(i, " ".join(rng.choices(vocabulary, weights, k=rng.randint(3, 12)))) for i in range(120)])
    hits = 0
    for _ in range(200):
        terms = set(rng.choices(vocabulary, weights, k=rng.randint(1, 15)))
        plain: dict[int, float] = {}
        for term in terms & index.postings.keys():
            for item, score in zip(index.postings[term].items, index.postings[term].scores):
                plain[item] = plain.get(item, 0.0) + score
        expected = {item for item, score in plain.items() if score >= d.THRESHOLD - 1e-9}
        assert {item for item, _ in index.retrieve(terms)} == expected
        assert index.possible(terms) or not expected
        hits += len(expected)
    assert hits > 100


def test_items_are_found_whole_and_clean_documents_are_not(spark):
    rng = random.Random(9)
    vocabulary = [f"word{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, f"{text(20)}? {text(8)}.") for i in range(30)]
    documents = [(i, f"{text(300)} {items[i][1].upper()} \n{text(rng.randrange(300))}", "x") for i in range(30)]
    documents += [(100 + i, text(500), "x") for i in range(30)]
    documents += [(200, None, "x"), (201, "", "x"), (202, items[3][1].split("?")[0], "x"), (None, items[4][1], "x")]
    benchmark = items + [(None, items[5][1]), (77, None), (78, "")]
    got = d.find_items(
        spark.createDataFrame(documents, "doc_id long, text string, item_id string"),
        spark.createDataFrame(benchmark, "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(30)} | {(None, 4), (5, None)}
