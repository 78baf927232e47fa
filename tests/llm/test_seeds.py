"""Shared word sequences against a plain version on random texts."""

from __future__ import annotations

import random

import pytest

from stoplens.llm import seeds


def plain(text: bytes | None) -> list[tuple[int, tuple[bytes, ...]]]:
    words = (text or b"").lower().split()
    found = [(i, tuple(words[i : i + seeds.KMER])) for i in range(len(words) - seeds.KMER + 1)]
    return [f for i, f in enumerate(found) if not i or f[1] != found[i - 1][1]]


def random_texts(rng: random.Random) -> list[str | None]:
    words = ["stop", "Stop", "é", "a", "\x00", "漢字", "\x85", "b"]
    return [None, "", " ", *(rng.choice(["", " "]) + rng.choice([" ", "\n", "\t\r "]).join(rng.choices(words, k=rng.randrange(40))) for _ in range(60))]


def test_sequences_equal_the_plain_ones():
    rng = random.Random(3)
    texts = [(text or "").encode() for text in random_texts(rng)]
    hashes, numbers, places = seeds.sequences(texts)
    expected = [(n, *found) for n, text in enumerate(texts) for found in plain(text)]
    assert list(zip(numbers.tolist(), places.tolist())) == [(n, place) for n, place, _ in expected]
    assert len(set(zip(hashes.tolist(), (words for *_, words in expected)))) == len(set(hashes.tolist())) == len({e[2] for e in expected})


@pytest.mark.parametrize("size", [1 << 19, 50])
def test_all_shared_sequences_are_kept(spark, monkeypatch, size):
    monkeypatch.setattr(seeds, "SLICE", size)
    texts = random_texts(random.Random(9)) + ["one two three four five six"] * 2 + ["only here is this short text"]
    documents = spark.createDataFrame(list(enumerate(texts)) + [(None, "one two three four five")], "doc_id long, text string")
    owners: dict[tuple, set[int]] = {}
    for number, text in enumerate(texts):
        for _, words in plain(text and text.encode()):
            owners.setdefault(words, set()).add(number)
    expected = {(n, i) for n, text in enumerate(texts) for i, words in plain(text and text.encode()) if len(owners[words]) > 1}
    got = {(r.doc_id, r.place) for r in seeds.shared_sequences(documents.repartition(4)).collect()}
    assert expected == got
    assert seeds.shared_sequences(documents.limit(0)).count() == 0
