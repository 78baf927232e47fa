"""SimHash fingerprints and their groups against a plain pairwise version."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from stoplens.llm import simhash


def plain_fingerprint(text: str | None, size: int) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(marks: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in marks}
    for _ in marks:
        for i in marks:
            for j in marks:
                if (marks[i] ^ marks[j]).bit_count() <= distance:
                    group[i] = group[j] = min(group[i], group[j])
    return group


def texts() -> list[str | None]:
    """Invented word sequences: near copies, exact copies, and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    out: list[str | None] = [None, "", " \n\t", "One", "one TWO", "é É x y z", "a " * 3000]
    for _ in range(6):
        base = rng.choices(words, k=400)
        out += [" ".join(base)] * 2
        for _ in range(3):
            base = list(base)
            base[rng.randrange(400)] = "changed"
            out.append("  ".join(base).upper())
    return out


def test_groups_equal_the_pairwise_version(spark):
    rows = [(10 * i + 3, t, "x") for i, t in enumerate(texts())]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    marks = {i: plain_fingerprint(t, 3) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == marks
    assert {i: r.component_id for i, r in got.items()} == plain_groups(marks, 3)
    assert len({r.component_id for r in got.values()}) < len(rows)


def test_trie_join_finds_every_close_pair():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = [np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64) for _ in range(4)]
    values = np.unique(np.concatenate([base, base ^ flips[0], base ^ flips[0] ^ flips[1], base ^ flips[2] ^ flips[3] ^ flips[1]]))
    for distance in range(4):
        found = {frozenset(p) for p in zip(*(x.tolist() for x in simhash.close_pairs(values, distance)))}
        plain = {
            frozenset((i, j)) for i in range(len(values)) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= distance
        }
        assert found == plain


def test_crowded_block_values_are_cut_into_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 3)
    marks = [(i, (1 << i) - 1) for i in range(12)]
    links = simhash.fingerprint_links(spark.createDataFrame(marks, "node long, bits long"), 1)
    reached = {0}
    pairs = [(r.node, r.other) for r in links.collect()]
    for _ in marks:
        reached |= {x for pair in pairs if reached & set(pair) for x in pair}
    assert reached == set(range(12))


def test_no_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = simhash.near_duplicates(spark.createDataFrame([(None, "a b"), (4, "a b"), (None, "c")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 4), (4, 4)]
