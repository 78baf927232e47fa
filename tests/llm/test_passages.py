"""Repeated passages: planted ones are found and cut, and chains equal the plain quadratic ones."""

from __future__ import annotations

import random

from stoplens.llm import passages as p


def test_best_chain_equals_the_quadratic_one():
    rng = random.Random(2)
    for trial in range(400):
        size = 60 if trial % 2 else 300
        matches = {(rng.randrange(size), rng.randrange(size)) for _ in range(rng.randint(1, 25))}
        for _ in range(trial % 4):  # passages
            x, y = rng.randrange(size), rng.randrange(size)
            matches |= {(x + i, y + i) for i in range(0, rng.randrange(70), 6)}
        matches, best = sorted(matches), []
        for i, (x, y) in enumerate(matches):
            steps = [
                best[j] - p.GAP_PRICE * (x - a + y - b)
                for j, (a, b) in enumerate(matches[:i]) if 0 < x - a <= p.MAX_GAP and 0 < y - b <= p.MAX_GAP
            ]
            best.append(1 + max([0, *steps]))
        found = next(p.chains(matches))
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(found, found[1:]))
        cost = sum(b[0] - a[0] + b[1] - a[1] for a, b in zip(found, found[1:]))
        assert all(max(b[0] - a[0], b[1] - a[1]) <= p.MAX_GAP for a, b in zip(found, found[1:]))
        assert abs(len(found) - p.GAP_PRICE * cost - max(best)) < 1e-6


def test_passages_far_apart_have_their_own_chains():
    for gap in (60, 100, 300):
        passages = [[(start + i, start + i) for i in range(0, 66, 6)] for start in (10, 80 + gap)]
        assert sorted(p.chains(passages[0] + passages[1])) == passages
    inserted = [(i + 60 * (i >= 300), i) for i in range(0, 996, 6)]
    assert sorted(p.chains(inserted)) == [inserted[:50], inserted[50:]]


def test_planted_passages_are_found_and_cut(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(5000)]
    text = lambda n: rng.choices(words, k=n)
    shared, fuzzy = text(70), text(90)
    rows = []
    for i in range(12):
        changed = list(fuzzy)
        for _ in range(3):
            changed[rng.randrange(10, 80)] = "Ä"
        middle = shared if i % 2 else changed
        rows.append((i, " ".join(text(100) + middle) + " \n" + " ".join(text(60)), 0, "x"))
    rows += [(100 + i, " ".join(text(300)), 0, "x") for i in range(10)]
    rows += [(200, None, 0, "x"), (201, "", 0, "x"), (202, "w1 " * 4000, 0, "x"), (None, rows[0][1], 0, "x"), (203, rows[12][1], 0, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, start string")
    found = p.repeated_passages(documents)
    got = {r.doc_id: r for r in found.collect()}
    assert set(got) == {*range(2, 12), 203}
    assert all(got[i].source_id == i % 2 for i in range(2, 12))
    assert (got[3].start, got[3].end) == (100, 170) and got[3].similarity == 1
    left = {r.doc_id: r for r in p.without_repeats(documents, found).collect()}
    assert set(left) == {i for i, *_ in rows} - {203}
    assert left[3].text.split() == rows[3][1].split()[:100] + rows[3][1].split()[170:]
    assert left[3].n_chars == len(left[3].text) and left[3].start == "x"
    assert left[100].text == rows[12][1] and left[200].text is None
    assert p.repeated_passages(documents.limit(0)).count() == 0


def test_changed_passages_are_found_up_to_their_ends(spark):
    rng = random.Random(11)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows, expected = [], {}
    for i in range(0, 80, 2):  # every sixth to tenth word changed
        every, shared = 6 + i // 2 % 5, text(60)
        changed = [f"other{j}" if j % every == every - 1 else word for j, word in enumerate(shared)]
        rows += [(i, " ".join(text(80) + shared + text(50))), (i + 1, " ".join(text(30) + changed + text(50)))]
        expected[i + 1] = [(30, 90 - (60 % every == 0))]
    first, second = text(60), text(60)  # too far apart for one passage of enough equal words
    rows += [(100, " ".join(first + text(35) + second)), (101, " ".join(first + text(35) + second))]
    expected[101] = [(0, 60), (95, 155)]
    got = {}
    for row in p.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert row.similarity >= p.SIMILARITY
        got.setdefault(row.doc_id, []).append((row.start, row.end))
    assert {i: sorted(found) for i, found in got.items()} == expected


def test_documents_are_split_by_id_without_losing_one(spark):
    documents = spark.createDataFrame([(i, "x") for i in [*range(-500, 500), 7, None]], "doc_id long, text string")
    ids = documents.filter("doc_id % 3 = 0").select("doc_id")
    likely, others = ([r.doc_id for r in part.collect()] for part in p.split_by_ids(documents, ids))
    assert len(likely) + len(others) == 1002 and {i for i in range(-500, 500) if i % 3 == 0} <= set(likely)
    assert len(likely) < 350
    likely, others = p.split_by_ids(documents, ids.limit(0))
    assert likely.count() == 0 and others.count() == 1002
