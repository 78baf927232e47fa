"""Aligned tokenizations against a byte-by-byte version, and odd texts."""

from __future__ import annotations

import random
from bisect import bisect_left
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stoplens.llm import alignment
from stoplens.llm.queries import tokenizer_file
from stoplens.llm.tokens import _byte_of_character


def plain_alignments(texts: dict[int, str | None]) -> dict[int, tuple]:
    """The whole result by owners of single bytes, with ids from the tokenizers library."""
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    byte = _byte_of_character()
    sizes, links = {}, {}
    for key, text in texts.items():
        a = library.encode(" " + (text or ""), add_special_tokens=False)
        sides = [
            [(i, bytes(byte[c] for c in token)) for i, token in zip(a.ids, a.tokens)],
            [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode())
             for i in model.encode(text or "") for p in [model.id_to_piece(i)]],
        ]
        if not text or any(b"".join(part for _, part in side) != b" " + text.encode() for side in sides):
            sizes[key], links[key] = (0, 0, 0, 0, ""), Counter()
            continue
        owners = [[(n, i) for n, (i, part) in enumerate(side) for _ in part] for side in sides]
        links[key] = Counter((x[1], y[1]) for x, y in set(zip(*owners)))
        groups, start = [], 0
        for end in range(1, len(owners[0]) + 1):
            if end == len(owners[0]) or all(side[end] != side[end - 1] for side in owners):
                groups.append("|".join(",".join(str(i) for _, i in sorted(set(side[start:end]))) for side in owners))
                start = end
        digest = sha256(";".join(groups).encode()).hexdigest()
        sizes[key] = len(sides[0]), len(sides[1]), len(groups), len(set(zip(*owners))), digest
    counts = Counter(pair for found in links.values() for pair in found)
    most = {a: max(n for (other, _), n in counts.items() if other == a) for a, _ in counts}
    return {
        key: (*sizes[key][:4], sum(n for p, n in found.items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in found.items()), sizes[key][4])
        for key, found in links.items()
    }


def test_galloping_ranks():
    rng = random.Random(2)
    for _ in range(500):
        ends, others = (sorted(rng.sample(range(60), rng.randint(0, 40))) for _ in range(2))
        assert alignment.ranks(ends, others) == [bisect_left(others, end) for end in ends]


@pytest.mark.parametrize("frequent", [1_000_000, 3, 0])
def test_alignments_equal_a_plain_version(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(alignment, "BLOCK", 50)
    rng = random.Random(5)
    words = ["stop", "Stopped", "naïve", "漢字", "don't", "2024", "  ", "\n", "\t", "<|endoftext|>", "</s>", "🚓", "l'été", "a" * 40, " ", "x\x00"]
    texts = {i: " ".join(rng.choices(words, k=rng.randint(1, 30))) for i in range(40)}
    texts |= {50: None, 51: "", 52: " ", 53: "a▁b", 54: texts[0], 55: "stop sign " * 3000}
    documents = spark.createDataFrame([(k, t, 0, "x") for k, t in texts.items()], "doc_id long, text string, n_a int, links string")
    got = alignment.align_tokenizers(documents.repartition(3), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == plain_alignments(texts)


def test_null_and_repeated_ids_and_no_rows(spark):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    rows = spark.createDataFrame([(None, "a stop"), (1, "a stop"), (1, "a stop")], "doc_id long, text string")
    got = alignment.align_tokenizers(rows, *files).collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "1", "None"] and {r.count_sum for r in got} == {3 * got[0].n_links}
    assert alignment.align_tokenizers(rows.limit(0), *files).count() == 0


def test_overlapping_tokens():
    a, b, last_a, last_b = alignment.align(np.array([2, 5, 6]), np.array([1, 2, 3, 4, 6]))
    assert list(zip(a, b)) == [(0, 0), (0, 1), (1, 2), (1, 3), (1, 4), (2, 4)]
    assert (last_a.tolist(), last_b.tolist()) == ([0, 2], [1, 4])
