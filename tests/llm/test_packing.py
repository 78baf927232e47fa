"""Packed sequences: whole documents, no gaps, few sequences, and the ids of the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stoplens.llm import packing
from stoplens.llm.tokens import encode, load_encoding

ODD_TEXTS = [
    "", "  two  spaces \n\n and\tlines \r\n", "don't we'll 12,345 x²½ ", "a<|endoftext|>b", "  x​", "漢字 émoji 🏳️‍🌈 ñ\x00\x1c",
    " !?…—" * 50, "A" * 3000, "İstanbul ǅ ß",
]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizers_library(tokenizer):
    library = Tokenizer.from_file(tokenizer)
    for text in ODD_TEXTS:
        assert encode(load_encoding(tokenizer), text, 2).tolist() == library.encode(text, add_special_tokens=False).ids + [2]


def check(documents, rows, tokenizer, capacity):
    library = Tokenizer.from_file(tokenizer)
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == {i for i, _ in documents}
    for i, text in documents:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == capacity for r in pieces[1:])
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    for group in by_sequence.values():
        group.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in group])
        assert [r.offset for r in group] == [0, *ends[:-1]] and ends[-1] <= capacity
    return len(by_sequence)


def test_documents_round_trip_through_few_sequences(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 60)
    rng = random.Random(1)
    documents = [(i, " ".join(rng.choices("the of and stop road".split(), k=rng.randrange(150)))) for i in range(300)]
    documents += [(1000 + i, t) for i, t in enumerate([None, *ODD_TEXTS])]
    df = spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, length string")
    packed = packing.pack_documents(df, tokenizer, capacity=100)
    packed = spark.createDataFrame(packed.collect(), packed.schema)
    rows = packed.collect()
    used = check(documents, rows, tokenizer, 100)
    assert used <= -(-sum(r.length for r in rows) // 100) + 2
    library = Tokenizer.from_file(tokenizer)
    ids = {r.sequence_id: r.ids for r in packing.sequences(df, packed, tokenizer, 100).collect()}
    assert len(ids) == used
    one = next(r for r in rows if r.doc_id == 5)
    assert ids[one.sequence_id][one.offset : one.offset + one.length] == library.encode(documents[5][1]).ids + [2]


def test_no_documents_and_repeated_rows(spark, tokenizer):
    schema = "doc_id long, text string"
    assert packing.pack_documents(spark.createDataFrame([], schema), tokenizer).count() == 0
    rows = packing.pack_documents(spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], schema), tokenizer).collect()
    assert sorted(r.offset for r in rows) == [0, 1, 3] or sorted(r.offset for r in rows) == [0, 2, 3] or sorted(r.offset for r in rows) == [0, 2, 4]


def test_children_keep_every_piece_once():
    rng = random.Random(3)
    packer = packing.Packer([rng.randrange(1, 60) for _ in range(200)], 100, 7)
    child = packer.child(packer.first(0.3), packer.first(0.5))
    assert sorted(p for group in child for p in group) == list(range(200))
    assert all(packer.free(group) >= 0 for group in child)
