"""Piece counts against the word-piece model of the tokenizers library."""

from __future__ import annotations

import random

from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from stoplens.llm import wordpiece


def test_counts_equal_the_tokenizers_library():
    rng = random.Random(4)
    for _ in range(60):
        pieces = lambda n: {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(n)}
        starts, inner = pieces(8), pieces(8)
        names = ["?", *sorted(starts), *("##" + p for p in sorted(inner))]
        library = Tokenizer(WordPiece({n: i for i, n in enumerate(names)}, unk_token="?", max_input_chars_per_word=1000))
        counter = wordpiece.PieceCounter(starts, inner)
        for _ in range(150):
            word = "".join(rng.choices("abcd", weights=[9, 9, 9, 0.3], k=rng.randint(1, 14)))
            tokens = library.encode(word).tokens
            assert counter[word] == (0 if tokens == ["?"] else len(tokens)), (word, starts, inner)


def test_counts_of_documents(spark, monkeypatch):
    monkeypatch.setattr(wordpiece, "CACHE_WORDS", 2)
    starts, inner = wordpiece.marked_vocabulary(["▁stop", "▁s", "ping", "p", "ed"])
    rows = [(1, "stop stopping\n stopped", 0), (2, None, 0), (3, " \t", 0), (4, "x stop x", 0), (None, "stop " * 5000, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = {r.doc_id: tuple(r)[1:] for r in wordpiece.token_counts(documents, starts, inner).collect()}
    assert got == {1: (3, 6, 0), 2: (0, 0, 0), 3: (0, 0, 0), 4: (3, 3, 2), None: (5000, 5000, 0)}
    assert wordpiece.token_counts(documents.limit(0), starts, inner).count() == 0
