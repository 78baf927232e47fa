"""Finding test items of benchmarks inside training documents.

The items form a BM25 inverted index. Every overlapping passage of every document
is a query, and all items above a score threshold are retrieved by block-max WAND:
posting lists carry the largest score of each block, and items whose bounds cannot
reach the threshold are skipped. A retrieved item counts as found only if both its
question and its answer overlap the passage word by word.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Part of an item's own score that a passage must reach.
THRESHOLD = 0.7

# Words per shingle and the part of an item's shingles that must be in the passage.
SHINGLE, OVERLAP = 5, 0.8

# BM25 constants and postings per block.
K1, B, BLOCK = 1.2, 0.75, 16

# Ranges of items with bounds of their own.
RANGES = 64

# Items in one index; larger benchmarks are searched index by index.
INDEX_ITEMS = 50_000

WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    """Lower-cased words without punctuation."""
    return WORD.findall((text or "").lower())


class Postings(NamedTuple):
    """Items holding a term in rising order, its score in each, and the largest score of each block and of all."""

    items: list[int]
    scores: list[float]
    blocks: list[float]
    most: float


def question_and_answer(text: str | None) -> tuple[list[str], list[str]]:
    """An item's words before and after its last question mark or, without one, its last full stop inside the text."""
    text = (text or "").strip()
    cut = text.rfind("?", 0, -1) + 1 or text.rfind(". ", 0, -1) + 1 or text.rfind(".\n", 0, -1) + 1
    return words(text[:cut]), words(text[cut:])


def overlap(part: list[str], passage: list[str]) -> float:
    """The share of the part's shingles that the passage has; a short part is one shingle, an empty one is there."""
    size = min(SHINGLE, len(part))
    if not size:
        return 1.0
    have = set(zip(*(passage[i:] for i in range(size))))
    asked = list(zip(*(part[i:] for i in range(size))))
    return sum(s in have for s in asked) / len(asked)


class ItemIndex:
    """Inverted index of items with scores relative to each item's score for its own text."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        parts = [(item, *question_and_answer(text)) for item, text in items]
        self.parts = [p for p in parts if p[1] or p[2]]
        counts = [Counter(q + a) for _, q, a in self.parts]
        lengths = [c.total() for c in counts]
        mean = sum(lengths) / max(1, len(lengths))
        held = Counter(term for c in counts for term in c)
        postings: dict[str, tuple[list[int], list[float]]] = {}
        for number, (c, length) in enumerate(zip(counts, lengths)):
            scores = {
                t: math.log1p((len(counts) - held[t] + 0.5) / (held[t] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean))
                for t, n in c.items()
            }
            own = sum(scores.values())
            for term, score in scores.items():
                listed = postings.setdefault(term, ([], []))
                listed[0].append(number)
                listed[1].append(score / own)
        self.postings = {
            t: Postings(i, s, [max(s[at : at + BLOCK]) for at in range(0, len(s), BLOCK)], max(s)) for t, (i, s) in postings.items()
        }
        # The largest score of each term in each of a few ranges of items, to rule most passages out at once.
        self.row = {term: row for row, term in enumerate(self.postings)}
        self.ranges = np.zeros((len(self.row), RANGES), np.float32)
        for term, listed in self.postings.items():
            places = np.array(listed.items) * RANGES // len(self.parts)
            np.maximum.at(self.ranges[self.row[term]], places, listed.scores)
        self.span = 2 * max(lengths, default=1)

    def possible(self, terms: set[str]) -> bool:
        """Whether any item can reach the threshold with `terms`."""
        rows = [self.row[t] for t in terms if t in self.row]
        return bool(rows) and float(self.ranges[rows].sum(0).max()) >= THRESHOLD - 1e-4

    def retrieve(self, terms: set[str]) -> Iterator[tuple[int, float]]:
        """All items whose score for `terms` reaches the threshold, by block-max WAND."""
        cursors = [[p.items[0], 0, p] for t in sorted(terms & self.postings.keys()) if (p := self.postings[t])]

        def advance(cursor: list, item: int) -> None:
            cursor[1] = bisect_left(cursor[2].items, item, cursor[1])
            cursor[0] = cursor[2].items[cursor[1]] if cursor[1] < len(cursor[2].items) else math.inf

        enough = THRESHOLD - 1e-9
        while True:
            cursors = sorted((c for c in cursors if c[0] < math.inf), key=lambda c: c[0])
            bound, pivot = 0.0, -1
            for i, cursor in enumerate(cursors):
                bound += cursor[2].most
                if bound >= enough:
                    pivot = i
                    break
            if pivot < 0:
                return
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            blocks, following = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else math.inf
            for cursor in cursors[: pivot + 1]:
                place = bisect_left(cursor[2].items, item, cursor[1])
                if place < len(cursor[2].items):
                    block = place // BLOCK
                    blocks += cursor[2].blocks[block]
                    if (block + 1) * BLOCK < len(cursor[2].items):
                        following = min(following, cursor[2].items[(block + 1) * BLOCK])
            if blocks < enough:
                target = max(following, item + 1)
            elif cursors[0][0] == item:
                score = sum(c[2].scores[c[1]] for c in cursors[: pivot + 1])
                if score >= enough:
                    yield item, score
                target = item + 1
            else:
                target = item
            for cursor in cursors[: pivot + 1]:
                advance(cursor, target)

    def find(self, text: str | None) -> dict[int, tuple[float, float, float]]:
        """For each item number found in `text` its best score and the overlap of question and answer."""
        text_words = words(text)
        found: dict[int, tuple[float, float, float]] = {}
        if not self.possible(set(text_words)):
            return found
        for start in range(0, max(1, len(text_words) - self.span // 2), max(1, self.span // 2)):
            passage = text_words[start : start + self.span]
            terms = set(passage)
            if self.possible(terms):
                for item, score in self.retrieve(terms):
                    _, question, answer = self.parts[item]
                    both = overlap(question, passage), overlap(answer, passage)
                    if min(both) >= OVERLAP:
                        found[item] = max(found.get(item, (0.0,)), (score, *both))
        return found


def find_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`doc_id`, `item_id`, `score`, `question_overlap` and `answer_overlap` for every item inside a document.

    `documents` has `doc_id` and `text`, `benchmark` has `item_id` and `text`. Case
    and punctuation do not matter. Null and empty texts and items match nothing;
    repeated rows and items each give rows of their own.
    """
    context = documents.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text IS NOT NULL")
    parts = max(1, -(-items.count() // INDEX_ITEMS))
    source = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def search(rows: list[Row]) -> DataFrame:
        index = context.broadcast(ItemIndex([tuple(r) for r in rows]))

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (doc, index.value.parts[item][0], *scores)
                    for doc, text in zip(batch["doc_id"], batch["text"])
                    for item, scores in index.value.find(text).items()
                ]
                columns = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64", "item_id": "Int64"})

        return source.mapInPandas(
            scan, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
        )

    result = None
    for part in range(parts):
        found = search(items.filter(F.expr(f"pmod(xxhash64(item_id, text), {parts}) = {part}")).collect())
        result = found if result is None else result.unionByName(found)
    return result
