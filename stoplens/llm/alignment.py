"""Alignment of two tokenizations of the same texts, and how often the tokens of both meet.

Places where a token of both ends cut a text into groups. They are found by a
galloping intersection: each end of the shorter list is looked for in the longer
one, with growing steps from where the last one was found and a binary search
within the last step. The ranks found also say which tokens overlap.

Pairs of overlapping tokens are counted over all documents. A bounded number of
the most frequent pairs is sent to all tasks; the rest are joined by shuffling.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from stoplens.llm.common import saved
from stoplens.llm.tokens import load_encoding

# Pairs sent to every task at most.
FREQUENT_PAIRS = 1_000_000

# Links of the documents written at a time, about.
BLOCK = 1_000_000

_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("links", pa.int32())])
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def ranks(ends: Sequence[int], others: Sequence[int]) -> list[int]:
    """For each of the rising `ends`, how many of the rising `others` are smaller."""
    found, place, size = [], 0, len(others)
    for end in ends:
        if place < size and others[place] < end:
            place += 1
            limit, step = place, 1
            while limit < size and others[limit] < end:
                place, step = limit + 1, 2 * step
                limit += step
            if place < limit:
                place = bisect_left(others, end, place, min(limit, size))
        found.append(place)
    return found


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Token numbers (a, b) of every overlapping pair, and of the last a and b of every group.

    Both lists of ends rise and close with the end of the text.
    """
    if len(ends_a) > len(ends_b):
        b, a, last_b, last_a = align(ends_b, ends_a)
        return a, b, last_a, last_b
    rank = np.array(ranks(ends_a.tolist(), ends_b.tolist()), np.int64)
    common = ends_b[rank] == ends_a
    # A token overlaps everything from behind the last end up to the first end that isn't before its own.
    first = np.zeros_like(rank)
    first[1:] = (rank + common)[:-1]
    width = rank - first + 1
    a = np.repeat(np.arange(len(rank)), width)
    b = np.arange(len(a)) - np.repeat(np.cumsum(width) - width - first, width)
    return a, b, np.flatnonzero(common), rank[common]


class Aligner:
    """Aligns a byte-level tokenizer (a) with a SentencePiece model (b), which puts a space before each text."""

    def __init__(self, encoding: Encoding, pieces: SentencePieceProcessor) -> None:
        self.encoding, self.pieces = encoding, pieces
        self.lengths_a = np.zeros(encoding.n_vocab, np.int64)
        for number in range(encoding.n_vocab):
            try:
                self.lengths_a[number] = len(encoding.decode_single_token_bytes(number))
            except KeyError:  # an unused id
                pass
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i in range(pieces.get_piece_size())
            for piece in [pieces.id_to_piece(i)]
        ]
        self.lengths_b = np.array([len(b) for b in self.bytes_b])
        # Each id as it is written within a group and at the end of its side of one.
        self.written = [f"{i}{mark}" for n, last in ((len(self.lengths_a), "|"), (len(self.bytes_b), ";")) for i in range(n) for mark in (",", last)]

    def __call__(self, text: str | None) -> tuple[tuple[int, int, int, int], str, tuple[np.ndarray, ...]]:
        """Numbers of a tokens, b tokens, groups and links; the groups' digest; and distinct links as (a, b, times)."""
        nothing = (0, 0, 0, 0), "", (np.empty(0, np.int32),) * 3
        if not text:
            return nothing
        ids_b = self.pieces.encode(text)
        if b"".join(map(self.bytes_b.__getitem__, ids_b)) != b" " + text.encode():
            return nothing
        # A byte-level tokenizer keeps every byte.
        ids_a, ids_b = self.encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64), np.array(ids_b)
        a, b, last_a, last_b = align(np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.lengths_b[ids_b]))
        sizes = len(ids_a), len(ids_b), len(last_a), len(a)
        pairs, times = np.unique(ids_a[a] * len(self.bytes_b) + ids_b[b], return_counts=True)
        return sizes, self._digest(ids_a, ids_b, last_a, last_b), (*np.divmod(pairs, len(self.bytes_b)), times)

    def _digest(self, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """SHA-256 of all groups written as `a1,a2|b1;a3|b2,b3`."""
        signs_a, signs_b = 2 * ids_a, 2 * (ids_b + len(self.lengths_a))
        signs_a[last_a] += 1
        signs_b[last_b] += 1
        # The b side of each group stands behind its a side.
        line = np.insert(signs_a, np.repeat(last_a + 1, np.diff(last_b, prepend=-1)), signs_b)
        return sha256("".join(map(self.written.__getitem__, line.tolist()))[:-1].encode()).hexdigest()


@lru_cache(maxsize=1)
def load_aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner of two tokenizer files, kept for later tasks of the same process."""
    return Aligner(load_encoding(byte_file), SentencePieceProcessor(model_file=piece_file))


def _aligned(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """`row`, `doc_id`, the sizes, `groups_sha256` and the distinct `links` of every document."""

    def batch_of(rows: list) -> pa.RecordBatch:
        keys, sizes, digests, links = zip(*rows)
        offsets = np.cumsum([0, *(len(found[0]) for found in links)])
        flat = [pa.array(np.concatenate(part), pa.int32()) for part in zip(*links)]
        return pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64())]
            + [pa.array(column, pa.int64()) for column in zip(*sizes)]
            + [pa.array(digests), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(flat, fields=list(_LINK)))],
            ["row", "doc_id", *_COUNTS, "groups_sha256", "links"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(byte_file, piece_file)
        held, size = [], 0
        for batch in batches:
            for row, doc_id, text in zip(*(batch.column(name) for name in ("row", "doc_id", "text"))):
                held.append(((row.as_py(), doc_id.as_py()), *aligner(text.as_py())))
                size += len(held[-1][-1][0])
                if size > BLOCK:
                    yield batch_of(held)
                    held, size = [], 0
        if held:
            yield batch_of(held)

    source = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    return source.mapInArrow(run, f"row long, doc_id long, {counts}, groups_sha256 string, links array<struct<a: int, b: int, links: int>>")


def align_tokenizers(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every row of `documents` (`doc_id`, `text`).

    `byte_file` is a byte-level tokenizer file (a) and `piece_file` a SentencePiece
    model (b). The result has `doc_id`, the numbers of tokens `n_a` and `n_b`, of
    groups between common ends `n_groups` and of overlapping pairs `n_links`;
    `n_best`, the links whose pair of ids is in as many documents as any pair with
    the same a id; `count_sum`, the documents that have each link's pair, added up;
    and `groups_sha256`, a digest of all groups.

    A null or empty text, and one that the model doesn't give back byte for byte, has
    no tokens: all numbers are 0 and the digest is empty. Rows with equal ids or texts
    count as different documents.
    """
    aligned = saved(_aligned(documents, byte_file, piece_file), "alignments")
    links = aligned.select("row", F.inline("links"))
    counts = saved(links.groupBy("a", "b").agg(F.count("*").alias("documents")), "linked-pairs")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))  # one row per id of a at most
    judged = counts.join(F.broadcast(most), "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).cast("int").alias("best"))

    # Pairs by the number of binary digits of their count; the highest groups that fit are the frequent ones.
    sizes = dict(counts.groupBy(F.length(F.bin("documents")).alias("digits")).count().collect())
    least, total = 1 << max(sizes, default=0), 0
    while least > 1 and (total := total + sizes.get(least.bit_length() - 1, 0)) <= FREQUENT_PAIRS:
        least >>= 1
    frequent = F.broadcast(judged.filter(F.col("documents") >= least))
    met = links.join(frequent, ["a", "b"])
    if least > 1:
        rare = judged.filter(F.col("documents") < least)
        met = met.unionByName(links.join(frequent, ["a", "b"], "left_anti").join(rare, ["a", "b"]))
    sums = met.groupBy("row").agg(
        F.sum(F.col("links") * F.col("best")).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum")
    )
    return aligned.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select(
        "doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"
    )
