"""Packing documents into training sequences of fixed length with as few sequences as possible.

Documents longer than a sequence are cut into full pieces and one shorter first
piece. The short pieces are dealt into shards of bounded size and every shard is
packed by a grouping genetic algorithm on several islands: a child takes whole
well-filled sequences from one parent, loses the other parent's sequences that
hold the same pieces, and puts the displaced pieces where they fit best. Between
rounds each island hands its best packing to the next one. A shard is finished
once its packing reaches the lower bound or a round saves no sequence. The loosest sequences of all shards are
then packed together again, until one shard holds them.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplens.llm.common import saved, shuffle_partitions
from stoplens.llm.tokens import encode, load_encoding

# Short pieces packed together in one shard.
SHARD_PIECES = 32_768

# Sequences of each shard, the loosest first, that are packed again across shards.
LOOSE_SEQUENCES = 64

ISLANDS = 3
ROUNDS = 3
CHILDREN = 12

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"

Bins = list[list[int]]


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document of `total` tokens; only the first may be shorter."""
    first = total % capacity or min(total, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, total, capacity)]


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end: int, with_ids: bool = False) -> DataFrame:
    """The pieces of every document, with a checksum of their ids or, on request, the `ids` themselves."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(tokenizer)
        for batch in batches:
            rows = []
            for key, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(encoding, text or "", end).astype("<u4")
                for number, (start, length) in enumerate(cut(len(ids), capacity)):
                    part = ids[start : start + length]
                    rows.append((key, number, start, length, zlib.crc32(part.tobytes()), *([part] * with_ids)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids).astype(
                {"doc_id": "Int64"}
            )

    source = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInPandas(pieces, PIECES + ", ids array<long>" * with_ids)


class Packer:
    """One shard's pieces and the steps of the genetic algorithm on them."""

    def __init__(self, lengths: list[int], capacity: int, seed: int) -> None:
        self.lengths, self.capacity, self.random = lengths, capacity, random.Random(seed)
        self.bound = -(-sum(lengths) // capacity)

    def free(self, group: list[int]) -> int:
        return self.capacity - sum(map(self.lengths.__getitem__, group))

    def fitness(self, bins: Bins) -> tuple[int, int]:
        """Fewer sequences first, then free room gathered in few of them."""
        return -len(bins), sum(self.free(group) ** 2 for group in bins)

    def best_fit(self, bins: Bins, pieces: list[int]) -> Bins:
        """Put `pieces` one by one into the sequence that leaves the least room, or a new one."""
        rooms: dict[int, list[int]] = {}
        present = 0  # bit r is set while some sequence has room r
        for i, group in enumerate(bins):
            rooms.setdefault(room := self.free(group), []).append(i)
            present |= 1 << room
        for piece in pieces:
            length = self.lengths[piece]
            fitting = present >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                i = rooms[room].pop()
                if not rooms[room]:
                    present ^= 1 << room
            else:
                room, i = self.capacity, len(bins)
                bins.append([])
            bins[i].append(piece)
            rooms.setdefault(room - length, []).append(i)
            present |= 1 << room - length
        return bins

    def first(self, spread: float) -> Bins:
        """Best fit by falling length; `spread` shuffles neighbouring lengths."""
        noise = [length * (1 + spread * self.random.random()) for length in self.lengths]
        return self.best_fit([], sorted(range(len(noise)), key=noise.__getitem__, reverse=True))

    def child(self, one: Bins, other: Bins) -> Bins:
        """Whole well-filled sequences of `other` placed into `one`."""
        full = sorted(other, key=self.free)
        taken = [group for group in full[: max(1, len(full) // 2)] if self.random.random() < 0.5]
        inside = {piece for group in taken for piece in group}
        kept, displaced = [list(group) for group in taken], []
        loosest = sorted(one, key=self.free, reverse=True)[:2]
        for group in one:
            if group in loosest or not inside.isdisjoint(group):
                displaced += [piece for piece in group if piece not in inside]
            else:
                kept.append(list(group))
        return self.best_fit(kept, sorted(displaced, key=self.lengths.__getitem__, reverse=True))

    def evolve(self, population: list[Bins]) -> Bins:
        """The best packing after some children; stops at the lower bound."""
        rated = [(self.fitness(bins), bins) for bins in population + [self.first(0.0), self.first(0.1), self.first(0.3)]]
        for _ in range(CHILDREN):
            rated.sort(reverse=True)
            if len(rated[0][1]) <= self.bound:
                break
            (_, one), (_, other) = self.random.sample(rated[:4], 2)
            child = self.child(one, other)
            rated = rated[:5] + [(self.fitness(child), child)]
        return max(rated)[1]


def _grouped(numbers: np.ndarray | None) -> list[Bins]:
    """A packing from each piece's sequence number; no packing from null."""
    if numbers is None:
        return []
    bins: Bins = [[] for _ in range(int(max(numbers)) + 1)]
    for piece, number in enumerate(numbers):
        bins[number].append(piece)
    return [bins]


def _evolved(islands: DataFrame, capacity: int, turn: int) -> DataFrame:
    """Each island's best packing, from its own and the one handed over by its neighbour."""

    def evolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples():
                lengths = [int(x) for x in row.lengths]
                packer = Packer(lengths, capacity, hash((row.shard, row.island, turn)))
                given = _grouped(row.own) + _grouped(row.handed)
                best = packer.evolve(given)
                numbers = np.empty(len(lengths), np.int32)
                for number, group in enumerate(best):
                    numbers[group] = number
                before = min(map(len, given), default=len(lengths) + 1)
                found.append((row.shard, row.island, row.lengths, numbers, len(best), packer.bound, before))
            yield pd.DataFrame(found, columns=["shard", "island", "lengths", "own", "sequences", "bound", "before"])

    return islands.repartition(4 * shuffle_partitions(islands.sparkSession), "shard", "island").mapInPandas(
        evolve, "shard int, island int, lengths array<long>, own array<int>, sequences int, bound int, before int"
    )


def _pack_shards(pieces: DataFrame, capacity: int) -> DataFrame:
    """`shard`, `members` and `own` (each member's sequence number) from the best island of each shard.

    `pieces` has a column `shard`; a shard's pieces fit into one row.
    """
    shards = saved(
        pieces.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("length", "doc_id", "piece", "start", "ids_crc32"))).alias("members")),
        "packing-shards",
    )
    islands = shards.select(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.col("members.length").alias("lengths"),
        F.lit(None).cast("array<int>").alias("own"), F.lit(None).cast("array<int>").alias("handed"),
    )
    done = None
    for turn in range(ROUNDS):
        state = saved(_evolved(islands, capacity, turn), "packing-islands")
        best = state.groupBy("shard").agg(
            F.min_by("own", F.struct("sequences", "island")).alias("own"),
            F.expr("min(sequences) <= min(bound) OR min(sequences) >= min(before)").alias("final"),
        )
        finished = best.filter("final") if turn < ROUNDS - 1 else best
        done = finished.select("shard", "own") if done is None else done.unionByName(finished.select("shard", "own"))
        open_shards = best.filter("NOT final").select("shard")
        if turn == ROUNDS - 1 or open_shards.isEmpty():
            break
        neighbour = state.select("shard", F.expr(f"int(pmod(island + 1, {ISLANDS}))").alias("island"), F.col("own").alias("handed"))
        islands = state.join(open_shards, "shard", "left_semi").join(neighbour, ["shard", "island"]).select(
            "shard", "island", "lengths", "own", "handed"
        )
    return shards.select("shard", "members").join(done, "shard")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` with the `sequence_id` each goes to and its `offset` there, gapless from 0."""

    def place(level: int):
        def offsets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    members = pd.DataFrame(list(row.members)).assign(number=np.asarray(row.own, np.int64))
                    members["offset"] = members.groupby("number")["length"].cumsum() - members["length"]
                    room = capacity - members.groupby("number")["length"].sum()
                    loose = room.sort_values(ascending=False).index[: max(1, min(LOOSE_SEQUENCES, len(room) // 8))]
                    members["loose"] = members["number"].isin(loose)
                    members["sequence_id"] = (level << 56) + (int(row.shard) << 20) + members["number"]
                    yield members.drop(columns="number").astype({"doc_id": "Int64"})

        return offsets

    full = (
        pieces.filter(F.col("length") == capacity)
        .withColumn("sequence_id", -1 - F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    )
    placed = [full]
    rest, level = pieces.filter(F.col("length") < capacity), 0
    while True:
        shards = max(1, round(rest.count() / SHARD_PIECES))
        dealt = rest.withColumn("shard", F.expr(f"int(pmod(xxhash64(doc_id, piece, ids_crc32, {level}), {shards}))"))
        level_placed = saved(
            _pack_shards(dealt, capacity).mapInPandas(place(level), PLACED + ", loose boolean"), "packing-placed"
        )
        if shards == 1:
            placed.append(level_placed.drop("loose"))
            break
        placed.append(level_placed.filter("NOT loose").drop("loose"))
        rest, level = level_placed.filter("loose").select("doc_id", "piece", "start", "length", "ids_crc32"), level + 1
    result = placed[0]
    for part in placed[1:]:
        result = result.unionByName(part)
    return result


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Where each piece of each document goes: one row per piece.

    `doc_id`, `piece` (from 0), `start` (the document's tokens before it),
    `length`, `ids_crc32` (of its little-endian 32-bit ids), `sequence_id` and
    `offset` within that sequence. `tokenizer` is a byte-level tokenizer file that
    every executor can read; `end` is the id put after each document. A null or
    empty text is a document of one token. Repeated rows and ids are packed like
    any other row. No rows give no rows.
    """
    return pack(saved(token_pieces(documents, tokenizer, capacity, end), "packing-pieces"), capacity)


def sequences(documents: DataFrame, packed: DataFrame, tokenizer: str, capacity: int = 1024, end: int = 2) -> DataFrame:
    """`sequence_id` and its token `ids`, for the result of `pack_documents` on documents with unique ids."""
    pieces = token_pieces(documents, tokenizer, capacity, end, with_ids=True).select("doc_id", "piece", "ids")
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.join(pieces, ["doc_id", "piece"]).groupBy("sequence_id").agg(F.flatten(ordered["ids"]).alias("ids"))
