"""Word sequences that several documents share.

Most sequences of a corpus stand in one document only and can't be part of a repeated
passage. They are left out before anything is stored: tasks first exchange short hashes
of all sequences, each at most twice, and mark those of several documents in a bitmap
of fixed size. In a second pass over the texts only marked sequences are kept. What
the bitmap lets through by chance does no harm.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplens.llm.common import shuffle_partitions

# Words in a sequence.
KMER = 5

# Bytes of text hashed at a time, about.
SLICE = 1 << 19

# Binary digits of a hash that choose its range, its place in the bitmap, and what tasks exchange.
RANGE_BITS, MAP_BITS, SENT_BITS = 10, 28, 42

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rising powers of the hash's base and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)]) for base in (_BASE, pow(_BASE, -1, 2**64)))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and first word of every sequence of `KMER` words in `texts`, but for one word repeated on and on.

    Words stand between ASCII white space, and A-Z count as a-z.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts).lower() + b"\n", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if len(starts) < KMER:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    powers, inverse = _powers(1 << len(data).bit_length())
    sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * powers[: len(data)])]
    words = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    count = len(words) - KMER + 1
    found = np.zeros(count, np.uint64)
    for i in range(KMER):
        found = _mixed(found * np.uint64(3) + words[i : i + count])
    text_starts = np.cumsum([1] + [len(text) + 1 for text in texts])
    text = np.searchsorted(text_starts, starts, "right") - 1
    place = np.arange(len(words)) - np.searchsorted(starts, text_starts)[text]
    kept = text[:count] == text[KMER - 1 :]
    kept[1:] &= (found[1:] != found[:-1]) | (text[1:count] != text[: count - 1])
    return found[kept], text[:count][kept], place[:count][kept]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Ids and texts of some documents at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.large_binary())):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or b"")
            size += len(texts[-1]) + 4  # bounds the number of texts as well, which shares a word with the hash
            if size > SLICE:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _shared_map(source: DataFrame) -> dict[int, bytes]:
    """Per range of hashes a packed bitmap of those that more than one document has."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _slices(batches):
            found, text, _ = sequences(texts)
            number_bits = np.uint64(64 - SENT_BITS)
            keys = np.sort((found >> number_bits << number_bits) | text.astype(np.uint64))
            keys = keys[np.r_[True, keys[1:] != keys[:-1]][: len(keys)]] >> number_bits
            keys = keys[np.r_[True, True, keys[2:] != keys[:-2]][: len(keys)]]  # a second document says enough
            cuts = np.searchsorted(keys, np.arange(1 + (1 << RANGE_BITS), dtype=np.uint64) << np.uint64(SENT_BITS - RANGE_BITS))
            parts = keys.astype(np.uint32)
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array(range(1 << RANGE_BITS), pa.int32()), "hashes": [parts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]}
            )

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for part, values in ((p.as_py(), v.as_py()) for b in batches for p, v in zip(b.column("part"), b.column("hashes"))):
            if part != current and held:
                yield marked(current, held)
                held = []
            current = part
            held.append(values)
        if held:
            yield marked(current, held)

    def marked(part: int, held: list[bytes]) -> pa.RecordBatch:
        keys = np.sort(np.frombuffer(b"".join(held), np.uint32))
        bits = np.zeros(1 << (MAP_BITS - RANGE_BITS), bool)
        bits[keys[1:][keys[1:] == keys[:-1]] >> np.uint32(SENT_BITS - MAP_BITS)] = True
        return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": [zlib.compress(np.packbits(bits).tobytes(), 1)]})

    sent = source.mapInArrow(hashes, "part int, hashes binary").repartition(shuffle_partitions(source.sparkSession), "part")
    return dict(map(tuple, sent.sortWithinPartitions("part").mapInArrow(mark, "part int, bits binary").collect()))


def shared_sequences(documents: DataFrame) -> DataFrame:
    """`seed`, `doc_id` and `place` (a word) of the sequences of `documents` that other documents have as well.

    A few others are among them. Rows without an id take no part.
    """
    source = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id IS NOT NULL")
    shared = source.sparkSession.sparkContext.broadcast(_shared_map(source))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 << (MAP_BITS - RANGE_BITS - 3)
        bitmap = np.zeros(size << RANGE_BITS, np.uint8)
        for part, bits in shared.value.items():
            bitmap[part * size : (part + 1) * size] = np.frombuffer(zlib.decompress(bits), np.uint8)
        for ids, texts in _slices(batches):
            found, text, place = sequences(texts)
            slot = found >> np.uint64(64 - MAP_BITS)
            kept = (bitmap[slot >> np.uint64(3)] << (slot & np.uint64(7)).astype(np.uint8)) & 128 > 0
            yield pa.RecordBatch.from_pydict(
                {
                    "seed": found[kept].view(np.int64),
                    "doc_id": np.array(ids, np.int64)[text[kept]],
                    "place": place[kept].astype(np.int32),
                }
            )

    return source.mapInArrow(keep, "seed long, doc_id long, place int")
