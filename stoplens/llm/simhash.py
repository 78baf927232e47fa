"""Near-duplicate documents by SimHash fingerprints, joined through a binary trie.

A document's fingerprint summarises its word shingles in 64 bits, so that texts
with few differences have fingerprints with few differing bits. Pairs within a
bit distance are found by walking a binary trie of the fingerprints against
itself: two nodes are visited together, differing branches add to the error, and
a pair of nodes is dropped as soon as the error exceeds the allowed distance.

To spread the walk, fingerprints are cut into one block more than the allowed
distance. Two fingerprints within the distance agree in at least one block, so
each is sent once per block to where its block value is handled, and the trie
below that value is walked there. Exact copies are one fingerprint throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplens.llm.common import byte_texts, lower_words, saved, shuffle_partitions
from stoplens.llm.components import connected_components

BITS = 64

# Hash seed of the shingles.
SEED = 42

# Fingerprints sharing a block value beyond this number are handled in several tasks.
CELL_ROWS = 20_000


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of each run of `size` words, repeats included; of the whole text if it is shorter."""
    if not words:
        return np.empty(0, np.uint64)
    digest = xxhash.xxh64_intdigest
    runs = zip(*(words[i:] for i in range(size))) if len(words) >= size else [words]
    return np.array([digest(b" ".join(run), SEED) for run in runs], np.uint64)


def fingerprint(words: list[bytes], size: int) -> int:
    """The 64-bit SimHash: a bit is 1 if more than half of the shingle hashes have it; 0 without words."""
    hashes = shingle_hashes(words, size)
    if not len(hashes):
        return 0
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, size: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`doc_id`, `bits` (the fingerprint as a signed long) for every row of `documents`."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(lower_words(t), size) for t in byte_texts(batch.column(1))], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "bits": pa.array(found.view(np.int64))})

    return documents.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(
        compute, "doc_id long, bits long"
    )


def close_pairs(values: np.ndarray, distance: int, depth: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of `values` (sorted, distinct) that share their first `depth` bits and differ in at most `distance`.

    A trie node is a range of the sorted values that share a prefix. All node
    pairs of one level are advanced together.
    """
    none = np.empty(0, np.int64)
    if len(values) < 2:
        return none, none
    if depth:
        prefix = values >> np.uint64(BITS - depth)
        starts = np.flatnonzero(np.r_[True, prefix[1:] != prefix[:-1]])
    else:
        starts = np.array([0])
    ends = np.r_[starts[1:], len(values)]
    pairs = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])
    first, second = [none], [none]
    for level in range(depth, BITS + 1):
        size_a, size_b = pairs[1] - pairs[0], pairs[3] - pairs[2]
        single = (size_a == 1) & (size_b == 1)
        a, b = pairs[0][single], pairs[2][single]
        near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= distance)
        first.append(a[near])
        second.append(b[near])
        pairs = pairs[:, ~single]
        if not pairs.shape[1] or level == BITS:
            break
        bit = np.uint64(1 << (BITS - 1 - level))
        above = np.uint64((1 << BITS) - 2 * int(bit))
        cut_a = np.searchsorted(values, (values[pairs[0]] & above) | bit)
        cut_b = np.searchsorted(values, (values[pairs[2]] & above) | bit)
        lo_a, hi_a, lo_b, hi_b, errors = pairs
        other = lo_a != lo_b
        pairs = np.concatenate(
            [
                np.stack([lo_a, cut_a, lo_b, cut_b, errors]),
                np.stack([cut_a, hi_a, cut_b, hi_b, errors]),
                np.stack([lo_a, cut_a, cut_b, hi_b, errors + 1]),
                np.stack([cut_a, hi_a, lo_b, cut_b, errors + 1])[:, other],
            ],
            axis=1,
        )
        pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= distance)]
    return np.concatenate(first), np.concatenate(second)


def _smallest_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `count` items the smallest item its links reach."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def fingerprint_links(nodes: DataFrame, distance: int) -> DataFrame:
    """`node`, `other` so that the links connect all nodes whose fingerprints differ in at most `distance` bits.

    `nodes` has one row per distinct fingerprint: `bits` and an id `node`. Within
    a task, linked nodes are reported as a star around one of them and not as all
    their pairs.
    """
    blocks = distance + 1
    width = BITS // blocks
    partitions = shuffle_partitions(nodes.sparkSession)
    turned = nodes.select("node", "bits", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    shift = F.col("block") * width
    turned = turned.withColumn(
        "bits",
        F.when(shift == 0, F.col("bits")).otherwise(
            F.expr(f"shiftleft(bits, block * {width}) | shiftrightunsigned(bits, {BITS} - block * {width})")
        ),
    ).withColumn("head", F.shiftrightunsigned("bits", BITS - width))

    # A large set with one block value is cut into parts, and each two parts meet in a cell of their own.
    crowded = (
        turned.groupBy("block", "head").count().filter(F.col("count") > CELL_ROWS)
        .select("block", "head", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts"))
    )
    placed = (
        turned.join(crowded, ["block", "head"], "left")
        .withColumn("part", F.expr("int(pmod(xxhash64(bits), coalesce(parts, 1)))"))
        .withColumn("with", F.explode(F.expr("sequence(0, coalesce(parts, 1) - 1)")))
        .select("node", "bits", "block", "head", F.least("part", "with").alias("a"), F.greatest("part", "with").alias("b"))
        .repartition(partitions, "block", "head", "a", "b")
    )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        node, bits, block, a, b = (table.column(c).to_numpy() for c in ("node", "bits", "block", "a", "b"))
        order = np.lexsort((bits.view(np.uint64), b, a, block))
        node, bits, block, a, b = (x[order] for x in (node, bits.view(np.uint64), block, a, b))
        change = (block[1:] != block[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        bounds = np.r_[0, np.flatnonzero(change) + 1, len(node)]
        for start, end in zip(bounds[:-1], bounds[1:]):
            left, right = close_pairs(bits[start:end], distance, width)
            ids = node[start:end]
            root = ids[_smallest_linked(len(ids), left, right)]
            linked = root != ids
            yield pa.record_batch({"node": pa.array(ids[linked]), "other": pa.array(root[linked])})

    return placed.select("node", "bits", "block", "a", "b").mapInArrow(walk, "node long, other long")


def near_duplicates(
    documents: DataFrame, size: int = 3, distance: int = 3, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """One row per document: `doc_id`, `fingerprint` (16 hex digits) and `component_id`.

    `size` is the number of words in a shingle and `distance` the number of
    fingerprint bits in which linked documents may differ. `component_id` is the
    smallest id reachable over links, the document's own included. A null or
    empty text has fingerprint zero and is linked like any other. Rows without an
    id link nothing: they take the `component_id` of equal fingerprints, or null.
    Rows that repeat an id each get their own row. No rows give no rows.
    """
    marks = saved(fingerprints(documents, size, text, key), "fingerprints")
    nodes = saved(marks.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    roots = connected_components(fingerprint_links(nodes.filter("node IS NOT NULL"), distance))
    groups = nodes.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return marks.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
