"""Passages that repeat across documents, also with small changes, by chaining shared word sequences.

Every word k-mer that several documents have is a seed, so that also passages whose
unchanged runs are short have common seeds. Every seed is matched with its first occurrence only,
which keeps the number of matches below the number of seeds however often a passage
repeats. The matches between two documents are chained in rising order on both sides;
a chain pays for its gaps and ends at a long one. Chains are then aligned word by word.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplens.llm.common import byte_texts, lower_words, saved, short_lived_shuffles, small_batches
from stoplens.llm.seeds import KMER, shared_sequences

# Words a passage has at least, and the part of them that must be equal.
MIN_WORDS, SIMILARITY = 50, 0.8

# Price of a skipped word on either side, against 1 for each match, and the longest gap that is bridged.
GAP_PRICE, MAX_GAP = 0.01, 40

# Words between the first and the last match of a chain at least; its ends are extended word by word.
MIN_SPAN = 11

# Differences after which the end of a passage is no longer sought.
LOST = 8

# Bits of the bitmap that tells which documents may have passages, and of each of its parts (set by Spark).
ID_BITS, BITMAP_BITS = 1 << 27, 1 << 15

WORD = re.compile(rb"[^ \t-\r]+")

PASSAGE = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("source_id", pa.int64()),
    ("source_start", pa.int32()), ("source_end", pa.int32()), ("similarity", pa.float64()),
])


def chains(matches: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Chains of matches (place here, place there), the best first; each match is in at most one.

    Only matches within `MAX_GAP` words on both sides follow each other, so that
    passages further apart have chains of their own.
    """
    matches = sorted(set(matches))
    score, before, added, most = [1.0] * len(matches), [-1] * len(matches), 0, 0.0
    places = sorted({there for _, there in matches})
    rank = {there: i for i, there in enumerate(places)}
    near: list[deque[tuple[float, int]]] = [deque() for _ in places]  # score + price of the match's place, match; falling
    for i, (here, there) in enumerate(matches):
        while matches[added][0] < here:  # matches at one place here cannot follow each other
            entry, queue = (score[added] + GAP_PRICE * sum(matches[added]), added), near[rank[matches[added][1]]]
            while queue and queue[-1] < entry:
                queue.pop()
            queue.append(entry)
            most, added = max(most, entry[0]), added + 1
        best, at = GAP_PRICE * (here + there), rank[there] - 1
        while at >= 0 and places[at] >= there - MAX_GAP and best < most:  # none is better than `most`
            queue = near[at]
            while queue and matches[queue[0][1]][0] < here - MAX_GAP:
                queue.popleft()
            if queue and queue[0][0] > best:
                best, before[i] = queue[0]
            at -= 1
        score[i] += best - GAP_PRICE * (here + there)
    used = [False] * len(matches)
    for i in sorted(range(len(matches)), key=score.__getitem__, reverse=True):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(matches[i])
            i = before[i]
        if chain:
            yield chain[::-1]


def extend(here: list[bytes], there: list[bytes], x: int, y: int, step: int) -> tuple[int, int, int]:
    """Ends of the passage that goes on from word gaps `x` and `y`, to the right (`step` 1) or left (-1), and its equal words.

    Words may be changed, added or left out as long as `SIMILARITY` of the added part
    stays equal. For each number of differences the furthest place on every diagonal is kept.
    """
    room, room_there = (len(here) - x, len(there) - y) if step > 0 else (x, y)
    first, first_there = (x, y) if step > 0 else (x - 1, y - 1)
    reach, differences, best, last, found = {0: 0}, 0, 0.0, 0, (0, 0)  # diagonal: place here less place there
    while reach and differences <= last + LOST:
        for diagonal, i in reach.items():
            j = i - diagonal
            while i < room and j < room_there and here[first + step * i] == there[first_there + step * j]:
                i, j = i + 1, j + 1
            reach[diagonal] = i
            balance = max(i, j) - differences / (1 - SIMILARITY)
            if balance > best - 1e-6 and i + j > sum(found):
                best, last, found = balance, differences, (i, j)
        following: dict[int, int] = {}
        for diagonal, i in reach.items():
            if max(i, i - diagonal) - differences / (1 - SIMILARITY) < best - LOST / (1 - SIMILARITY):
                continue
            for turn, at in ((0, i + 1), (1, i + 1), (-1, i)):  # changed, only here, only there
                if at <= room and at - diagonal - turn <= room_there:
                    following[diagonal + turn] = max(at, following.get(diagonal + turn, 0))
        reach, differences = following, differences + 1
    return x + step * found[0], y + step * found[1], max(found) - last


def align(here: list[bytes], there: list[bytes], chain: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int, float]]:
    """Start and end on both sides of the passages along a chain, and the part of their words that are equal.

    A chain that is not similar enough as a whole is split where most words differ.
    """
    waiting = [chain]
    while waiting:
        chain = waiting.pop()
        end = chain[-1][0] + KMER, chain[-1][1] + KMER
        a, b, before = extend(here, there, *chain[0], -1)
        c, d, behind = extend(here, there, *end, 1)
        if c - a < MIN_WORDS:
            continue
        equal, (x, y), worst, split = before + behind, chain[0], 0, 0
        for i, (m, n) in enumerate([*chain, end]):
            if m < x or n < y:
                continue  # overlaps the run before it
            if here[x:m] == there[y:n]:
                same = m - x
            else:
                same = sum(run.size for run in SequenceMatcher(None, here[x:m], there[y:n], False).get_matching_blocks())
            if 0 < i < len(chain) and max(m - x, n - y) - same > worst:
                worst, split = max(m - x, n - y) - same, i
            equal, x, y = equal + same, m, n
        similarity = equal / max(c - a, d - b)
        if similarity >= SIMILARITY:
            yield a, c, b, d, similarity
        elif split:
            waiting += [chain[:split], chain[split:]]


def _chained_documents(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chains of matches between two documents, and the texts of all documents that have one."""
    sampled = saved(shared_sequences(documents), "seeds")
    # Stored first, so that a seed with very many occurrences is split over tasks in the join.
    first = saved(
        sampled.groupBy("seed").agg(F.min(F.struct("doc_id", "place")).alias("first"))
        .selectExpr("seed AS shared", "first.doc_id AS source_id", "first.place AS source_place"),
        "shared-seeds",
    )
    matched = (
        sampled.join(first, sampled["seed"] == first["shared"]).filter("doc_id > source_id")
        .groupBy("doc_id", "source_id").agg(F.collect_list(F.struct("place", "source_place")).alias("matches"))
        .filter("size(matches) >= 2")
    )

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, source_ids, places, source_places = [], [], [], []
            for doc_id, source_id, matches in zip(*(batch.column(c) for c in ("doc_id", "source_id", "matches"))):
                found = chains(list(zip(*(matches.values.field(c).to_pylist() for c in ("place", "source_place")))))
                if found := [c for c in found if c[-1][0] - c[0][0] >= MIN_SPAN]:
                    ids.append(doc_id.as_py())
                    source_ids.append(source_id.as_py())
                    places.append([[x for x, _ in c] for c in found])
                    source_places.append([[y for _, y in c] for c in found])
            kind = pa.list_(pa.list_(pa.int32()))
            columns = [pa.array(ids, pa.int64()), pa.array(source_ids, pa.int64()), pa.array(places, kind), pa.array(source_places, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source_id", "places", "source_places"])

    chained = saved(
        matched.mapInArrow(chain, "doc_id long, source_id long, places array<array<int>>, source_places array<array<int>>"), "chains"
    )
    wanted = chained.select("doc_id").union(chained.select("source_id")).distinct()
    likely, _ = split_by_ids(documents.select("doc_id", "text"), wanted)
    texts = likely.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    texts = saved(texts.join(wanted, texts["id"] == wanted["doc_id"], "left_semi").dropDuplicates(["id"]), "chained-texts")
    return chained, texts


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of `documents` (`doc_id`, `text`) that an earlier document, by id, also has.

    `doc_id`, `start`, `end` (words, the end excluded), `source_id`, `source_start`,
    `source_end` and `similarity`. The first document with a passage is not listed
    for it. Null, empty and short texts have no passages, rows without an id take no
    part, and of rows that repeat an id one is compared.
    """
    with short_lived_shuffles(documents.sparkSession), small_batches(documents.sparkSession):
        chained, texts = _chained_documents(documents)
    # Dealt by document last, as one source can have very many of them.
    pairs = chained.join(texts.toDF("source_id", "source_text"), "source_id").join(texts.toDF("doc_id", "text"), "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = (byte_texts(batch.column(c)) for c in ("text", "source_text"))
            others = (batch.column(c) for c in ("doc_id", "source_id", "places", "source_places"))
            for text, source_text, *values in zip(*texts, *others):
                here, there = lower_words(text), lower_words(source_text)
                doc_id, source_id, all_places, all_source_places = (v.as_py() for v in values)
                found: list[tuple[int, int, int, int, float]] = []
                for places, source_places in zip(all_places, all_source_places):
                    if places[-1] + KMER > len(here) or source_places[-1] + KMER > len(there):
                        continue  # another text under the same id
                    if not any(a <= places[0] and places[-1] < c and b <= source_places[0] and source_places[-1] < d for a, c, b, d, _ in found):
                        found += align(here, there, list(zip(places, source_places)))
                rows += [(doc_id, a, c, source_id, b, d, similarity) for a, c, b, d, similarity in found]
            yield pa.RecordBatch.from_pylist([dict(zip(PASSAGE.names, row)) for row in rows], PASSAGE)

    return pairs.mapInArrow(
        compare, "doc_id long, start int, end int, source_id long, source_start int, source_end int, similarity double"
    )


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """`text` without the words of `spans` (start, end) and the white space after them."""
    data = text.encode("utf-8", "replace")
    places = [m.start() for m in WORD.finditer(data)] + [len(data)]
    out, at = [], 0
    for start, end in sorted(spans):
        start, end = min(start, len(places) - 1), min(end, len(places) - 1)
        out.append(data[at : max(at, places[start])])
        at = max(at, places[end])
    return b"".join([*out, data[at:]]).decode()


def split_by_ids(documents: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`documents` that may have one of `ids` (a column `doc_id`), and those that surely have none.

    The ids are hashed to a bitmap of `ID_BITS` bits, 16 MB at most however many ids
    there are, so that it can be sent to all tasks and no document has to be shuffled.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(ID_BITS))
    place = F.pmod(slot, F.lit(BITMAP_BITS)).cast("int")
    part = F.floor(slot / BITMAP_BITS)
    bitmaps = saved(ids.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(place.cast("long")).alias("_bits")), "id-bitmaps")
    tested = documents.join(F.broadcast(bitmaps), part == F.col("_part"), "left")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, F.pmod(place, F.lit(8))) == 1, F.lit(False))
    return tuple(tested.filter(kept).select(*[documents[c] for c in documents.columns]) for kept in (hit, ~hit))


def without_repeats(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """`documents` with every repeated passage cut from all but its first document.

    Documents of which nothing is left are dropped; all others keep their columns,
    with `n_chars` adjusted where there is one.
    """
    spans = passages.groupBy(F.col("doc_id").alias("_cut_id")).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    cut = F.udf(lambda text, spans: text and cut_words(text, [(s["start"], s["end"]) for s in spans]), "string")
    likely, others = split_by_ids(documents, passages.select("doc_id"))
    joined = likely.join(spans, likely["doc_id"] == F.col("_cut_id"), "left")
    touched = F.col("_spans").isNotNull() & F.col("text").isNotNull()
    changed = joined.withColumn("text", F.when(touched, cut(F.when(touched, F.col("text")), "_spans")).otherwise(F.col("text")))
    changed = changed.filter(~touched | (F.length(F.trim("text")) > 0))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.when(touched, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return changed.select(*documents.columns).unionByName(others)
