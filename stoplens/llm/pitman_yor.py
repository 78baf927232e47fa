"""Scoring texts with a hierarchical Pitman-Yor language model.

A word's probability comes from the restaurant of the word before it, whose
customers are the words seen there and whose tables are new draws from a parent
restaurant that all contexts share; the parent draws from a uniform base. Every
training word is a context. Tables are seated by Gibbs sampling, and probabilities
are averaged over several seatings.

Words are dealt into stripes by hash and numbered there. Pairs of words are counted
and seated in cells, one for each stripe of contexts and stripe of words, so that the
pairs of a frequent word spread over many cells. After each sweep the cells' tables
are summed per stripe, and the next sweep starts from these sums. Documents stay
together in blocks, which ask the cells for the probabilities of their distinct pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplens.llm.common import lower_words, saved, short_lived_shuffles, small_batches

# A pair of words is one number: the word's number times CONTEXTS plus its context's.
CONTEXTS = 1 << 32

# Discount and strength of the contexts' restaurants and of the parent.
DISCOUNT, STRENGTH = 0.8, 5.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.8, 5.0

# Sampling sweeps, and those of them left out of the average.
SWEEPS, BURN_IN = 4, 2

# Occurrences handled in one cell, on average, and bytes of text for each.
SHARD_TOKENS, TOKEN_BYTES = 4_000_000, 6

# Documents in a block, at most.
BLOCK = 2_500

# Customers seated one at a time at most; later ones are seated in small groups.
ONE_BY_ONE = 64

# The number of words that no training text has.
UNSEEN = (1 << 32) - 1

END = b""


class Places(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


def tokens(text: str | None) -> list[bytes]:
    """The lower-cased words of a text and its end."""
    return [*lower_words((text or "").encode("utf-8", "replace")), END]


def packed(values: np.ndarray, kind: type = np.uint32) -> bytes:
    """An array as compressed bytes, those of equal weight side by side."""
    planes = np.ascontiguousarray(values, kind).view(np.uint8).reshape(len(values), -1).T if len(values) else np.empty(0, np.uint8)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type = np.uint32) -> np.ndarray:
    """The array that `packed` made these bytes from; 32-bit numbers become 64-bit ones."""
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size * width, codec="zstd", asbytes=True), np.uint8)
    values = np.ascontiguousarray(planes.reshape(width, size).T).view(kind).reshape(size)
    return values.astype(np.int64) if kind is np.uint32 else values


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables of each dish after seating its `customers` one after the other.

    `fresh` is the weight of a new table for the dish, against the customers already
    there less the discount for each table.
    """
    order = np.argsort(-customers, kind="stable")
    left, weight = customers[order], fresh[order]
    tables = (left > 0).astype(np.int64)
    seated = 1
    while active := int(np.searchsorted(-left, -seated)):
        group = 1 if seated < ONE_BY_ONE else seated // 16
        coming = np.minimum(left[:active] - seated, group)
        chance = weight[:active] / (weight[:active] + seated - discount * tables[:active])
        tables[:active] += random.random(active) < chance if group == 1 else random.binomial(coming, np.clip(chance, 0, 1))
        seated += group
    out = np.empty_like(tables)
    out[order] = tables
    return out


@dataclass
class Totals:
    """Sums over all cells after a sweep: for each context its customers and tables, for each word its customers and tables in the parent.

    The last entry of each array stands for words unseen in training.
    """

    customers: np.ndarray
    opened: np.ndarray
    served: np.ndarray
    parent: np.ndarray
    all_served: int
    all_parent: int
    size: int

    def parent_probability(self) -> np.ndarray:
        """Probability of each word in the parent restaurant."""
        base = (PARENT_STRENGTH + PARENT_DISCOUNT * self.all_parent) / (self.size + 1)
        return (self.served - PARENT_DISCOUNT * self.parent + base) / (PARENT_STRENGTH + self.all_served)


@dataclass
class Seating:
    """Sorted pairs of words, their counts, and their tables after each sweep."""

    words: int
    pairs: np.ndarray
    counts: np.ndarray
    tables: list[np.ndarray]

    @classmethod
    def sample(cls, words: np.ndarray, pairs: np.ndarray, counts: np.ndarray, sweeps: int, seed: int, before: Totals | None = None) -> Seating:
        """Seat all customers `sweeps` times, given the totals `before`; without them, those of one table for each pair."""
        random = np.random.default_rng(seed)
        before = before or cls(len(words), pairs, counts, [np.ones(len(pairs), np.int64)]).totals()[0]
        several = np.flatnonzero(counts > 1)  # a lone customer has a table of its own
        word, context = np.divmod(pairs[several], CONTEXTS)
        fresh = (STRENGTH + DISCOUNT * before.opened[context]) * before.parent_probability()[word]
        seatings = []
        for _ in range(sweeps):
            seatings.append(tables := np.ones(len(pairs), np.int64))
            tables[several] = seat(counts[several], fresh, DISCOUNT, random)
        return cls(len(words), pairs, counts, seatings)

    def totals(self) -> list[Totals]:
        """The totals of each sweep if there are no other pairs, with one table for each word in the parent."""
        word, context = np.divmod(self.pairs, CONTEXTS)
        add = lambda place, values: np.bincount(place, values, self.words + 1).astype(np.int64)
        known = np.r_[np.ones(self.words, np.int64), 0]
        return [
            Totals(add(context, self.counts), add(context, t), add(word, t), known, int(t.sum()), self.words, self.words) for t in self.tables
        ]

    def log_probability(self, word: np.ndarray, context: np.ndarray, totals: list[Totals]) -> np.ndarray:
        """log10 probability of each word after its context, averaged over the sweeps."""
        code = word * CONTEXTS + context
        pair = np.minimum(np.searchsorted(self.pairs, code), max(0, len(self.pairs) - 1))
        seen = np.flatnonzero(self.pairs[pair] == code) if len(self.pairs) else np.empty(0, np.int64)
        pair = pair[seen]
        mean = np.zeros(len(word))
        for tables, all_cells in zip(self.tables, totals):
            probability = (STRENGTH + DISCOUNT * all_cells.opened[context]) * all_cells.parent_probability()[word]
            probability[seen] += self.counts[pair] - DISCOUNT * tables[pair]
            mean += probability / (STRENGTH + all_cells.customers[context])
        return np.log10(mean / len(totals))


def tokenized(documents: DataFrame, stripes: int) -> DataFrame:
    """Documents in blocks: their distinct words by stripe, with counts in training texts, and the place of each token among these words."""

    def packed_block(block: int, rows: pd.DataFrame, each: list[np.ndarray], places: Places) -> pd.DataFrame:
        lengths, training = np.array([len(e) for e in each]), rows["training"].to_numpy(bool)
        word = np.fromiter(map(xxhash.xxh64_intdigest, places), np.uint64, len(places))
        stripe = (word % np.uint64(stripes)).astype(np.int64)
        order = np.lexsort((word, stripe))
        place = np.argsort(order).astype(np.uint32)[np.concatenate(each)]
        counts = np.bincount(place[np.repeat(training, lengths)], minlength=len(word))
        bounds = np.searchsorted(stripe[order], np.arange(1, stripes))
        return pd.DataFrame([{
            "block": block, "training": training.tobytes(), "ids": rows["doc_id"].to_numpy(np.int64, na_value=-1).tobytes(),
            "no_id": rows["doc_id"].isna().to_numpy(bool).tobytes(), "lengths": packed(lengths), "places": packed(place),
            "words": [packed(w, np.uint64) for w in np.split(word[order], bounds)], "counts": [packed(n) for n in np.split(counts, bounds)],
        }])

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, rows, each, places = TaskContext.get().partitionId() << 32, [], [], Places()
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch[at : at + BLOCK]
                if len(each) + len(part) > BLOCK:
                    yield packed_block(block, pd.concat(rows), each, places)
                    block, rows, each, places = block + 1, [], [], Places()
                rows.append(part[["doc_id", "training"]])
                each += [np.fromiter(map(places.__getitem__, found), np.uint32, len(found)) for found in map(tokens, part["text"])]
        if each:
            yield packed_block(block, pd.concat(rows), each, places)

    return documents.mapInPandas(
        tokenize,
        "block long, training binary, ids binary, no_id binary, lengths binary, places binary, words array<binary>, counts array<binary>",
    )


def numbered_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Numbers a stripe's training words by falling count, and gives each block the numbers and counts of its words.

    A row without a block has the counts of all the stripe's words.
    """
    each = [unpacked(w, np.uint64) for w in rows["words"]]
    words, place = np.unique(np.concatenate(each), return_inverse=True)
    counts = np.bincount(place, np.concatenate([unpacked(n) for n in rows["counts"]]), len(words)).astype(np.int64)
    order = np.argsort(-counts, kind="stable")
    size = np.count_nonzero(counts)
    number = np.full(len(words), UNSEEN)
    number[order[:size]] = np.arange(size)
    parts = np.split(place, np.cumsum([len(e) for e in each])[:-1])
    out = [(block, packed(number[p]), packed(counts[p]), None, None) for block, p in zip(rows["block"], parts)]
    out.append((None, None, packed(counts[order[:size]]), size, counts.sum()))
    found = pd.DataFrame(out, columns=["block", "numbers", "counts", "size", "customers"])
    return found.astype({"block": "Int64", "size": "Int64", "customers": "Int64"}).assign(stripe=rows["stripe"].iloc[0])


@dataclass
class BlockPairs:
    """The distinct pairs of words in a block, sorted by cell, word and context."""

    cell: np.ndarray
    word: np.ndarray
    context: np.ndarray
    word_count: np.ndarray  # how often the word is in training texts
    token_pair: np.ndarray  # the place of each token's pair

    @classmethod
    def of(cls, row, most: int) -> BlockPairs:
        """The pairs of a block's row; words unseen in training get the number `most`."""
        stripes, each = len(row.numbers), [unpacked(part["numbers"]) for part in row.numbers]
        number, stripe = np.minimum(np.concatenate(each), most), np.repeat(np.arange(stripes), [len(e) for e in each])
        order = np.lexsort((number, stripe))
        place = np.argsort(order)[unpacked(row.places)]
        number, stripe, count = number[order], stripe[order], np.concatenate([unpacked(part["counts"]) for part in row.numbers])[order]
        code = place * len(number)
        code[1:] += place[:-1]
        code[0] += place[-1]  # every text follows the end of one
        del place
        pairs, token_pair = np.unique(code, return_inverse=True)
        del code
        word, context = np.divmod(pairs, len(number))
        cell = stripe[context] * stripes + stripe[word]
        order = np.argsort(cell, kind="stable")
        word, context = word[order], context[order]
        return cls(cell[order], number[word], number[context], count[word], np.argsort(order).astype(np.int32)[token_pair])


def packed_pairs(word: np.ndarray, context: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Columns for pairs that are sorted by word."""
    return {"words": packed(np.diff(word, prepend=0)), "contexts": packed(context), "counts": packed(counts)}


def unpacked_pairs(row) -> np.ndarray:
    """The pairs of a row, as numbers."""
    return np.cumsum(unpacked(row.words)) * CONTEXTS + unpacked(row.contexts)


def score_documents(documents: DataFrame) -> DataFrame:
    """log10 probability of every text, learned from the rows whose column `training` is true.

    `documents` has `doc_id`, `text` and `training`. Returns `doc_id`, `training`,
    `n_tokens` (words and one end), `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (a smoothed word-frequency model, for comparison)
    and `score`. All words unseen in training are one word to both models. A null or
    empty text is its end alone. Rows that repeat an id are scored one by one.
    """
    source = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.col("training"), F.lit(False)).alias("training")
    )
    length = source.filter("training").agg(F.sum(F.octet_length("text"))).first()[0] or 0
    stripes = max(1, int(np.ceil(np.sqrt(length / TOKEN_BYTES / SHARD_TOKENS))))
    with small_batches(documents.sparkSession):
        blocks = saved(tokenized(source, stripes), "token-blocks")
    # From here on a row holds a whole block or cell, so Python gets them one by one.
    with short_lived_shuffles(documents.sparkSession), small_batches(documents.sparkSession, 1):
        return saved(_scored_blocks(blocks, stripes), "document-scores")


def _scored_blocks(blocks: DataFrame, stripes: int) -> DataFrame:
    """Scores of all documents in the blocks, whose words are dealt into `stripes`."""
    parts = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("stripe", "part")).select("block", "stripe", "part.*")
    words = saved(
        parts.groupBy("stripe").applyInPandas(numbered_words, "block long, stripe int, numbers binary, counts binary, size long, customers long"),
        "word-numbers",
    )
    most, size, customers = (n or 0 for n in words.agg(F.max("size"), F.sum("size"), F.sum("customers")).first())
    numbers = F.sort_array(F.collect_list(F.struct("stripe", "numbers", "counts"))).alias("numbers")
    numbered = blocks.drop("words", "counts").join(words.filter("block IS NOT NULL").groupBy("block").agg(numbers), "block")

    def block_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                found = BlockPairs.of(row, most)
                training = np.repeat(np.frombuffer(row.training, bool), unpacked(row.lengths))
                counts = np.bincount(found.token_pair[training], minlength=len(found.cell))
                cells, starts = np.unique(found.cell, return_index=True)
                yield pd.DataFrame([
                    {"block": row.block, "cell": cell} | packed_pairs(found.word[a:b], found.context[a:b], counts[a:b])
                    for cell, a, b in zip(cells, starts, [*starts[1:], len(found.cell)])
                ])

    def count_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        code, n = np.concatenate([unpacked_pairs(r) for r in rows.itertuples()]), np.concatenate([unpacked(n) for n in rows["counts"]])
        pairs, place = np.unique(code[n > 0], return_inverse=True)
        counts = np.bincount(place, n[n > 0], len(pairs)).astype(np.int64)
        start = Seating(most, pairs, counts, [np.ones(len(pairs), np.int64)]).totals()[0]
        columns = packed_pairs(*np.divmod(pairs, CONTEXTS), counts)
        return pd.DataFrame([{"cell": rows["cell"].iloc[0]} | columns | {"opened": packed(start.opened), "served": packed(start.served)}])

    def summed(cells: DataFrame, sweep: int, all_parent: int) -> tuple[DataFrame, int, int]:
        """Tables of each context and word over all cells, and those in the parent; then the sums of the last two."""
        base = (PARENT_STRENGTH + PARENT_DISCOUNT * all_parent) / (size + 1)

        def add(rows: pd.DataFrame) -> pd.DataFrame:
            stripe, sums = rows["stripe"].iloc[0], {}
            for side in ("opened", "served"):
                sums[side] = np.zeros(most + 1, np.int64)
                for part in rows[side].dropna():
                    sums[side] += unpacked(part)
            parent = seat(sums["served"], np.full(most + 1, base), PARENT_DISCOUNT, np.random.default_rng([sweep, 1, stripe]))
            columns = {side: packed(values) for side, values in (sums | {"parent": parent}).items()}
            return pd.DataFrame([{"stripe": stripe} | columns | {"all_served": sums["served"].sum(), "all_parent": parent.sum()}])

        both = cells.select(F.expr(f"cell div {stripes}").cast("int").alias("stripe"), "opened").unionByName(
            cells.select((F.col("cell") % stripes).alias("stripe"), "served"), allowMissingColumns=True
        )
        schema = "stripe int, opened binary, served binary, parent binary, all_served long, all_parent long"
        sums = saved(both.groupBy("stripe").applyInPandas(add, schema), "table-sums")
        return sums, *(n or 0 for n in sums.agg(F.sum("all_served"), F.sum("all_parent")).first())

    def cells_of(stripe: DataFrame, contexts: bool) -> DataFrame:
        """Rows of stripes repeated for each cell with that stripe of contexts, or else of words."""
        others = stripe.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))))
        row, column = ("stripe", "other") if contexts else ("other", "stripe")
        return others.withColumn("cell", F.col(row) * stripes + F.col(column)).drop("stripe", "other")

    def with_sums(cells: DataFrame, sums: DataFrame) -> DataFrame:
        """Each cell with the sums of its contexts and of its words."""
        contexts, columns = cells_of(sums.select("stripe", "opened"), True), cells_of(sums.select("stripe", "served", "parent"), False)
        return cells.join(contexts, "cell").join(columns, "cell")

    def totals(row, all_served: int, all_parent: int, seen: np.ndarray) -> Totals:
        return Totals(seen, unpacked(row.opened), unpacked(row.served), unpacked(row.parent), all_served, all_parent, size)

    def sweep_cells(sweep: int, all_served: int, all_parent: int):
        def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    before = totals(row, all_served, all_parent, np.empty(0))
                    seed = [sweep, 0, row.cell]
                    seating = Seating.sample(before.served[:-1], unpacked_pairs(row), unpacked(row.counts), 1, seed, before)
                    after = seating.totals()[0]
                    yield pd.DataFrame([{
                        "cell": row.cell, "tables": packed(seating.tables[0]), "opened": packed(after.opened), "served": packed(after.served),
                    }])

        return sample

    requests = saved(numbered.mapInPandas(block_pairs, "block long, cell int, words binary, contexts binary, counts binary"), "block-pairs")
    counted = saved(
        requests.groupBy("cell").applyInPandas(
            count_pairs, "cell int, words binary, contexts binary, counts binary, opened binary, served binary"
        ),
        "pair-counts",
    )
    pairs = counted.drop("opened", "served")
    sums, all_served, all_parent = summed(counted, 0, size)
    model, sizes = pairs, {}
    for sweep in range(1, SWEEPS + 1):
        seated = saved(
            with_sums(pairs, sums).mapInPandas(
                sweep_cells(sweep, all_served, all_parent), "cell int, tables binary, opened binary, served binary"
            ),
            "tables",
        )
        sums, all_served, all_parent = summed(seated, sweep, all_parent)
        if sweep > BURN_IN:
            sizes[sweep] = all_served, all_parent
            kept = with_sums(seated.select("cell", "tables"), sums).withColumn("sweep", F.lit(sweep))
            model = model.unionByName(kept, allowMissingColumns=True)
    context_counts = words.filter("block IS NULL").select("stripe", F.col("counts").alias("customers"))
    model = model.unionByName(cells_of(context_counts, True), allowMissingColumns=True)

    def score_pairs(asked: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if asked.empty:
            return pd.DataFrame(columns=["block", "cell", "scores"])
        counted, seen = model[model["words"].notna()].iloc[0], np.zeros(most + 1, np.int64)
        counts = unpacked(model["customers"].dropna().iloc[0])
        seen[: len(counts)] = counts
        sweeps = [*model[model["sweep"].notna()].sort_values("sweep").itertuples()]
        seating = Seating(most, unpacked_pairs(counted), unpacked(counted["counts"]), [unpacked(s.tables) for s in sweeps])
        each = [unpacked_pairs(r) for r in asked.itertuples()]
        word, context = np.divmod(np.concatenate(each), CONTEXTS)
        scores = seating.log_probability(word, context, [totals(s, *sizes[s.sweep], seen) for s in sweeps])
        parts = np.split(scores, np.cumsum([len(e) for e in each])[:-1])
        return pd.DataFrame({"block": asked["block"], "cell": asked["cell"], "scores": [packed(p, np.float32) for p in parts]})

    scores = saved(
        requests.drop("counts").groupBy("cell").cogroup(model.groupBy("cell")).applyInPandas(score_pairs, "block long, cell int, scores binary"),
        "pair-scores",
    )

    def add_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                found, lengths = BlockPairs.of(row, most), unpacked(row.lengths)
                score = np.concatenate([unpacked(part["scores"], np.float32) for part in row.scores]).astype(np.float64)
                add = lambda values: np.add.reduceat(values[found.token_pair], np.cumsum(lengths) - lengths)
                ids = pd.array(np.frombuffer(row.ids, np.int64), "Int64")
                ids[np.frombuffer(row.no_id, bool)] = pd.NA
                yield pd.DataFrame({
                    "doc_id": ids, "training": np.frombuffer(row.training, bool), "n_tokens": lengths,
                    "n_known": add((found.word_count > 0).astype(np.int64)), "train_tokens": customers,
                    "base_score": add(np.log10(found.word_count + 0.1)) - lengths * np.log10(customers + 0.1 * (size + 1)),
                    "score": add(score),
                })

    by_block = scores.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("cell", "scores"))).alias("scores"))
    return numbered.join(by_block, "block").mapInPandas(
        add_scores, "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
