"""Quality filter: perplexity under an n-gram model of trusted text.

An interpolated modified Kneser-Ney model is trained on documents known to be
good. Its symbols are letters and classes of other characters, so that all n-grams
fit into one table of fixed size, which holds the final probability of each and is
sent to every task. Documents whose perplexity lies beyond what trusted documents
of their language show are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplens.llm.common import saved
from stoplens.llm.passages import split_by_ids

SYMBOLS, ORDER = 48, 4

# Trusted documents of a language stay below the threshold in this share, and it is then raised by the margin in bits.
QUANTILE, MARGIN = 0.99, 0.15

# Symbols of average surprise added to each text, so that short texts are judged mildly.
PRIOR_SYMBOLS = 60


def _symbol_table() -> bytes:
    """The symbol of each UTF-8 byte: letters a-z, capitals, digits, marks, and parts of other characters."""
    table = bytearray([32] * 256)
    for symbol, group in enumerate([b" \t", b"\n\r", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b"'\"()-:;"]):
        for byte in group:
            table[byte] = symbol
    for byte in range(26):
        table[ord("a") + byte] = 8 + byte - 2 * (byte > 23)  # x, y and z share the rarest symbols
    for byte in range(0x80, 0x100):
        table[byte] = 33 + (byte & 0x3F) % 14 if byte < 0xC0 else 47
    return bytes(table)


_TABLE = _symbol_table()


def codes(text: str | None) -> np.ndarray:
    """The number of each n-gram of `text`; a text begins after line breaks."""
    data = b"\n" * (ORDER - 1) + (text or "").encode("utf-8", "replace")
    symbols = np.frombuffer(data.translate(_TABLE), np.uint8).astype(np.int32)
    found = symbols[: len(symbols) - ORDER + 1]
    for i in range(1, ORDER):
        found = found * SYMBOLS + symbols[i : len(symbols) - ORDER + 1 + i]
    return found


def gram_counts(texts: DataFrame) -> DataFrame:
    """`gram`, `count` over all texts, summed within each task first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in batches:
            for text in batch["text"]:
                grams, seen = np.unique(codes(text), return_counts=True)
                counts[grams] += seen
        grams = np.flatnonzero(counts)
        yield pd.DataFrame({"gram": grams, "count": counts[grams]})

    return texts.select("text").mapInPandas(count, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """log2 probability of the last symbol of every n-gram given the others.

    `counts` has one axis per place. Each order takes one of three discounts from
    its counts, for counts of 1, 2 and more, and gives that mass to the next lower
    order, whose counts are the numbers of different symbols seen before.
    """
    levels = [counts.astype(np.float64)]
    while levels[-1].ndim > 1:
        levels.append((levels[-1] > 0).sum(0).astype(np.float64))
    probability = np.full(SYMBOLS, 1 / SYMBOLS)
    for level in reversed(levels):
        n = [max(1, np.count_nonzero(level == i)) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        discount = [0.0] + [min(i, max(0.1, i - (i + 1) * y * n[i] / n[i - 1])) for i in (1, 2, 3)]
        taken = np.take(discount, np.minimum(level, 3).astype(np.int8))
        total = level.sum(-1, keepdims=True)
        left = np.where(total > 0, taken.sum(-1, keepdims=True) / np.maximum(total, 1), 1.0)
        probability = (level - taken) / np.maximum(total, 1) + left * probability
    return np.log2(probability).astype(np.float16).ravel()


def trusted_counts(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """`gram`, `count` over the texts of all `documents` whose id is in `trusted` (distinct `doc_id`).

    Texts are counted where they are read, with a bitmap of ids. It lets some other
    documents through; these few are looked up and their counts taken off again.
    """
    texts = documents.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    likely, _ = split_by_ids(texts, trusted)
    wrong = saved(likely.select("doc_id").distinct().join(trusted, "doc_id", "left_anti"), "other-documents")
    suspects, _ = split_by_ids(texts, wrong)
    surplus = gram_counts(suspects.join(wrong, "doc_id", "left_semi")).select("gram", (-F.col("count")).alias("count"))
    return gram_counts(likely).union(surplus).groupBy("gram").agg(F.sum("count").alias("count")).filter("count > 0")


def train(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """The model table from the texts of all `documents` whose id is in `trusted`."""
    found = trusted_counts(documents, trusted).toPandas()
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    counts[found["gram"]] = found["count"]
    return kneser_ney(counts.reshape((SYMBOLS,) * ORDER))


def surprise(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """`doc_id`, `lang` and `bits` per symbol (the log2 of the perplexity) for every row; null for a text without words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = shared.value
        usual = 2.5
        for batch in batches:
            bits = []
            for text in batch["text"]:
                if not text or text.isspace():
                    bits.append(None)
                    continue
                found = codes(text)
                bits.append((usual * PRIOR_SYMBOLS - float(table[found].sum(dtype=np.float64))) / (len(found) + PRIOR_SYMBOLS))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "lang": batch["lang"], "bits": pd.Series(bits, dtype=float)})

    source = documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))
    return source.mapInPandas(score, "doc_id long, lang string, bits double")


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """`doc_id`, `perplexity` and `keep` for every row of `documents` (`doc_id`, `text`, `lang`).

    Trusted documents are those that `labels` (`doc_id`, `quality`, `toxic`) calls
    good and not toxic. A language without trusted documents, or a null language,
    takes the loosest threshold of all. Texts without words have no perplexity and
    are rejected; with no trusted document at all every other text is kept.
    """
    trusted = saved(labels.filter("quality = 1 AND toxic = 0 AND doc_id IS NOT NULL").select("doc_id").distinct(), "trusted")
    model = train(documents, trusted)
    scored = saved(surprise(documents, model), "perplexity")
    limits = (
        scored.join(trusted, "doc_id", "left_semi").groupBy("lang")
        .agg((F.percentile_approx("bits", QUANTILE, 10_000) + MARGIN).alias("most")).filter("most IS NOT NULL").toPandas()
    )
    loosest = float(limits["most"].max()) if len(limits) else float("inf")
    limit = F.lit(loosest)
    for lang, most in limits.dropna().itertuples(index=False):
        limit = F.when(F.col("lang") == lang, float(most)).otherwise(limit)
    return scored.select(
        "doc_id", F.pow(F.lit(2.0), "bits").alias("perplexity"), F.coalesce(F.col("bits") <= limit, F.lit(False)).alias("keep")
    )
