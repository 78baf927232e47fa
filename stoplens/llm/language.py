"""Language identification with n-gram filters that hold one bit per language.

Every language keeps the character n-grams that make up at least a given share
of its training text. One Bloom filter holds them all: each slot is a mask with
one bit per language, so a lookup returns every language containing an n-gram at
once. A document's hits are counted per language, hits expected by chance are
taken out, and the language with the largest remaining share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes in an n-gram.
GRAM = 4

# A language's n-grams have at least this share of its text, which bounds their number by its inverse.
MIN_SHARE = 1e-5

# Slots of the filter and lookups per n-gram.
SLOTS = 1 << 21
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)

# N-grams counted at a time while training.
BLOCK = 1 << 22

# ASCII characters that are no letters count as spaces.
_SPACED = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def grams(text: str) -> np.ndarray:
    """The n-grams of the lower-cased words of `text`, each word with a space on both sides."""
    words = b" ".join(text.lower().encode("utf-8", "replace").translate(_SPACED).split())
    data = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    if len(data) < GRAM:
        return np.empty(0, np.uint32)
    return sum(data[i : len(data) - GRAM + 1 + i] << np.uint32(8 * i) for i in range(GRAM))


def gram_counts(labelled: DataFrame) -> DataFrame:
    """`lang`, `gram`, `count` over all rows of `labelled` (`lang`, `text`), summed within each task."""

    def counted(lang: str, found: list[np.ndarray]) -> pd.DataFrame:
        values, counts = np.unique(np.concatenate(found), return_counts=True)
        return pd.DataFrame({"lang": lang, "gram": values.astype(np.int64), "count": counts})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[np.ndarray]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found = grams(text)
                held.setdefault(lang, []).append(found)
                sizes[lang] = sizes.get(lang, 0) + len(found)
                if sizes[lang] > BLOCK:
                    yield counted(lang, held.pop(lang))
                    sizes[lang] = 0
        for lang, rest in held.items():
            yield counted(lang, rest)

    found = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).na.drop()
    return found.mapInPandas(count, "lang string, gram long, count long").groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _slots(values: np.ndarray) -> Iterator[np.ndarray]:
    shift = np.uint64(64 - (SLOTS.bit_length() - 1))
    keys = values.astype(np.uint64) + np.uint64(1)
    for multiplier in MULTIPLIERS:
        yield (keys * np.uint64(multiplier) >> shift).astype(np.intp)


@dataclass
class LanguageFilter:
    """The filter: `masks[p, slot]` has the bits of languages 64 p to 64 p + 63; the most common language is first.

    With few languages masks are shorter than 64 bits, so that the processor's cache holds more of them.
    """

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, languages: list[str], found: pd.DataFrame) -> LanguageFilter:
        """From the n-grams of each language; `found` has `lang` and `gram`."""
        width = np.min_scalar_type((1 << min(len(languages), 64)) - 1)
        masks = np.zeros((-(-len(languages) // 64) or 1, SLOTS), width)
        chance = np.zeros(len(languages))
        for number, lang in enumerate(languages):
            bit = width.type(1 << number % 64)
            for slots in _slots(found.loc[found["lang"] == lang, "gram"].to_numpy()):
                masks[number // 64, slots] |= bit
            chance[number] = np.mean((masks[number // 64] & bit) > 0) ** len(MULTIPLIERS)
        return cls(languages, masks, chance)

    def shares(self, text: str) -> np.ndarray:
        """For each language the share of the text's n-grams it contains, without those expected by chance."""
        values = grams(text)
        shares = np.zeros(len(self.languages))
        if not len(values):
            return shares
        first, *others = _slots(values)
        masks = self.masks.take(first, axis=1)
        for slots in others:
            masks &= self.masks.take(slots, axis=1)
        for number in range(len(shares)):
            hits = np.count_nonzero(masks[number // 64] & masks.dtype.type(1 << number % 64)) / len(values)
            shares[number] = max(0.0, hits - self.chance[number]) / (1 - self.chance[number])
        return shares

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its part of all languages' shares; `und` for a text without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        shares = self.shares(text)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best] / shares.sum()) if shares[best] else 0.0


def train(labelled: DataFrame) -> LanguageFilter:
    """A filter from all rows of `labelled` with `lang` and `text`; at most 1 / MIN_SHARE n-grams per language are gathered."""
    counts = gram_counts(labelled).persist()
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    order = [r.lang for r in totals.orderBy(F.desc("total"), "lang").collect()]
    found = counts.join(F.broadcast(totals), "lang").filter(F.col("count") >= MIN_SHARE * F.col("total")).select("lang", "gram")
    result = LanguageFilter.build(order, found.toPandas())
    counts.unpersist()
    return result


def identify(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` (0 to 1) for every row of `documents`, from its text alone.

    A null text or one without letters is `und` with score 0, as is every text if
    nothing was learned. A text none of whose n-grams is known gets the most common
    language with score 0; of tied languages the more common one wins.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch["text"]]
            yield pd.DataFrame(found, columns=["lang_pred", "score"]).assign(doc_id=batch["doc_id"].astype("Int64").array)

    source = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInPandas(predict, "doc_id long, lang_pred string, score double")
