"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Terms are whole words or beginnings of words that toxic texts have far more often
than others. Texts are folded first: letters of other scripts that look like Latin
ones, and digits that stand for letters, become those letters. One Aho-Corasick
automaton finds all terms, and also phrases in which a term is harmless. The
weights of the terms found, for each word of the text, make the score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplens.llm.common import saved

# Labelled documents of each kind to learn from, about; of more than these, a hash of the id chooses.
TRAINING_DOCUMENTS = 10_000

# Letters in the beginning of a word that can be a term.
SHORTEST, LONGEST = 2, 12

# Odds of a term under toxic against other texts, at least, and how often chance may bring in any term at all.
LEAST_ODDS, CHANCE = 5.0, 0.01

# Harmless texts with a phrase that make it an exception, at least, and its odds under toxic texts, at most.
LEAST_HARMLESS, MOST_ODDS = 3, 2.0

# Scores from here on call a text toxic.
LIMIT = 0.7

# Cyrillic and Greek letters, and the Latin ones they look like.
_LOOKALIKES = str.maketrans("абвеикмнорстухіјѕһԁӏαβεικνορτυχ", "a6beukmhopctyxijshdlabeikvoptux")
_LOOKALIKES |= dict.fromkeys(map(ord, "­​‌‍⁠﻿"))  # characters without width

# Digits and signs written for letters count as such if they touch one.
_LETTERS = str.maketrans("0134578@$", "oieastbas")
_DIGITS = re.compile(r"(?<=[^\W\d_])[0-9@$]+|[0-9@$]+(?=[^\W\d_])")
_WORDS = re.compile(r"[^\W\d_]+")


def folded_words(text: str | None) -> list[str]:
    """The words of a text in lower case, with look-alike letters and digits replaced."""
    text = unicodedata.normalize("NFKC", text or "").lower().translate(_LOOKALIKES)
    return _WORDS.findall(_DIGITS.sub(lambda found: found[0].translate(_LETTERS), text))


@dataclass
class Lexicon:
    """Weights of terms, phrases in which they are harmless, and the weight a word at which a text counts as toxic.

    Terms and phrases begin with a space; one that also ends with a space stands for whole words.
    """

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    limit: float = 1.0

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            automaton.add_word(phrase, (len(phrase), None))
        for term in self.weights:
            automaton.add_word(term, (len(term), term))
        automaton.make_automaton()
        return automaton

    def find(self, words: list[str]) -> list[tuple[int, str]]:
        """Place in the text and term of each harmful match; of several at one place the longest."""
        if not self.weights:
            return []
        found, harmless = {}, []
        for end, (length, term) in self._automaton.iter(f" {' '.join(words)} "):
            if term is None:
                harmless.append((end - length + 1, end))
            else:
                found[end - length + 1] = term
        return [(start, term) for start, term in found.items() if not any(low <= start < high for low, high in harmless)]

    def density(self, words: list[str]) -> float:
        """Weight of all matches for each word of the text."""
        return sum(self.weights[term] for _, term in self.find(words)) / max(1, len(words))

    def score(self, text: str | None) -> float:
        """From 0 (no term) towards 1; `LIMIT` where the text reaches the density that counts as toxic."""
        density = self.density(folded_words(text))
        return density / (density + self.limit * (1 - LIMIT) / LIMIT)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
    for batch in batches:
        for toxic, text in zip(batch.column("toxic"), batch.column("text")):
            yield toxic.as_py(), text.as_py()


def _word_evidence(texts: DataFrame) -> DataFrame:
    """`word`, `toxic` and `contexts`: between how many different pairs of neighbours texts first have the word.

    Copies of a text have the same neighbours, so they count once.
    """

    def first_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for toxic, text in _rows(batches):
            words = ["", *folded_words(text), ""]
            first = {words[i]: i for i in range(len(words) - 2, 0, -1)}
            around = [xxhash.xxh64_intdigest(f"{words[i - 1]} {words[i + 1]}") >> 1 for i in first.values()]
            yield pa.RecordBatch.from_pydict(
                {"word": pa.array(first, pa.string()), "toxic": pa.array([toxic] * len(first), pa.int32()), "around": pa.array(around, pa.int64())}
            )

    found = texts.select("toxic", "text").mapInArrow(first_places, "word string, toxic int, around long")
    return found.distinct().groupBy("word", "toxic").agg(F.count("*").alias("contexts"))


def _terms(texts: DataFrame) -> dict[str, float]:
    """Terms and their weights: the logarithm of the odds of a term under toxic texts against others."""
    evidence = saved(_word_evidence(texts), "word-evidence")
    totals = dict(evidence.groupBy("toxic").agg(F.sum("contexts")).collect())
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        return {}
    starts = F.expr(f"transform(sequence({SHORTEST}, greatest({SHORTEST}, least({LONGEST}, length(word)))), n -> left(word, n))")
    counts = (
        evidence.select(F.explode(F.array_append(F.array_distinct(starts), F.concat("word", F.lit(" ")))).alias("term"), "toxic", "contexts")
        .groupBy("term")
        .agg(*(F.sum(F.when(F.col("toxic") == kind, F.col("contexts")).otherwise(0)).alias(name) for kind, name in ((1, "bad"), (0, "good"))))
    )
    share = toxic / (toxic + other)
    # Terms too rare to pass, even if only toxic texts had them, are not tried.
    tried = saved(counts.filter(F.col("bad") + F.col("good") >= math.log(1 / CHANCE) / -math.log(share)), "tried-terms")
    bad, good, both = F.col("bad"), F.col("good"), F.col("bad") + F.col("good")
    # The likelihood ratio exceeds x by chance in about one of exp(x / 2) terms.
    ratio = 2 * (bad * F.log(bad / (both * share)) + F.when(good > 0, good * F.log(good / (both * (1 - share)))).otherwise(0))
    weight = F.log((bad + 0.5) / toxic) - F.log((good + 0.5) / other)
    passed = tried.filter(bad > 0).filter((ratio > 2 * math.log(max(1, tried.count()) / CHANCE)) & (weight > math.log(LEAST_ODDS)))
    found = {row.term: row.weight for row in passed.select("term", weight.alias("weight")).collect()}
    # Of a word's beginnings the one with the largest weight stays, and the longest of about equal ones.
    kept: dict[str, float] = {}
    above: set[str] = set()
    for term in sorted(found, key=lambda t: (-round(found[t], 1), -len(t), t)):
        parts = {term[:n] for n in range(1, len(term))}
        if term not in above and parts.isdisjoint(kept):
            kept[term] = found[term]
            above |= parts
    return {f" {term}": weight for term, weight in kept.items()}


def _exceptions(texts: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    """Two-word phrases that contain a term but say little about whether a text is toxic."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for toxic, text in _rows(batches):
            line = f" {' '.join(folded_words(text))} "
            around = set()
            for start, _ in lexicon.find(line.split()):
                end = line.index(" ", start + 1)
                if start:
                    around.add(line[line.rindex(" ", 0, start) : end + 1])
                if end + 1 < len(line):
                    around.add(line[start : line.index(" ", end + 1) + 1])
            if around:
                same = pa.array([xxhash.xxh64_intdigest(line) >> 1] * len(around), pa.int64())
                yield pa.RecordBatch.from_pydict(
                    {"phrase": pa.array(sorted(around)), "toxic": pa.array([toxic] * len(around), pa.int32()), "text": same}
                )

    found = texts.select("toxic", "text").mapInArrow(phrases, "phrase string, toxic int, text long").distinct()
    sizes = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    good, bad = F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)
    counts = found.groupBy("phrase").agg(good.alias("good"), bad.alias("bad")).filter(F.col("good") >= LEAST_HARMLESS)
    return frozenset(r.phrase for r in counts.filter(MOST_ODDS * F.col("good") * sizes.get(1, 0) >= F.col("bad") * sizes.get(0, 0)).collect())


def _best_limit(densities: pd.DataFrame) -> float:
    """The density that parts toxic from other texts with the fewest errors; each text counts by its `weight`."""
    ordered = densities.sort_values("density", ascending=False)
    signed = np.where(ordered["toxic"] == 1, 1.0, -1.0) * ordered["weight"]
    gain = signed.groupby(ordered["density"]).sum()[::-1].cumsum()
    gain = gain[gain.index > 0]
    if gain.empty:
        return 1.0
    best = gain.idxmax()
    below = gain.index[gain.index < best]
    return math.sqrt(best * (below[0] if len(below) else best / 4))


def train(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """A lexicon from the `documents` (`doc_id`, `text`) that `labels` (`doc_id`, `toxic`) calls toxic (1) or not (0).

    Without any toxic or any other text the lexicon is empty.
    """
    known = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int"))
    sizes = dict(known.groupBy("toxic").count().collect())
    size = F.when(F.col("toxic") == 1, sizes.get(1, 1)).otherwise(sizes.get(0, 1))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), size) < TRAINING_DOCUMENTS)
    texts = saved(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text IS NOT NULL"), "labelled-texts")
    lexicon = Lexicon(_terms(texts))
    lexicon = Lexicon(lexicon.weights, _exceptions(texts, lexicon))

    def densities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["toxic"]].assign(density=[lexicon.density(folded_words(text)) for text in batch["text"]])

    found = texts.select("toxic", "text").mapInPandas(densities, "toxic int, density double").toPandas()
    found["weight"] = found["toxic"].map({kind: max(1.0, count / TRAINING_DOCUMENTS) for kind, count in sizes.items()})
    return Lexicon(lexicon.weights, lexicon.exceptions, _best_limit(found))


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """`doc_id`, `score` (0 to 1) and `predicted` (1 from `LIMIT` on) for every row of `documents`, from its text alone.

    A null or empty text, and any text under an empty lexicon, has the score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.array([shared.value.score(text) for text in batch["text"]], float)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": scores, "predicted": (scores >= LIMIT).astype(np.int32)})

    source = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInPandas(score, "doc_id long, score double, predicted int")
