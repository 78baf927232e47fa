"""Token counts of documents under a word-piece vocabulary, without building the pieces.

Greedy longest-match tokenization of a word runs through an automaton in time
linear in its length. The automaton is a trie of the vocabulary whose nodes also
hold a failure link, which says where matching goes on once the next character
does not fit, and how many tokens are complete (popped) by then. Only these
numbers are kept, as only the length is asked for (Song et al., "Fast WordPiece
Tokenization").
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words whose count is remembered in a task; the memory is emptied when full.
CACHE_WORDS = 500_000


class PieceCounter(dict):
    """Number of word pieces of a word, by looking it up; 0 for a word that the vocabulary cannot spell.

    `starts` are the pieces that can begin a word, `inner` those that can go on.
    """

    def __init__(self, starts: Iterable[str], inner: Iterable[str]) -> None:
        super().__init__()
        # Node 0 begins a word, node 1 goes on within it.
        self.next: list[dict[str, int]] = [{}, {}]
        self.fail: list[int] = [-1, -1]
        self.pops: list[int] = [0, 0]
        complete: set[int] = set()
        for root, pieces in ((0, starts), (1, inner)):
            for piece in filter(None, pieces):
                node = root
                for character in piece:
                    if character not in self.next[node]:
                        self.next[node][character] = len(self.next)
                        self.next.append({})
                        self.fail.append(-1)
                        self.pops.append(0)
                    node = self.next[node][character]
                complete.add(node)
        waiting = deque([0, 1])
        while waiting:
            parent = waiting.popleft()
            for character, node in self.next[parent].items():
                waiting.append(node)
                if node in complete:
                    self.fail[node], self.pops[node] = 1, 1
                else:
                    self.fail[node], popped = self._follow(self.fail[parent], character)
                    self.pops[node] = self.pops[parent] + popped

    def _follow(self, node: int, character: str) -> tuple[int, int]:
        """The node reached by `character` over failure links (-1 if none), and the tokens popped on the way."""
        popped = 0
        while node >= 0 and character not in self.next[node]:
            popped += self.pops[node]
            node = self.fail[node]
        return (self.next[node][character] if node >= 0 else -1), popped

    def __missing__(self, word: str) -> int:
        node = tokens = 0
        for character in word:
            node, popped = self._follow(node, character)
            if node < 0:
                break
            tokens += popped
        while node > 1:
            tokens += self.pops[node]
            node = self.fail[node]
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[word] = count = tokens if node == 1 else 0
        return count


def marked_vocabulary(pieces: Iterable[str], marker: str = "▁") -> tuple[set[str], set[str]]:
    """Starting and inner pieces of a vocabulary that marks the start of a word.

    A single character may also start a word, so that every known character can.
    """
    pieces = set(pieces)
    inner = {p for p in pieces if not p.startswith(marker)}
    return {p[len(marker) :] for p in pieces - inner} | {p for p in inner if len(p) == 1}, inner


def token_counts(documents: DataFrame, starts: Iterable[str], inner: Iterable[str]) -> DataFrame:
    """`doc_id`, `n_words`, `n_tokens` and `n_unknown` for every row of `documents`.

    Words stand between white space. A word the vocabulary cannot spell counts as
    one token and as unknown. A null or empty text has no words.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast((sorted(starts), sorted(inner)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(*vocabulary.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                counts = [counter[word] for word in (text or "").split()]
                unknown = counts.count(0)
                rows.append((len(counts), sum(counts) + unknown, unknown))
            found = pd.DataFrame(rows, columns=["n_words", "n_tokens", "n_unknown"])
            yield found.assign(doc_id=batch["doc_id"].astype("Int64").array)

    source = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInPandas(count, "doc_id long, n_words long, n_tokens long, n_unknown long")
