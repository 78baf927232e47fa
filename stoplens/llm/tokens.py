"""Byte-level token ids of texts, from a byte-pair tokenizer file."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

# How byte-level tokenizer files cut a text before merging bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of_character() -> dict[str, int]:
    """Tokenizer files write each byte as one visible character: itself, or the next one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level `tokenizers` JSON file, with the same ids for every text.

    The merges are run by tiktoken, which is several times faster on long texts.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    byte = _byte_of_character()
    ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str, end: int) -> np.ndarray:
    """Ids of `text` followed by the id `end`; special tokens written in the text count as themselves."""
    return np.append(encoding.encode_to_numpy(text, allowed_special="all"), np.uint32(end)).astype(np.uint32)
