"""Byte-level BPE token ids, with the ids of frequent words kept.

The split pattern of the vocabulary never joins a space to what stands before
it, so a text may be cut at each space that follows a visible character and
the parts encoded on their own. Most parts recur, which makes a dictionary
look-up of most of the work.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_DOUBLE_SPACE = re.compile(r"\s ")
_SPACE_AFTER_WORD = re.compile(r"(?<=\S) ")


class _Words(dict):
    """Ids of a word with the space before it, as little-endian 32-bit values.

    Once ``most`` words are kept, further ones are encoded each time; frequent
    words come early, so they are among those kept.
    """

    def __init__(self, encode, most: int):
        super().__init__()
        self._encode = encode
        self._most = most

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self._encode(" " + word), "<u4").tobytes()
        if len(self) < self._most and len(word) <= 40:
            self[word] = ids
        return ids


class Bpe:
    """The tokenizer whose rank file lies in ``folder``."""

    def __init__(self, folder: str, kept_words: int = 400_000):
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(
            "bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._words = _Words(self._encoding.encode_ordinary, kept_words)
        self.byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.byte_lengths[rank] = len(token)

    def encode(self, text: str) -> bytes:
        """All ids of ``text`` as little-endian 32-bit values."""
        if _DOUBLE_SPACE.search(text):
            first, *rest = _SPACE_AFTER_WORD.split(text)
        else:
            first, *rest = text.split(" ")
        head = np.array(self._encoding.encode_ordinary(first), "<u4").tobytes()
        return head + b"".join(map(self._words.__getitem__, rest))


@lru_cache(maxsize=1)
def bpe(folder: str) -> Bpe:
    """One tokenizer for each Python worker, kept between its tasks."""
    return Bpe(folder)
