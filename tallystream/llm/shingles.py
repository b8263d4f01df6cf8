"""Hashed word shingles of a text."""

from __future__ import annotations

import numpy as np

MAX_WORDS = 200_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal and different ones different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler(dict):
    """The set of a text's word shingles as sorted 64-bit hashes.

    Words are what stands between ASCII white space, with A-Z in lower case.  A text with
    fewer words than a shingle has them all as its only shingle; no words, no shingle.
    """

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        if len(self) >= MAX_WORDS:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value

    def shingles(self, text: str) -> np.ndarray:
        words = text.encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        size = min(self.size, len(words))
        rolled = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            rolled = _mixed(rolled * _MIX + hashes[i:len(words) - size + 1 + i])
        return np.unique(rolled)
