"""Word shingles as 64-bit hashes, and their MinHash values."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS = 5
CACHED_WORDS = 400_000
_SPREAD = np.random.default_rng(20240607).integers(0, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """Word (bytes) -> 64-bit hash; emptied when full, so memory stays bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def words_of(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def rolling(hashes: np.ndarray) -> np.ndarray:
    """One hash per run of ``WORDS`` words; a shorter text is a single run."""
    n = len(hashes) - WORDS + 1
    if n <= 0:
        return mix((hashes * _SPREAD[: len(hashes)]).sum(keepdims=True) + np.uint64(len(hashes))) if len(hashes) else hashes
    total = hashes[:n] * _SPREAD[0]
    for k in range(1, WORDS):
        total += hashes[k:k + n] * _SPREAD[k]
    return mix(total)


def shingle_set(text: str | None, known: WordHashes) -> np.ndarray:
    """Sorted distinct shingles of a whole text; empty without words."""
    return np.unique(rolling(known.of(words_of(text))))


def min_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set that is not empty."""
    low = np.full(len(multipliers), np.iinfo(np.uint64).max, dtype=np.uint64)
    for s in range(0, len(shingles), 2048):
        np.minimum(low, (shingles[s:s + 2048, None] * multipliers).min(0), out=low)
    return low


def multipliers(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from doubled spans."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[: len(values) - span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
