"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Odd multipliers, one for each word of a shingle, so that the order of the words counts.
_PLACES = np.random.default_rng(20).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of a UTF-8 text; white space is ASCII only, and so is lower-casing."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """The distinct shingles of ``width`` words, sorted; a shorter text is one shingle, no words none."""
    words = word_hashes(text or b"")
    n = min(width, len(words))
    if not n:
        return words
    found = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        found += words[k : len(words) - n + 1 + k] * _PLACES[k]
    found ^= found >> np.uint64(32)
    found.sort()
    return found[np.concatenate(([True], found[1:] != found[:-1]))]
