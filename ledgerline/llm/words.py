"""Words of a text and 64-bit fingerprints of words and word windows.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return: what ``bytes.split()`` returns.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

MAX_REMEMBERED = 1 << 17
STEP = np.uint64(0x9E3779B97F4A7C15)
FOLD = np.uint64(0xC2B2AE3D27D4EB4F)


class WordFingerprints(dict):
    """Fingerprint of each word, remembered for the words seen most recently."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * FOLD
    return values ^ (values >> np.uint64(29))


def window_fingerprints(words: np.ndarray, width: int) -> np.ndarray:
    """One fingerprint per window of ``width`` consecutive word fingerprints."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, width):
        out = mixed(out + STEP) + words[k : k + n]
    return mixed(out)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct window fingerprints; the whole sequence is one if it is shorter."""
    return np.unique(window_fingerprints(words, min(width, len(words)))) if len(words) else words
