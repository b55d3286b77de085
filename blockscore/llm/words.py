"""Words and shingles of a text as 64-bit hashes.

A word is a run of bytes other than space and the ASCII control characters
9 to 13, which is what ``bytes.split()`` yields on UTF-8 text.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (new array)."""
    x = x ^ (x >> np.uint64(32))
    x *= _ODD[3]
    x ^= x >> np.uint64(32)
    x *= _ODD[3]
    x ^= x >> np.uint64(32)
    return x


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, in order."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash per window of ``size`` consecutive words, in order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = mix64(total + hashes[k:k + n] + _ODD[k % 5])
    return total


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of the lower-cased text.

    Only A-Z are lower-cased. A text with fewer words has its whole sequence as
    its one shingle; one without words has none.
    """
    if not text:
        return np.empty(0, np.uint64)
    hashes = word_hashes(text.encode("utf-8", "surrogatepass").lower().split())
    if not len(hashes):
        return hashes
    return np.unique(window_hashes(hashes, min(size, len(hashes))))
