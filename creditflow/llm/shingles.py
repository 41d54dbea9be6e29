"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of a UTF-8 text's runs of ``words`` words.

    Words are separated by ASCII white space, and A to Z count as lower case. A text
    with fewer words is one shingle, and one without words has none.
    """
    split = text.lower().split()  # bytes: ASCII letters and white space only
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    size = min(words, len(hashed))
    if not size:
        return hashed
    mixed = np.full(len(hashed) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashed[i:len(hashed) - size + 1 + i]) * _FACTOR
        mixed ^= mixed >> _SHIFT
    return np.unique(mixed)
