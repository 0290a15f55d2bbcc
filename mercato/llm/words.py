"""Words of a text as bytes, their hashes, and hashes of word windows."""

from __future__ import annotations

from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

#: Odd multiplier of the polynomial hash, and the two of the final mixing step.
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def split_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, in UTF-8; a null text has none."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(documents: list[list[bytes]]) -> np.ndarray:
    """64-bit hashes of the words of all documents, one after the other."""
    total = sum(map(len, documents))
    return np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(documents)), np.uint64, total)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes modulo 2^64 of every window of ``width`` words, mixed at the end
    so that the high bits are as even as the low ones."""
    count = max(0, len(words) - width + 1)
    out = np.zeros(count, np.uint64)
    for k in range(width if count else 0):
        out *= BASE
        out += words[k:k + count]
    for factor in MIX:
        out ^= out >> np.uint64(33)
        out *= factor
    return out ^ (out >> np.uint64(33))


#: Everything in ASCII but letters and digits separates plain words.
_TO_BLANK = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, in UTF-8 with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_TO_BLANK).split()
