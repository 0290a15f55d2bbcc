"""Counting quotient filters of word-id phrases: exact counters in little more than the bits
that tell the phrases apart.

A phrase of n word ids of ``bits`` bits each is one number.  An invertible permutation
spreads these numbers evenly, so that their leading bytes (the quotient) say where in a sorted filter
a phrase lies and need not be stored; the other bytes (the remainder) are kept in full, so no
two phrases are ever taken for one.  Filters are sorted, so filters of many shards merge by
adding the counts of equal entries.  A filter comes in pieces, one per leading byte; each
merge of up to 256 shards splits the pieces by one byte more, so a piece stays as small as at first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Multipliers of the permutation's four rounds: odd numbers with evenly mixed bits.
ROUNDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)

#: Word ids have at most so many bits.
MOST_BITS = 31

PIECE = pa.schema([("size", pa.int32()), ("prefix", pa.binary()), ("shard", pa.int64()), ("runs", pa.binary()),
                   ("remainders", pa.binary()), ("counts", pa.binary()), ("large", pa.list_(pa.int64()))])


class Permutation:
    """Packs phrases of ``size`` word ids and permutes them.

    A permuted phrase is two numbers, ``high`` with its first 64 bits and ``low`` with the
    rest, both filled up with zeros on the right.
    """

    def __init__(self, size: int, bits: int):
        self.size, self.bits = size, bits
        self.right = size // 2 * bits
        self.left = size * bits - self.right
        self.spare = 64 - self.left - self.right  # below zero: bits that go to the low number
        self.bytes = -(-size * bits // 8)

    def _round(self, of: np.ndarray, factor: int, width: int) -> np.ndarray:
        mixed = (of + np.uint64(1)) * np.uint64(factor)
        return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(factor) >> np.uint64(64 - width)

    def pack(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        halves = []
        for part in (words[:self.size - self.size // 2], words[self.size - self.size // 2:]):
            half = part[0].astype(np.uint64)
            for word in part[1:]:
                half = half << np.uint64(self.bits) | word
            halves.append(half)
        left, right = halves
        for k, factor in enumerate(ROUNDS):
            if k % 2:
                right = right ^ self._round(left, factor, self.right)
            else:
                left = left ^ self._round(right, factor, self.left)
        high = left << np.uint64(64 - self.left)
        if self.spare >= 0:
            return high | right << np.uint64(self.spare), np.zeros(len(high), np.uint64)
        return high | right >> np.uint64(-self.spare), right << np.uint64(64 + self.spare)

    def unpack(self, high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
        left, right = high >> np.uint64(64 - self.left), high << np.uint64(self.left)
        right = right >> np.uint64(64 - self.right)
        if self.spare < 0:
            right |= low >> np.uint64(64 + self.spare)
        for k, factor in reversed(list(enumerate(ROUNDS))):
            if k % 2:
                right = right ^ self._round(left, factor, self.right)
            else:
                left = left ^ self._round(right, factor, self.left)
        mask = np.uint64((1 << self.bits) - 1)
        take = lambda half, count: [half >> np.uint64(k * self.bits) & mask for k in reversed(range(count))]
        return take(left, self.size - self.size // 2) + take(right, self.size // 2)


def add_equal(high: np.ndarray, low: np.ndarray, counts: np.ndarray | None = None):
    """Sorted distinct entries and the sum of their counts (1 each, if none are given)."""
    order = np.argsort(high)
    if (low[order[1:]] != low[order[:-1]])[high[order[1:]] == high[order[:-1]]].any():
        order = np.lexsort((low, high))
    high, low = high[order], low[order]
    starts = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])][:len(high)])
    if counts is None:
        sums = np.diff(np.r_[starts, len(high)])
    else:
        sums = np.add.reduceat(counts[order], starts) if len(starts) else counts
    return high[starts], low[starts], sums


def write_pieces(form: Permutation, shard: int, high: np.ndarray, low: np.ndarray, counts: np.ndarray,
                 prefix: bytes = b"") -> Iterator[dict]:
    """The pieces of a sorted filter whose entries all begin with ``prefix``."""
    matrix = np.stack([high, low], axis=1).astype(">u8").view(np.uint8)
    depth = len(prefix)
    cuts = np.searchsorted(matrix[:, depth], np.arange(257))
    for first in np.flatnonzero(np.diff(cuts)).tolist():
        rows, own = matrix[cuts[first]:cuts[first + 1]], counts[cuts[first]:cuts[first + 1]]
        yield {"size": form.size, "prefix": prefix + bytes([first]), "shard": shard,
               "runs": np.bincount(rows[:, depth + 1], minlength=256).astype(np.uint32).tobytes(),
               "remainders": rows[:, depth + 2:form.bytes].tobytes(),
               "counts": np.minimum(own, 255).astype(np.uint8).tobytes(), "large": own[own >= 255].tolist()}


def read_piece(form: Permutation, piece: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of a piece and their counts."""
    counts = np.frombuffer(piece["counts"], np.uint8).astype(np.int64)
    counts[counts == 255] = piece["large"]
    depth = len(piece["prefix"])
    matrix = np.zeros((len(counts), 16), np.uint8)
    matrix[:, :depth] = np.frombuffer(piece["prefix"], np.uint8)
    matrix[:, depth] = np.repeat(np.arange(256), np.frombuffer(piece["runs"], np.uint32))
    rest = max(0, form.bytes - depth - 1)
    matrix[:, depth + 1:depth + 1 + rest] = np.frombuffer(piece["remainders"], np.uint8).reshape(-1, rest) if rest else 0
    high, low = matrix.view(">u8").astype(np.uint64).T
    return high, low, counts


def merge_pieces(form: Permutation, pieces: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One sorted filter of all entries of pieces with the same prefix."""
    return add_equal(*(np.concatenate(part) for part in zip(*(read_piece(form, p) for p in pieces))))
