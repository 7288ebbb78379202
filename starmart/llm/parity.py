"""Parity sketches of shingle sets, and the bounds that a Jaccard threshold implies for them.

Hashes are XORed into a sketch, so shingles common to two sets cancel out, and each shingle in only one
of them changes one position. The Hamming distance between two sketches is therefore at most the size
of the sets' symmetric difference. Each set has two kinds of sketch: 64-bit segments used as join keys,
and a compact bit sketch used to filter candidate pairs.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import distinct
from starmart.llm.hashing import WindowHasher, scale_to_range, mix64

# Ratio between the upper bounds of consecutive size bands; roughly minimises the keys per set.
_BAND_GROWTH = 1.5

# Segments beyond the pigeonhole minimum let a set exclude its most frequent keys from the join.
_SEGMENT_COUNT_FACTOR = 1.25
_EXTRA_SEGMENTS = 3

_BITS_PER_SHINGLE = 4


class SegmentSketch(NamedTuple):
    """A set's sketch in one size band: a key per segment, and how many keys may differ in a similar set."""

    keys: np.ndarray
    may_differ: int

    def join_keys(self, counts: np.ndarray) -> np.ndarray:
        """Return enough join keys to match every similar set, given upper bounds on their corpus counts.

        This is prefix filtering: at least one of any ``may_differ + 1`` segments must match. If every
        set selects its rarest keys, both sets of a similar pair select their rarest shared key. Keys
        counted only once cannot match another set and are dropped.
        """
        rarest = np.lexsort((self.keys, counts))[: self.may_differ + 1]
        return self.keys[rarest[counts[rarest] > 1]]


class JaccardSimilarity:
    """Test for Jaccard similarity of at least ``threshold`` over shingles of ``width`` whitespace-separated words."""

    def __init__(self, width: int, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold lies above 0 and at most at 1")
        self._hasher = WindowHasher(width)
        self._shared, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self._band_ends = [1]
        while self._band_ends[-1] < 2**31:
            self._band_ends.append(math.ceil(self._band_ends[-1] * _BAND_GROWTH))

    def holds(self, text: bytes, other: bytes) -> bool:
        """Return whether two non-blank texts meet the threshold, comparing exact shingles rather than hashes."""
        left = self._shingles(text)
        right = self._shingles(other)
        overlap = len(left & right)
        return (
            overlap * self._whole >= (len(left) + len(right) - overlap) * self._shared
        )

    def hashed_set(self, text: bytes) -> np.ndarray:
        """Return the hashes of a text's distinct shingles in ascending order."""
        return distinct(self._hasher.shingles(text.lower().split()))

    def segments(self, hashes: np.ndarray) -> list[SegmentSketch]:
        """Return the set's sketch for each size band that could contain the smaller set of a similar pair."""
        size = len(hashes)
        if not size:
            return []
        min_match_size = -(-size * self._shared // self._whole)
        bands = range(
            bisect_left(self._band_ends, min_match_size),
            bisect_left(self._band_ends, size) + 1,
        )
        return [self._segments_in(band, hashes) for band in bands]

    def keys_per_shingle(self) -> float:
        """Estimate the number of segment keys per shingle in a corpus."""
        return 2 * _SEGMENT_COUNT_FACTOR * max(self._whole / self._shared - 1, 0.01)

    def may_hold(
        self,
        size: int,
        bits: np.ndarray,
        other_sizes: np.ndarray,
        other_bits: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidates that could be similar to a set, based on sizes and folded bit sketches."""
        hamming_distance = np.bitwise_count(other_bits ^ bits).sum(
            axis=1, dtype=np.int64
        )
        min_difference = np.maximum(hamming_distance, abs(other_sizes - size))
        return min_difference * (self._whole + self._shared) <= (other_sizes + size) * (
            self._whole - self._shared
        )

    def _segments_in(self, band: int, hashes: np.ndarray) -> SegmentSketch:
        band_end = self._band_ends[band]
        num_segments = (
            math.ceil((self._most_difference(band_end) + 1) * _SEGMENT_COUNT_FACTOR)
            + _EXTRA_SEGMENTS
        )
        # Seed each segment with a distinct value, so that equal keys imply the same band and segment.
        keys = mix64(np.arange(num_segments, dtype=np.uint64), band)
        np.bitwise_xor.at(keys, scale_to_range(hashes, num_segments), hashes)
        return SegmentSketch(keys, self._most_difference(min(len(hashes), band_end)))

    def _most_difference(self, size: int) -> int:
        return size * (self._whole - self._shared) // self._shared

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self._hasher.width, len(words)))
                )
            )
        )


def bit_sketch(hashes: np.ndarray) -> bytes:
    """Return one parity bit per hash bucket, using a few buckets per shingle rounded up to a power of two."""
    num_bits = max(1 << (_BITS_PER_SHINGLE * len(hashes) - 1).bit_length(), 64)
    return np.packbits(
        np.bincount((hashes % num_bits).view(np.int64), minlength=num_bits) & 1
    ).tobytes()


def fold_sketches(sketches: Sequence[bytes], num_bytes: int) -> np.ndarray:
    """XOR-fold bit sketches into rows of ``num_bytes`` bytes, equivalent to building them at that width."""
    chunked_sketches = (
        np.frombuffer(sketch, np.uint64).reshape(-1, num_bytes // 8)
        for sketch in sketches
    )
    return np.stack([np.bitwise_xor.reduce(chunks) for chunks in chunked_sketches])
