"""64-bit hashes of integers and word n-grams, deterministic across processes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded, bijective mixing function to unsigned 64-bit integers, using the SplitMix64 constants."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def scale_to_range(hashes: np.ndarray, limit: int) -> np.ndarray:
    """Map hashes uniformly to ``[0, limit)``, preserving order. ``limit`` must be at most 2**32."""
    return ((hashes >> 32) * np.uint64(limit) >> 32).view(np.int64)


class WindowHasher:
    """Hashes every sliding window of ``width`` consecutive words."""

    def __init__(self, width: int):
        if width < 1:
            raise ValueError("a window has at least one word")
        self.width = width
        self._factors = mix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)

    def windows(self, words: Sequence[bytes]) -> np.ndarray:
        """Return one hash per window, or an empty array if there are fewer than ``width`` words."""
        return self.shingles(words if len(words) >= self.width else [])

    def shingles(self, words: Sequence[bytes]) -> np.ndarray:
        """Like ``windows``, but treat a non-empty input shorter than ``width`` as a single window."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        return np.correlate(hashes, self._factors[: len(words)]) if words else hashes
