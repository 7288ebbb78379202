"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Bytes of text that a task converts to Python objects at a time.
CHUNK_BYTES = 2 << 20


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy() + np.int64(1)
    return iter_run_slices((np.cumsum(lengths) - lengths) // chunk_bytes)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries) if end > start)


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order."""
    order = np.argsort(keys, kind="stable")
    return (
        (int(keys[order[run.start]]), order[run])
        for run in iter_run_slices(keys[order])
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def joined(arrays: Iterable[np.ndarray], dtype: type = np.int64) -> np.ndarray:
    """Concatenate the arrays, returning an empty array if there are none."""
    return np.concatenate([np.empty(0, dtype), *arrays])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mask_to_spans(mask: np.ndarray) -> np.ndarray:
    """Return a ``(start, end)`` row for each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def word_spans(text: bytes) -> np.ndarray:
    """Return a ``(start, end)`` row of byte offsets for each word in ``text.split()``."""
    byte_values = np.frombuffer(text, np.uint8)
    return mask_to_spans(
        (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    )


def pack_ints(values: np.ndarray) -> bytes:
    """Downcast, byte-shuffle and compress integers. The result is compact when most values are small."""
    values = values.astype(np.uint64)
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    byte_planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack_ints(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_ints``."""
    width = packed[0]
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    return np.stack(byte_planes, axis=1).view(f"<u{width}").ravel().astype(np.int64)


def delta_encode(values: np.ndarray) -> bytes:
    """Delta-encode and pack an ascending array of integers."""
    return pack_ints(np.diff(values, prepend=0))


def delta_decode(packed: bytes) -> np.ndarray:
    """Decode the output of ``delta_encode``."""
    return np.cumsum(unpack_ints(packed))
