"""A wavelet matrix that is queried in its compressed form.

Symbols are assigned codes by descending frequency. Bit plane 0 holds each code's most significant bit; the
sequence is then stably sorted by that bit, plane 1 holds the next bit, and so on. Planes are compressed
in blocks, with a cumulative popcount before each, so a rank or select decompresses one block per plane.

Binary layout (little-endian): length and alphabet size (u64 each); the alphabet (u32); per plane, the
popcount before each block and in total (u32); the block offsets and final end offset (u64); the blocks.
"""

from __future__ import annotations

import numpy as np
import zstandard

from starmart.llm.arrays import lengths_to_offsets, groups, joined

BLOCK_BITS = 1 << 16


class BufferReader:
    """Reads consecutive arrays from a byte buffer without copying."""

    def __init__(self, data: bytes | memoryview):
        self.rest = memoryview(data)

    def take(self, dtype: str, count: int) -> np.ndarray:
        values = np.frombuffer(self.rest, dtype, count)
        self.rest = self.rest[values.nbytes :]
        return values


def encode_matrix(symbols: np.ndarray) -> bytes:
    """Serialise a sequence of fewer than 2**32 token ids as a compressed wavelet matrix."""
    counts = np.zeros(int(symbols.max(initial=0)) + 1, np.int64)
    np.add.at(counts, symbols, 1)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    codes = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
    codes[alphabet] = np.arange(len(alphabet))
    sequence = codes[symbols]
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    block_ranks, blocks = [], []
    for shift in reversed(range(_planes(len(alphabet)))):
        zero_parts, one_parts = [], []
        for start in range(0, len(sequence), BLOCK_BITS):
            block = sequence[start : start + BLOCK_BITS]
            bits = (block & (1 << shift)) != 0
            blocks.append(compressor.compress(np.packbits(bits)))
            zero_parts.append(block.compress(~bits))
            one_parts.append(block.compress(bits))
        block_ranks.append(lengths_to_offsets([len(part) for part in one_parts]))
        sequence = joined(zero_parts + one_parts, sequence.dtype)
    header = np.array([len(symbols), len(alphabet)], "<u8")
    offsets = lengths_to_offsets([len(block) for block in blocks]).astype("<u8")
    return b"".join(
        [
            header,
            alphabet.astype("<u4"),
            joined(block_ranks).astype("<u4"),
            offsets,
            *blocks,
        ]
    )


class WaveletMatrix:
    """Read-only view of a sequence serialised by ``encode_matrix``. The buffer may be a memory-mapped file."""

    def __init__(self, data: bytes | memoryview):
        reader = BufferReader(data)
        self._length, alphabet_size = reader.take("<u8", 2).tolist()
        self._planes, self._blocks = _planes(alphabet_size), -(
            -self._length // BLOCK_BITS
        )
        self._alphabet = reader.take("<u4", alphabet_size)
        self._ones = (
            reader.take("<u4", self._planes * (self._blocks + 1))
            .reshape(self._planes, -1)
            .astype(np.int64)
        )
        self._offsets = reader.take("<u8", self._planes * self._blocks + 1)
        self._data = reader.rest
        self._zeros = self._length - self._ones[:, -1]
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return self._length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        if (
            len(positions)
            and not 0 <= positions.min() <= positions.max() < self._length
        ):
            raise IndexError(f"positions lie from 0 to below {self._length}")
        codes = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            ranks, next_ranks = np.split(
                self._rank(plane, np.concatenate([positions, positions + 1])), 2
            )
            codes = 2 * codes + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
        return self._alphabet[codes]

    def count(self, symbol: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``symbol`` in ``[start, end)``."""
        return len(
            self._descend(symbol, start, self._length if end is None else end)[1]
        )

    def find(self, symbol: int) -> np.ndarray:
        """Return the positions of ``symbol`` in ascending order."""
        bits, leaf_range = self._descend(symbol, 0, self._length)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for plane, bit in reversed(list(enumerate(bits))):
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable sorts, from the last plane to the first."""
        codes = np.zeros(self._length, np.min_scalar_type(len(self._alphabet)))
        for shift, plane in enumerate(reversed(range(self._planes))):
            codes[self._zeros[plane] :] |= 1 << shift
            unsorted = np.empty_like(codes)
            for block, block_rank in enumerate(self._ones[plane, :-1]):
                bits = self._bits(plane, block)
                start = block * BLOCK_BITS
                for offset, mask in (
                    (start - block_rank, ~bits),
                    (self._zeros[plane] + block_rank, bits),
                ):
                    indices = np.flatnonzero(mask)
                    unsorted[start:][indices] = codes[offset : offset + len(indices)]
            codes = unsorted
        return self._alphabet[codes]

    def _descend(self, symbol: int, start: int, end: int) -> tuple[list[int], range]:
        """Return the bits of a symbol's code and the index range of its occurrences after the final sort."""
        code = np.flatnonzero(self._alphabet == symbol)
        if not len(code):
            return [], range(0)
        bits = [int(code[0]) >> shift & 1 for shift in reversed(range(self._planes))]
        bounds = np.array([start, end]).clip(0, self._length)
        for plane, bit in enumerate(bits):
            ranks = self._rank(plane, bounds)
            bounds = self._zeros[plane] + ranks if bit else bounds - ranks
        return bits, range(*bounds)

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        ranks = np.empty(len(positions), np.int64)
        for block, indices in groups(
            np.minimum(positions // BLOCK_BITS, self._blocks - 1)
        ):
            local_ranks = lengths_to_offsets(self._bits(plane, block))
            ranks[indices] = (
                self._ones[plane, block]
                + local_ranks[positions[indices] - block * BLOCK_BITS]
            )
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones[plane, :-1]
            if bit
            else np.arange(self._blocks) * BLOCK_BITS - self._ones[plane, :-1]
        )
        positions = np.empty(len(ranks), np.int64)
        for block, indices in groups(
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ):
            local_positions = np.flatnonzero(self._bits(plane, block) == bit)
            positions[indices] = (
                block * BLOCK_BITS
                + local_positions[ranks[indices] - block_ranks[block]]
            )
        return positions

    def _bits(self, plane: int, block: int) -> np.ndarray:
        index = plane * self._blocks + block
        packed = self._decompressor.decompress(
            self._data[self._offsets[index] : self._offsets[index + 1]]
        )
        n_bits = min(BLOCK_BITS, self._length - block * BLOCK_BITS)
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=n_bits).view(bool)


def _planes(alphabet_size: int) -> int:
    return max(alphabet_size - 1, 1).bit_length()
