"""Elias-Fano encoding of a non-decreasing sequence, with select for random access.

``n`` values bounded by ``u`` take about ``2 + log2(u / n)`` bits each. The low bits are packed at a
fixed width. The high bits are unary-coded in a bit vector, so value ``i`` is found by selecting the
``i``-th set bit. The search starts from the 32-bit positions sampled at every 256th set bit.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_INTERVAL = 256

# Value count, low bits per value, and lengths of the low and high bit arrays in 64-bit words.
_HEADER = "<IIII"
_ONE = np.uint64(1)


@dataclass(frozen=True)
class EliasFano:
    size: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of fewer than 2 ** 30 unsigned 64-bit values."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must not decrease")
        size = len(values)
        width = max((int(values[-1]) // size).bit_length() - 1, 0) if size else 0

        low_bits = np.empty((size, width), bool)
        for bit in range(width):
            low_bits[:, bit] = (values >> np.uint64(bit)) & _ONE
        set_positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(size)
        high_bits = np.zeros(set_positions[-1] + 1 if size else 0, bool)
        high_bits[set_positions] = True
        samples = set_positions[::SAMPLE_INTERVAL].astype("<u4")
        return cls(size, width, _words(low_bits.ravel()), _words(high_bits), samples)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at the given indices without decoding the rest of the sequence."""
        ranks = np.asarray(ranks, np.int64)
        if np.any((ranks < 0) | (ranks >= self.size)):
            raise IndexError("no such place in the sequence")
        high = (self._select_ones(ranks) - ranks).astype(np.uint64)
        return (high << np.uint64(self.low_width)) | self._low_bits(ranks)

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER, self.size, self.low_width, len(self.low), len(self.high)
        )
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes, offset: int = 0) -> tuple[EliasFano, int]:
        """Deserialize the sequence at ``offset`` and return it with its end offset."""
        size, width, low_words, high_words = struct.unpack_from(_HEADER, data, offset)
        offset += struct.calcsize(_HEADER)
        words = np.frombuffer(data, "<u8", low_words + high_words, offset)
        samples = np.frombuffer(
            data, "<u4", -(-size // SAMPLE_INTERVAL), offset + words.nbytes
        )
        sequence = cls(size, width, words[:low_words], words[low_words:], samples)
        return sequence, offset + words.nbytes + samples.nbytes

    def _select_ones(self, ranks: np.ndarray) -> np.ndarray:
        word_idx, offset = np.divmod(
            self.samples[ranks // SAMPLE_INTERVAL].astype(np.int64), 64
        )
        words = (
            self.high[word_idx] >> offset.astype(np.uint64) << offset.astype(np.uint64)
        )
        to_skip = ranks % SAMPLE_INTERVAL
        pending = np.flatnonzero(to_skip >= np.bitwise_count(words))
        while len(pending):
            to_skip[pending] -= np.bitwise_count(words[pending])
            word_idx[pending] += 1
            words[pending] = self.high[word_idx[pending]]
            pending = pending[to_skip[pending] >= np.bitwise_count(words[pending])]

        positions = word_idx * 64
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(words & np.uint64((1 << half_width) - 1))
            in_upper_half = to_skip >= lower_popcount
            to_skip -= lower_popcount * in_upper_half
            positions += half_width * in_upper_half
            words = np.where(in_upper_half, words >> np.uint64(half_width), words)
        return positions

    def _low_bits(self, ranks: np.ndarray) -> np.ndarray:
        if not self.low_width:
            return np.zeros(len(ranks), np.uint64)
        word_idx, offset = np.divmod(ranks * self.low_width, 64)
        offset = offset.astype(np.uint64)
        next_words = self.low[np.minimum(word_idx + 1, len(self.low) - 1)]
        bits = (self.low[word_idx] >> offset) | (
            next_words << _ONE << (np.uint64(63) - offset)
        )
        return bits & np.uint64((1 << self.low_width) - 1)


def _words(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.concatenate([packed, np.zeros(-len(packed) % 8, np.uint8)]).view("<u8")
