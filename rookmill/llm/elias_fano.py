"""Elias-Fano encoding of non-decreasing integer sequences (Elias, JACM 1974).

Each value takes about ``2 + log2(mean gap)`` bits. The low bits are packed contiguously. The high
bits of value ``i``, plus ``i``, give the position of the ``i``-th set bit in a bit vector. The
position of every ``SAMPLE_RATE``-th set bit is stored, so a select query scans forward from the
preceding sample.
"""

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_RATE = 256
# Header fields: value count, bit vector size in bytes, and low bits per value.
HEADER_FORMAT = "<IIB"


@dataclass(frozen=True)
class EliasFano:
    size: int
    low_bits: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode up to a billion unsigned 64-bit values."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not decrease")
        mean_gap = int(values.max(initial=0)) // max(len(values), 1)
        low_bits = max(mean_gap.bit_length() - 1, 0)
        lows = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & 1
        bit_positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        highs = np.zeros(bit_positions.max(initial=0) + 1, bool)
        highs[bit_positions] = True
        samples = bit_positions[::SAMPLE_RATE].astype("<u4")
        return cls(
            len(values),
            low_bits,
            samples,
            _pack_bits(lows.astype(bool)),
            _pack_bits(highs),
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(HEADER_FORMAT, self.size, len(self.highs), self.low_bits)
        return (
            header + self.samples.tobytes() + self.lows.tobytes() + self.highs.tobytes()
        )

    @classmethod
    def read(cls, stream) -> "EliasFano":
        """Deserialise the output of ``to_bytes`` from the current position of a binary stream."""
        size, high_bytes, low_bits = struct.unpack(
            HEADER_FORMAT, stream.read(struct.calcsize(HEADER_FORMAT))
        )
        samples = np.frombuffer(stream.read(4 * -(-size // SAMPLE_RATE)), "<u4")
        lows = np.frombuffer(stream.read(-(-size * low_bits // 8)), np.uint8)
        return cls(
            size,
            low_bits,
            samples,
            lows,
            np.frombuffer(stream.read(high_bytes), np.uint8),
        )

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, index: int) -> int:
        return int(self.between(index, index + 1)[0])

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``[start, stop)`` without decoding the whole sequence."""
        if not 0 <= start <= stop <= self.size:
            raise IndexError(f"{start} to {stop} is outside a list of {self.size}")
        if start == stop:
            return np.zeros(0, np.uint64)
        highs = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        bits = _unpack_bits(self.lows, start * self.low_bits, stop * self.low_bits)
        shifts = np.arange(self.low_bits, dtype=np.uint64)
        lows = (bits.reshape(stop - start, self.low_bits) << shifts).sum(
            axis=1, dtype=np.uint64
        )
        return highs << self.low_bits | lows

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of the set bits with ranks in ``[start, stop)``."""
        start_sample, offset = divmod(start, SAMPLE_RATE)
        end_sample = -(-stop // SAMPLE_RATE)
        start_bit = int(self.samples[start_sample])
        end_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        bit_positions = start_bit + np.flatnonzero(
            _unpack_bits(self.highs, start_bit, end_bit)
        )
        return bit_positions[offset : offset + stop - start]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(packed: np.ndarray, start_bit: int, end_bit: int) -> np.ndarray:
    bits = np.unpackbits(packed[start_bit // 8 : -(-end_bit // 8)], bitorder="little")
    return bits[start_bit % 8 : start_bit % 8 + end_bit - start_bit]
