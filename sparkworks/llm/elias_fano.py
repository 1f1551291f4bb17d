"""Elias-Fano coding of non-decreasing integers.

``n`` values below ``u`` take about ``2 + log2(u / n)`` bits each.  The low
bits are packed as they are; the high parts are written in unary as a bit
string.  The position of every 256th one is kept as a 32-bit sample, so one
value is read without decoding the rest.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<qQQB")
_STEP = 256
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


class EliasFano:
    """``values[0] <= values[1] <= ...`` as signed 64-bit integers."""

    def __init__(self, base: int, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.base, self.n, self.low_bits = base, n, low_bits
        self._low, self._high, self._samples = low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        if not n:
            return cls(0, 0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8), np.zeros(0, np.uint32))
        if (values[1:] < values[:-1]).any():
            raise ValueError("values must not decrease")
        base = int(values[0])
        gaps = values.astype(np.uint64) - np.uint64(base % 2**64)
        low_bits = max(0, (int(gaps[-1]) // n).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (gaps >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1, np.uint8)
        bits[ones] = 1
        return cls(base, n, low_bits, low, np.packbits(bits, bitorder="little"), ones[::_STEP].astype(np.uint32))

    def __len__(self) -> int:
        return self.n

    def _low_of(self, i: int) -> int:
        first = i * self.low_bits
        piece = self._low[first // 8: (first + self.low_bits + 7) // 8].tobytes()
        return (int.from_bytes(piece, "little") >> first % 8) & ((1 << self.low_bits) - 1)

    def select(self, i: int) -> int:
        """Value number ``i``, found from the nearest sample."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        start, left = int(self._samples[i // _STEP]), i % _STEP
        at = start // 8
        left += int(_ONES[self._high[at] & ((1 << start % 8) - 1)])
        while left >= (ones := int(_ONES[self._high[at]])):
            left -= ones
            at += 1
        bit = np.flatnonzero(np.unpackbits(self._high[at: at + 1], bitorder="little"))[left]
        return self.base + (((at * 8 + int(bit) - i) << self.low_bits) | self._low_of(i))

    def values(self) -> np.ndarray:
        """All values at once."""
        if not self.n:
            return np.zeros(0, np.int64)
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        high = (ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits)
        bits = np.unpackbits(self._low, bitorder="little", count=self.n * self.low_bits)
        low = bits.reshape(self.n, self.low_bits).astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)
        return (high + low.sum(axis=1, dtype=np.uint64) + np.uint64(self.base % 2**64)).astype(np.int64)

    def to_bytes(self) -> bytes:
        return (_HEADER.pack(self.base, self.n, len(self._high), self.low_bits)
                + self._low.tobytes() + self._high.tobytes() + self._samples.tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        base, n, n_high, low_bits = _HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        n_low = (n * low_bits + 7) // 8
        samples = body[n_low + n_high: n_low + n_high + 4 * -(-n // _STEP)]
        return cls(base, n, low_bits, body[:n_low], body[n_low: n_low + n_high], samples.view(np.uint32)
                   if samples.ctypes.data % 4 == 0 else np.frombuffer(samples.tobytes(), np.uint32))
