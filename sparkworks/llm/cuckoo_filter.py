"""Approximate set of 64-bit keys that supports deletion.

Each key leaves a 16-bit mark in one of two buckets of four.  A present key is
always found; an absent one is taken for present about once in 8,000 lookups.
"""

from __future__ import annotations

from array import array

SLOTS = 4
MOVES = 500     # evictions before the filter counts as full


class CuckooFilter:
    def __init__(self, buckets: int = 64, marks: bytes | None = None):
        """``buckets`` is a power of two; ``marks`` restores a stored filter."""
        self._marks = array("H", marks if marks is not None else bytes(2 * SLOTS * buckets))
        self._mask = len(self._marks) // SLOTS - 1

    @property
    def buckets(self) -> int:
        return self._mask + 1

    def to_bytes(self) -> bytes:
        return self._marks.tobytes()

    def _other(self, bucket: int, mark: int) -> int:
        # The same step leads back, so a mark can move without its key.
        return bucket ^ (mark * 0x5BD1E995 >> 7 & self._mask)

    def _places(self, key: int) -> tuple[int, int, int]:
        mark, bucket = key >> 48 & 0xFFFF or 1, key & self._mask
        return mark, bucket, self._other(bucket, mark)

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        for at in range(SLOTS * bucket, SLOTS * bucket + SLOTS):
            if self._marks[at] == old:
                self._marks[at] = new
                return True
        return False

    def __contains__(self, key: int) -> bool:
        mark, a, b = self._places(key)
        return mark in self._marks[SLOTS * a: SLOTS * a + SLOTS] or mark in self._marks[SLOTS * b: SLOTS * b + SLOTS]

    def add(self, key: int) -> bool:
        """False if the filter is full.  It has then lost a mark and must be
        built anew, larger, from the keys."""
        mark, bucket, other = self._places(key)
        if self._swap(bucket, 0, mark) or self._swap(other, 0, mark):
            return True
        for move in range(MOVES):
            at = SLOTS * other + move % SLOTS
            mark, self._marks[at] = self._marks[at], mark
            other = self._other(other, mark)
            if self._swap(other, 0, mark):
                return True
        return False

    def remove(self, key: int) -> None:
        """Take out a key that was added."""
        mark, a, b = self._places(key)
        if not self._swap(a, mark, 0):
            self._swap(b, mark, 0)
