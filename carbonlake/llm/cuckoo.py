"""A cuckoo filter over 128-bit keys, in one numpy array."""

from __future__ import annotations

import numpy as np

SLOTS = 4            # marks in a bucket
MOST_MOVES = 500


class Full(Exception):
    """No place is left for another key."""


class CuckooFilter:
    """Says of a key that it is surely not, or probably, in the set.

    A key is kept as a 16-bit mark in one of two buckets. The second bucket
    follows from the first and the mark, so marks can be moved, and a key that
    was added can be taken out again.
    """

    def __init__(self, marks: np.ndarray):
        self.marks = marks

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        buckets = 1 << max(4, int(n / SLOTS / 0.8).bit_length())
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, raw: bytes) -> CuckooFilter:
        return cls(np.frombuffer(raw, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.marks.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """keys: n x 2 unsigned 64-bit."""
        mark = (keys[:, 1] >> np.uint64(48)).astype(np.uint16)
        mark[mark == 0] = 1
        first = (keys[:, 0] & np.uint64(len(self.marks) - 1)).astype(np.int64)
        return mark, first, self._other(first, mark)

    def _other(self, bucket, mark):
        return bucket ^ ((np.asarray(mark, np.int64) * 0x5BD1E995) & (len(self.marks) - 1))

    def has(self, keys: np.ndarray) -> np.ndarray:
        mark, a, b = self._places(keys)
        return ((self.marks[a] == mark[:, None]) | (self.marks[b] == mark[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        for mark, a, b in zip(*self._places(keys)):
            for bucket in (a, b):
                free = np.nonzero(self.marks[bucket] == 0)[0]
                if len(free):
                    self.marks[bucket, free[0]] = mark
                    break
            else:
                self._move(int(a), mark)

    def _move(self, bucket: int, mark) -> None:
        for turn in range(MOST_MOVES):
            slot = turn % SLOTS
            mark, self.marks[bucket, slot] = self.marks[bucket, slot], mark
            bucket = int(self._other(bucket, mark))
            free = np.nonzero(self.marks[bucket] == 0)[0]
            if len(free):
                self.marks[bucket, free[0]] = mark
                return
        raise Full

    def remove(self, keys: np.ndarray) -> None:
        """Only for keys that were added."""
        for mark, a, b in zip(*self._places(keys)):
            for bucket in (a, b):
                held = np.nonzero(self.marks[bucket] == mark)[0]
                if len(held):
                    self.marks[bucket, held[0]] = 0
                    break
