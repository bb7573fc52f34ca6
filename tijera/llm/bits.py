"""Bit sequences with rank directories."""

from __future__ import annotations

import numpy as np


class RankedBits:
    """A bit sequence with a rank directory: ones before any position in constant time."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words), np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1

    def stored(self) -> dict[str, bytes]:
        """Bits and directory as bytes, for a file."""
        return {"bits": self.words.tobytes(), "ranks": self.before.astype(np.uint32).tobytes()}

    @classmethod
    def restored(cls, bits: bytes, ranks: bytes) -> RankedBits:
        self = cls.__new__(cls)
        self.words, self.before = np.frombuffer(bits, np.uint64), np.frombuffer(ranks, np.uint32).astype(np.int64)
        return self
