"""Elias-Fano coding of rising integers, with batched successor search on the coded form."""

from __future__ import annotations

import mmap
import tempfile

import numpy as np


def mapped(array: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped scratch file that vanishes with its last user."""
    if not array.nbytes:
        return array
    with tempfile.TemporaryFile() as file:
        file.write(array.tobytes())
        file.flush()
        return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), array.dtype)


class EliasFano:
    """A non-decreasing sequence in about ``2 + log2(limit / n)`` bits a value.

    The low bits of each value are packed; the high bits are counted in unary, value ``i`` with
    high part ``h`` setting bit ``h + i``. Zeros before each 64-bit word are kept for searching.
    """

    def __init__(self, values: np.ndarray, limit: int):
        n = len(values)
        self.n = n
        self.low_bits = max(0, int(limit // max(n, 1)).bit_length() - 1)
        v = values.astype(np.uint64)
        high = (v >> np.uint64(self.low_bits)).astype(np.int64)
        words = (int(limit) >> self.low_bits) + n + 2
        bits = np.zeros(-(-words // 64) * 64, np.uint8)
        bits[high + np.arange(n)] = 1
        packed = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(packed).astype(np.int64)
        self.high = mapped(packed)
        self.zeros = mapped(np.concatenate(([0], np.cumsum(64 - ones))))
        width = self.low_bits
        kept = (v[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        flat = np.packbits(kept.astype(np.uint8).ravel(), bitorder="little")
        self.low = mapped(np.concatenate([flat, np.zeros(16, np.uint8)]))

    def _after_zero(self, k: np.ndarray) -> np.ndarray:
        """How many values have a high part below ``k``: ones before the k-th zero."""
        word = np.searchsorted(self.zeros, k, side="left") - 1
        word = np.maximum(word, 0)
        left = k - self.zeros[word]                 # zeros still to pass inside the word
        free = ~self.high[word]
        at = np.zeros(len(k), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            part = (free >> at.astype(np.uint64)) & np.uint64((1 << step) - 1)
            count = np.bitwise_count(part).astype(np.int64)
            skip = count < left
            left = left - count * skip
            at += step * skip
        return np.where(k > 0, word * 64 + at + 1 - k, 0)

    def _run_end(self, value: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """Values before the next zero from ``bit`` on, where ``value`` of them lie before it."""
        word, value = bit >> 6, value.copy()
        free = ~self.high[word] >> (bit & 63).astype(np.uint64)
        ones = np.bitwise_count((free & -free) - np.uint64(1)).astype(np.int64)
        ends = free != 0
        value += np.where(ends, ones, 64 - (bit & 63))
        left = np.flatnonzero(~ends)
        if len(left):       # the run goes on in the next word
            value[left] = self._run_end(value[left], (word[left] + 1) << 6)
        return value

    def _low(self, i: np.ndarray) -> np.ndarray:
        bit = i * self.low_bits
        byte = bit >> 3
        value = np.zeros(len(i), np.uint64)
        for k in range(6):
            value |= self.low[byte + k].astype(np.uint64) << np.uint64(8 * k)
        return (value >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def successor(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each ``x`` the place of the first value that is not below it, and whether that
        value is ``x``."""
        high = x >> self.low_bits
        low = self._after_zero(high)
        last = self._run_end(low, low + high)
        end = last.copy()
        wanted = (x & ((1 << self.low_bits) - 1)).astype(np.uint64)
        while True:
            open_ = np.flatnonzero(low < end)
            if not len(open_):
                return low, (low < last) & (self._low(low) == wanted)
            middle = (low[open_] + end[open_]) >> 1
            less = self._low(middle) < wanted[open_]
            low[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """Values at places, found through the ones before them."""
        ones = np.arange(len(self.zeros)) * 64 - self.zeros
        word = np.searchsorted(ones, i, side="right") - 1
        left = i - ones[word]
        bits, at = self.high[word], np.zeros(len(i), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            part = (bits >> at.astype(np.uint64)) & np.uint64((1 << step) - 1)
            count = np.bitwise_count(part).astype(np.int64)
            skip = count <= left
            left = left - count * skip
            at += step * skip
        return ((word * 64 + at - i) << self.low_bits) + self._low(i).astype(np.int64)
