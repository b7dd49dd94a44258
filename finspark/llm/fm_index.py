"""Compressed full-text index over word numbers, searched for many strings at once."""

from __future__ import annotations

import numpy as np


def _suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Start places of all suffixes, ordered by at least their first ``length`` symbols."""
    rank, known = text.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-known] = rank[known:] + 1
        key = rank * (len(text) + 2) + after
        order = np.argsort(key, kind="stable")
        known *= 2
        if known >= length:
            return order
        key = key[order]
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if rank[order[-1]] == len(text) - 1 or known >= len(text):
            return order


class FMIndex:
    """Burrows-Wheeler transform of a text in a wavelet tree of bit vectors.

    ``text`` holds numbers from 0 to below ``symbols``.  Level by level, the
    tree keeps one bit of each symbol, with the zeros of a level placed before
    its ones.  ``extend`` prepends a symbol to strings that are given as ranges
    of suffixes; strings of up to ``length`` symbols are counted exactly.
    """

    def __init__(self, text: np.ndarray, symbols: int, length: int):
        self.size = len(text)
        rows = text[_suffix_order(text, length) - 1]
        self.shifts = range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1)
        self.levels = []
        for shift in self.shifts:
            bits = (rows >> shift & 1).astype(np.uint8)
            padded = np.zeros((self.size // 64 + 1) * 64, np.uint8)
            padded[: self.size] = bits
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            zeros = self.size - int(bits.sum())
            self.levels.append((words, before, zeros))
            rows = np.concatenate([rows[bits == 0], rows[bits == 1]])
        every = np.arange(symbols)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))[:-1]])
        self.first -= self._descend(every, np.zeros(symbols, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, (words, before, zeros) in zip(self.shifts, self.levels):
            word = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & mask)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the strings with ``symbol`` put in front."""
        both = self._descend(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        first = self.first[symbol]
        return both[: len(low)] + first, both[len(low):] + first


def repeated_spans(index: FMIndex, text: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                   window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of at least ``window`` symbols that occur twice or more in the index.

    Streams the strings ``text[start:end]`` against the index side by side,
    each from a chosen end backwards while it still occurs twice.  A string's
    whole rest is tried first, then its next window: if that fails, every
    window up to the break is settled; otherwise halving finds how far the
    repeat goes.  Returns string numbers, span starts and span ends, covering
    exactly the repeated windows.
    """
    lane = np.flatnonzero(ends - starts >= window)
    stop = ends[lane]
    left, good, bad = starts[lane].copy(), starts[lane].copy(), stop + 1
    end, at = stop.copy(), stop.copy()
    low, high = np.zeros(len(lane), np.int64), np.full(len(lane), index.size)
    found: list[tuple] = []
    while len(lane):
        low, high = index.extend(text[at - 1], low, high)
        twice = high - low >= 2
        at -= twice
        over = ~twice | (at == left)
        if not over.any():
            continue
        held, failed = over & twice, over & ~twice
        one = end - left == window
        good[held], bad[failed] = end[held], end[failed]
        skip = failed & one
        done = over & ~skip & (good > left) & (bad - good <= 1)
        done |= held & (end == stop)
        found.append((lane[done], left[done], good[done]))
        left[skip], left[done] = at[skip], good[done] - window + 1
        fresh = skip | done
        good[fresh], bad[fresh] = left[fresh], stop[fresh] + 1
        end[over] = np.where(fresh, stop, np.where(good > left, (good + bad) // 2, left + window))[over]
        at[over], low[over], high[over] = end[over], 0, index.size
        live = stop - left >= window
        if not live.all():
            lane, stop, left, good, bad, end, at, low, high = (
                x[live] for x in (lane, stop, left, good, bad, end, at, low, high))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
