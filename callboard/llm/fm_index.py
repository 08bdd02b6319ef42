"""An FM-index over a sequence of symbols: finds many phrases at once.

The Burrows-Wheeler transform is kept as a wavelet matrix, whose bit counts
answer how often a symbol occurs before a row. Phrases are searched backwards,
all of them in step, and occurrences are located from sampled suffix positions.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n, step = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        changes = np.diff(key[order], prepend=key[order[0]]) != 0
        rank[order] = np.cumsum(changes)
        step *= 2
        if rank[order[-1]] == n - 1 or step >= n:
            return order


class FMIndex:
    """Index of a sequence of positive symbols; 0 is its own end mark."""

    def __init__(self, symbols: np.ndarray, sample: int = 16):
        text = np.append(symbols, 0)
        order = suffix_array(text)
        seq = text[order - 1]  # the Burrows-Wheeler transform
        self.n, self.size = len(text), int(text.max()) + 1
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.size))])
        self.kept = np.concatenate([[0], np.cumsum(order % sample == 0)])
        self.samples = order[order % sample == 0]
        self.levels = []
        for shift in range(max(1, (self.size - 1).bit_length()) - 1, -1, -1):
            bits = (seq >> shift) & 1
            self.levels.append((shift, int(len(seq) - bits.sum()), np.concatenate([[0], np.cumsum(bits)]).astype(np.int32)))
            seq = np.concatenate([seq[bits == 0], seq[bits == 1]])

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The first row of ``symbol``'s suffixes plus its count before ``row``."""
        start, at = np.zeros_like(row), row
        for shift, zeros, ones in self.levels:
            one = (symbol >> shift) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return self.before[symbol] + at - start

    def symbol_at(self, row: np.ndarray) -> np.ndarray:
        """The symbol that stands before each row's suffix."""
        symbol, at = np.zeros_like(row), row
        for shift, zeros, ones in self.levels:
            one = ones[at + 1] - ones[at] == 1
            symbol |= one.astype(symbol.dtype) << shift
            at = np.where(one, zeros + ones[at], at - ones[at])
        return symbol

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges [low, high) of the phrases, one a line of ``phrases``, padded at the end."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.n, np.int64)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((back <= lengths) & (low < high))
            symbol = phrases[live, lengths[live] - back]
            known = symbol < self.size
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live], high[live] = self.step(symbol, low[live]), self.step(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text positions of suffixes, walking back from each to the nearest sampled one."""
        found, walked = np.empty(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            hit = self.kept[rows + 1] > self.kept[rows]
            found[left[hit]] = self.samples[self.kept[rows[hit]]] + walked
            left, rows = left[~hit], rows[~hit]
            rows = self.step(self.symbol_at(rows), rows)
            walked += 1
        return found
