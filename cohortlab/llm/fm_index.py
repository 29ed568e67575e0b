"""An FM-index over integer symbols: count and locate many phrases at once with array operations."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order, by doubling the length compared."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(n - step, 0)] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank[order] = new
        if n == 0 or new[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Backward search over a text of symbols 1, 2, ...; 0 is reserved for the text's end."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        text = np.append(symbols, 0)
        order = suffix_array(text)
        last = text[order - 1]  # the symbol before each suffix
        self.size = len(text)
        self.bits = max(int(text.max()).bit_length(), 1)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=1 << self.bits))))
        self.last = last
        self.levels = []  # of the wavelet tree: ones before each place, number of zeros
        for level in range(self.bits - 1, -1, -1):
            bit = (last >> level) & 1
            ones = np.concatenate(([0], np.cumsum(bit)))
            self.levels.append((ones, self.size - int(ones[-1])))
            last = np.concatenate((last[bit == 0], last[bit == 1]))
        sampled = order % sample_every == 0
        self.sampled = sampled
        self.sample_rank = np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs among the first ``end`` last-column symbols."""
        begin = np.zeros_like(end)
        for level, (ones, zeros) in zip(range(self.bits - 1, -1, -1), self.levels):
            one = ((symbol >> level) & 1).astype(bool)
            begin = np.where(one, zeros + ones[begin], begin - ones[begin])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - begin

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges [low, high) of phrases of one length, given as rows of symbols."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        alive = np.flatnonzero((phrases < 1 << self.bits).all(axis=1))
        high[np.setdiff1d(np.arange(len(phrases)), alive)] = 0
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[alive, column]
            low[alive] = self.smaller[symbol] + self.rank(symbol, low[alive])
            high[alive] = self.smaller[symbol] + self.rank(symbol, high[alive])
            alive = alive[high[alive] > low[alive]]
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their place in the order: step back to a sample."""
        rows = rows.copy()
        steps = np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            at = rows[walking]
            symbol = self.last[at]
            rows[walking] = self.smaller[symbol] + self.rank(symbol, at)
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.samples[self.sample_rank[rows]] + steps
