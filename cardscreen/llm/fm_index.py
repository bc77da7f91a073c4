"""An FM-index over sequences of word numbers, searched many phrases at a time."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


class WaveletMatrix:
    """Rank queries: how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.shifts = range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1)
        self.levels = []
        for shift in self.shifts:
            ones = (symbols >> shift) & 1 == 1
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for shift, (before, zeros) in zip(self.shifts, self.levels):
            one = (symbol >> shift) & 1 == 1
            position = np.where(one, zeros + before[position], position - before[position])
            start = np.where(one, zeros + before[start], start - before[start])
        return position - start


class FMIndex:
    """Finds phrases in a text of symbols 1..n_symbols-1, cut into parts by zeros.

    The text must end in a zero. Phrases hold no zeros, so each zero can count
    as smaller than all words and different from all other zeros: suffixes then
    differ within their part, which keeps the sorting short.
    """

    def __init__(self, text: np.ndarray, n_symbols: int):
        n, ends = len(text), text == 0
        rank = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + int(ends.sum()))
        order, step = np.argsort(rank, kind="stable"), 1
        while True:
            ranked = rank[order]
            rank[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
            if rank[order[-1]] == n - 1:
                break
            follow = np.zeros(n, np.int64)
            follow[:n - step] = rank[step:] + 1
            rank = rank * (n + 1) + follow
            order, step = np.argsort(rank, kind="stable"), 2 * step
        previous = text[order - 1]
        self.last = previous
        self.first_row = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        self.occurrences = WaveletMatrix(previous, n_symbols)
        sampled = (order % SAMPLE_EVERY == 0) | (previous == 0)
        self.sample_number = np.where(sampled, np.cumsum(sampled) - 1, -1)
        self.samples = order[sampled]

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first_row[symbol] + self.occurrences.rank(symbol, row)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, start) of every occurrence; one phrase a row, all equally long."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        alive = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            symbol = column[alive]
            low[alive], high[alive] = self._step(symbol, low[alive]), self._step(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
            if not len(alive):
                break
        found = np.zeros(len(phrases), np.int64)
        found[alive] = high[alive] - low[alive]
        phrase = np.repeat(np.arange(len(phrases)), found)
        row = np.arange(found.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(found)[:-1]]), found)
        steps = np.zeros(len(row), np.int64)
        while len(walking := np.flatnonzero(self.sample_number[row] < 0)):
            row[walking] = self._step(self.last[row[walking]], row[walking])
            steps[walking] += 1
        return phrase, self.samples[self.sample_number[row]] + steps
