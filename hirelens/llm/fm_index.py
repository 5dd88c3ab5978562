"""A full-text index over word symbols: backward search by wavelet ranks, sampled positions."""

from __future__ import annotations

import numpy as np

#: Rows of one index fit into this many bits, so that two ranks and a row pack into 63.
INDEX_BITS = 21
#: Every so many suffixes keep their position; others are reached by walking back to one.
SAMPLE = 16


class FMIndex:
    """An index over ``symbols``; 0 stands for text that no phrase can match.

    Each 0 sorts as a symbol of its own, so suffixes differ at the first 0 at
    the latest and sorting them needs as many doublings as runs are long.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        # The last symbol comes before no suffix and would go uncounted; a 0 may.
        symbols = np.append(symbols, 0)
        if len(symbols) >= 1 << INDEX_BITS:
            raise ValueError("too many symbols for one index")
        order = _suffix_order(symbols)
        before = np.where(order > 0, symbols[order - 1], 0)
        # Where a run begins the walk back must end, as zeros have no common order.
        sampled = (order % SAMPLE == 0) | (before == 0)
        self.positions = order[sampled]
        self.samples = np.concatenate([[0], np.cumsum(sampled)])
        self.before = before
        counts = np.bincount(symbols, minlength=n_symbols + 1)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.levels = _wavelet(before, max(1, int(n_symbols).bit_length()))

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How many of the first ``rows`` suffixes follow the symbol, for many pairs at once."""
        start, end = np.zeros_like(rows), rows
        for shift, ones, zeros in self.levels:
            bit = (symbols >> shift & 1).astype(bool)
            start, end = (np.where(bit, zeros + ones[x], x - ones[x]) for x in (start, end))
        return end - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows [low, high) of the suffixes that start with each phrase (padded on the right)."""
        last = phrases[np.arange(len(phrases)), lengths - 1]
        low, high = self.first[last], self.first[last + 1]
        for step in range(2, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= step) & (high > low))
            symbol = phrases[live, lengths[live] - step]
            low[live] = self.first[symbol] + self.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text positions of suffixes, from the nearest sampled position before each."""
        rows, out = rows.copy(), np.zeros(len(rows), np.int64)
        live = np.arange(len(rows))
        for steps in range(SAMPLE):
            at = rows[live]
            known = self.samples[at + 1] > self.samples[at]
            out[live[known]] = self.positions[self.samples[at[known]]] + steps
            live, at = live[~known], at[~known]
            if not len(live):
                break
            symbol = self.before[at]
            rows[live] = self.first[symbol] + self.rank(symbol, at)
        return out


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    The rank of a suffix is the row where the suffixes begin that look like it
    so far. Only rows that still share a rank are sorted again.
    """
    n, bits = len(symbols), np.uint64(INDEX_BITS)
    zero = symbols == 0
    rank = np.where(zero, np.cumsum(zero), symbols + int(zero.sum())).astype(np.uint64)
    order, rows, step = np.arange(n), np.arange(n), 0
    while len(rows):
        own = order[rows]
        following = np.zeros(len(own), np.uint64)
        inside = own + step < n
        following[inside] = rank[own[inside] + step] + np.uint64(1)
        keys = np.sort(((rank[own] << bits | following) << bits) | own.astype(np.uint64))
        own = (keys & np.uint64((1 << INDEX_BITS) - 1)).astype(np.int64)
        keys >>= bits
        starts = np.append(True, keys[1:] != keys[:-1])
        order[rows] = own
        rank[own] = rows[np.flatnonzero(starts)][np.cumsum(starts) - 1].astype(np.uint64)
        rows = rows[~(starts & np.append(starts[1:], True))]
        step = max(1, step * 2)
    return order


def _wavelet(symbols: np.ndarray, n_bits: int) -> list[tuple[int, np.ndarray, int]]:
    """For each bit from the highest: its shift, the ones before each place, the number of zeros.

    Each level keeps the symbols ordered by the bits above it.
    """
    levels = []
    symbols = symbols.astype(np.min_scalar_type((1 << n_bits) - 1))
    for shift in range(n_bits - 1, -1, -1):
        bit = (symbols & (1 << shift)) != 0
        ones = np.concatenate([[0], np.cumsum(bit, dtype=np.int32)])
        levels.append((shift, ones, len(symbols) - int(ones[-1])))
        symbols = np.concatenate([symbols[~bit], symbols[bit]])
    return levels
