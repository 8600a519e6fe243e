"""A compressed full-text index over sequences of integers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class BitRank:
    """A packed bit vector that counts the ones before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class WaveletTree:
    """Counts of any symbol in any prefix of a sequence, one bit vector per bit of the symbols (levels in matrix order)."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[int, BitRank, int]] = []
        for shift in range(bits - 1, -1, -1):
            bit = (symbols >> shift) & 1
            zeros = int(len(bit) - bit.sum())
            self.levels.append((shift, BitRank(bit), zeros))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def counts(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` comes before its position ``at``."""
        start = np.zeros_like(at)
        for shift, ranks, zeros in self.levels:
            one = ((symbol >> shift) & 1).astype(bool)
            ones_start, ones_at = ranks.ones(start), ranks.ones(at)
            start = np.where(one, zeros + ones_start, start - ones_start)
            at = np.where(one, zeros + ones_at, at - ones_at)
        return at - start


class FMIndex:
    """Index of several sequences; a pattern never matches across the end of one."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.alphabet, symbols = np.unique(values, return_inverse=True)
        sizes, n = np.diff(bounds), len(values) + len(bounds) - 1
        ends = bounds[1:] + np.arange(len(sizes))  # behind every sequence stands an end mark, the symbol 0
        text = np.zeros(n, dtype=np.int64)
        inside = np.ones(n, dtype=bool)
        inside[ends] = False
        text[inside] = symbols + 1
        # Sort the suffixes by doubling; end marks differ, so the longest sequence bounds the rounds.
        rank = text + len(ends)
        rank[ends] = np.arange(len(ends))
        step = 1
        while True:
            follow = np.zeros(n, dtype=np.int64)
            follow[:-step] = rank[step:] + 1
            key = rank * (rank.max() + 2) + follow
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
            rank = np.empty(n, dtype=np.int64)
            rank[order] = new
            if new[-1] == n - 1 or step >= n:
                break
            step *= 2
        bits = max(1, int(len(self.alphabet)).bit_length())
        self.tree = WaveletTree(text[order - 1], bits)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(self.alphabet) + 1))])
        self.size = n

    def matching_lengths(self, patterns: np.ndarray) -> np.ndarray:
        """For each row of ``patterns``, how many of its last items occur together at two places or more.

        Every row is searched backwards, one item further while at least two places are left.
        """
        found = np.zeros(len(patterns), dtype=np.int64)
        place = np.minimum(np.searchsorted(self.alphabet, patterns), len(self.alphabet) - 1)
        symbols = np.where(self.alphabet[place] == patterns, place + 1, -1)
        alive = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), dtype=np.int64), np.full(len(patterns), self.size, dtype=np.int64)
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = symbols[alive, column]
            known = symbol > 0
            alive, low, high, symbol = alive[known], low[known], high[known], symbol[known]
            low = self.first[symbol] + self.tree.counts(symbol, low)
            high = self.first[symbol] + self.tree.counts(symbol, high)
            more = high - low >= 2
            alive, low, high = alive[more], low[more], high[more]
            found[alive] += 1
            if not len(alive):
                break
        return found
