"""A word-level suffix array for one shard of documents, with vectorised search over many query suffixes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fareband.llm.arrays import find_runs


class Matches(NamedTuple):
    """Query suffixes whose first ``length`` symbols match, with the ``[low, high)`` suffix array range of each."""

    length: int
    suffixes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class SuffixArray:
    """Suffix start positions for a sequence of non-negative symbols, in lexicographic suffix order.

    The last symbol must be a unique sentinel that does not appear in any query.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.positions = _sorted_suffixes(symbols)

    def search(self, query: np.ndarray) -> Iterator[Matches]:
        """Binary search for the range of every suffix of ``query``, extending the matches one symbol at a time.

        Negative symbols never match, and the query must end with one.
        """
        suffixes = np.arange(len(query))
        lows = np.zeros_like(suffixes)
        highs = np.full_like(suffixes, len(self.positions))
        depth = 0
        while len(suffixes):
            targets = query[suffixes + depth]
            lows = self._first_at_least(targets, depth, lows, highs)
            highs = self._first_at_least(targets + 1, depth, lows, highs)
            has_match = lows < highs
            suffixes = suffixes[has_match]
            lows = lows[has_match]
            highs = highs[has_match]
            depth = depth + 1
            yield Matches(depth, suffixes, lows, highs)

    def _first_at_least(
        self, targets: np.ndarray, depth: int, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        lows, highs = lows.copy(), highs.copy()
        while len(active := np.flatnonzero(lows < highs)):
            midpoints = (lows[active] + highs[active]) // 2
            is_below_target = (
                self.symbols[self.positions[midpoints] + depth] < targets[active]
            )
            lows[active[is_below_target]] = midpoints[is_below_target] + 1
            highs[active[~is_below_target]] = midpoints[~is_below_target]
        return lows


def _sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties, which quickly become rare in natural language."""
    size = len(symbols)
    positions = np.arange(size)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        positions[tied] = sorted_positions = positions[tied[order]]
        starts, lengths = find_runs(keys[order])
        ranks[sorted_positions] = np.repeat(tied[starts], lengths)
        still_tied = np.repeat(lengths > 1, lengths)
        tied = tied[still_tied]
        sorted_positions = sorted_positions[still_tied]
        keys = ranks[sorted_positions] * size + ranks[sorted_positions + prefix_length]
        prefix_length *= 2
    return positions
