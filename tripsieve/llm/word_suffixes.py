"""A suffix array over the words of one shard of documents.

Words are positive integer ids. Every text ends with the sentinel 0, which matches nothing,
including another 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tripsieve.llm.arrays import run_bounds


class Matches(NamedTuple):
    """Queries whose first ``length`` words are a prefix of the suffixes ``order[low:high]``."""

    length: int
    queries: np.ndarray
    low: np.ndarray
    high: np.ndarray


class WordSuffixArray:
    """Word-level suffix array. ``order`` holds all word positions, sorted by their suffixes."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.order = _sort_suffixes(words)

    def search(self, wanted: np.ndarray) -> Iterator[Matches]:
        """Binary-search every suffix of ``wanted``, extending the match by one word per step.

        A query is identified by its start position. Its suffix array range is yielded whenever the
        next word would narrow it, so its last result is its longest match. Matches are yielded in
        non-decreasing order of length.
        """
        queries = np.flatnonzero(wanted) if len(self.order) else np.empty(0, int)
        low = np.zeros_like(queries)
        high = np.full_like(queries, len(self.order))
        depth = 0
        while len(queries):
            word = wanted[queries + depth]
            all_match = (self._word(low, depth) == word) & (
                self._word(high - 1, depth) == word
            )
            to_narrow = np.flatnonzero(~all_match | (word == 0))
            if depth and len(to_narrow):
                yield Matches(
                    depth, queries[to_narrow], low[to_narrow], high[to_narrow]
                )
            low[to_narrow] = self._first_at_least(
                word[to_narrow], low[to_narrow], high[to_narrow], depth
            )
            high[to_narrow] = self._first_at_least(
                word[to_narrow] + 1, low[to_narrow], high[to_narrow], depth
            )
            active = (low < high) & (word > 0)
            queries = queries[active]
            low = low[active]
            high = high[active]
            depth = depth + 1

    def _word(self, indices: np.ndarray, depth: int) -> np.ndarray:
        return self.words[self.order[indices] + depth]

    def _first_at_least(
        self, word: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = self._word(middle, depth) < word[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, reordering only those still tied at each step."""
    sentinels = np.flatnonzero(words == 0)
    order = np.flatnonzero(words)
    ranks = np.empty(len(words), np.int64)
    ranks[sentinels] = np.arange(len(sentinels))
    tied = np.arange(len(order))
    keys = words[order]
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        bounds = run_bounds(keys[key_order])
        run_lengths = np.diff(bounds)
        ranks[order[tied]] = len(sentinels) + np.repeat(tied[bounds[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = ranks[order[tied]] * len(words) + ranks[order[tied] + prefix_length]
        prefix_length *= 2
    return order
