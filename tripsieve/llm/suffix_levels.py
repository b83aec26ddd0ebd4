"""Incremental suffix array index using the logarithmic method (Bentley and Saxe, 1980).

Suffix arrays do not support insertion, so each batch gets its own array. Two arrays covering the
same number of batches are merged, like a carry in a binary counter. After n batches there are at
most log n levels, and no suffix has been moved more than log n times.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tripsieve.llm.arrays import run_bounds


def _fixed_width_view(text: bytes, dtype: str) -> np.ndarray:
    """Return a sliding-window view of ``text`` with one fixed-width value per byte offset."""
    return np.ndarray(
        max(len(text) - np.dtype(dtype).itemsize + 1, 0), dtype, text, strides=(1,)
    )


@dataclass(frozen=True)
class SuffixLevel:
    """Sorted suffixes of ``text``, deduplicated on their first ``depth`` bytes.

    ``ranks`` holds the rank of the earliest document containing each prefix.
    """

    text: bytes
    suffixes: np.ndarray
    ranks: np.ndarray
    depth: int
    batches: int = 1

    @classmethod
    def of(
        cls, text: bytes, suffixes: np.ndarray, ranks: np.ndarray, depth: int
    ) -> SuffixLevel:
        """Build a level from one batch, keeping only the bytes covered by the indexed prefixes."""
        cumulative_starts = np.cumsum(np.bincount(suffixes, minlength=len(text)))
        is_covered = cumulative_starts > np.pad(cumulative_starts[:-depth], (depth, 0))
        compacted_text = np.frombuffer(text, np.uint8)[is_covered].tobytes()
        return cls(compacted_text, np.cumsum(is_covered)[suffixes] - 1, ranks, depth)

    def prefixes(self) -> np.ndarray:
        """Return the first ``depth`` bytes of every suffix."""
        return _fixed_width_view(self.text, f"S{self.depth}")[self.suffixes]

    def scan(self, prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge-join sorted, distinct ``prefixes`` against this level.

        Return the indices of the matches in ``prefixes`` and their stored ranks.
        """
        combined = np.concatenate([self.prefixes(), prefixes])
        order = _merge_order(combined)
        level_size = len(self.suffixes)
        candidates = np.flatnonzero(
            (order[:-1] < level_size) & (order[1:] >= level_size)
        )
        level_idx = order[candidates]
        query_idx = order[candidates + 1]
        is_match = combined.take(level_idx) == combined.take(query_idx)
        return query_idx[is_match] - level_size, self.ranks[level_idx[is_match]]

    def merge(self, other: SuffixLevel) -> SuffixLevel:
        """Merge two levels that have no prefix in common."""
        order = _merge_order(np.concatenate([self.prefixes(), other.prefixes()]))
        return SuffixLevel(
            self.text + other.text,
            np.concatenate([self.suffixes, other.suffixes + len(self.text)])[order],
            np.concatenate([self.ranks, other.ranks])[order],
            self.depth,
            self.batches + other.batches,
        )


def _merge_order(two_sorted_runs: np.ndarray) -> np.ndarray:
    """Return the indices that merge two concatenated sorted runs.

    NumPy's stable string sort detects the runs and merges them in one linear pass.
    """
    return np.argsort(two_sorted_runs, stable=True)


class TieredSuffixIndex:
    """Index of all ``depth``-byte substrings added so far, each stored in exactly one level.

    ``depth`` must be at least 8.
    """

    def __init__(self, depth: int) -> None:
        self.depth = depth
        self.levels: list[SuffixLevel] = []

    def add(self, text: bytes, starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Index the suffixes at ``starts`` and return the earliest matching rank for each.

        ``ranks`` holds their document ranks, which must not be lower than any in an earlier batch.
        """
        # Presort on the first eight bytes as integers to speed up the string sort.
        order = np.argsort(_fixed_width_view(text, ">u8")[starts].astype(np.uint64))
        prefixes = _fixed_width_view(text, f"S{self.depth}")[starts[order]]
        prefix_order = np.argsort(prefixes, stable=True)
        order = order[prefix_order]
        prefixes = prefixes.take(prefix_order)
        bounds = run_bounds(prefixes)
        distinct_prefixes = prefixes.take(bounds[:-1])

        first_ranks = np.minimum.reduceat(ranks[order], bounds[:-1])
        is_new = np.ones(len(distinct_prefixes), bool)
        for level in self.levels:
            match_idx, earlier_ranks = level.scan(distinct_prefixes)
            first_ranks[match_idx], is_new[match_idx] = earlier_ranks, False

        level = SuffixLevel.of(
            text, starts[order[bounds[:-1][is_new]]], first_ranks[is_new], self.depth
        )
        while self.levels and self.levels[-1].batches == level.batches:
            level = self.levels.pop().merge(level)
        self.levels.append(level)

        matched_ranks = np.empty_like(ranks)
        matched_ranks[order] = np.repeat(first_ranks, np.diff(bounds))
        return matched_ranks
