"""Find all maximal scoring segments in score sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tripsieve.llm.arrays import counts_to_offsets


class Segments(NamedTuple):
    """Sorted ``[start, end)`` ranges in the concatenated sequences, with their total scores."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    score: np.ndarray


def find_maximal_segments(scores: np.ndarray, sequence_ids: np.ndarray) -> Segments:
    """Find each sequence's highest-scoring segment and, recursively, those on either side of it.

    Scores are integers, and ``sequence_ids`` maps each score to its sequence. Uses the linear-time
    algorithm of Ruzzo and Tompa (1999). Only a positive score can start or end a segment, so the
    loop skips the others and accounts for them through prefix sums.
    """
    prefix_sums = counts_to_offsets(scores)
    positive_idx = np.flatnonzero(scores > 0)
    # Each entry holds start, end, the prefix sums at both, and the index of the nearest earlier
    # entry with a lower starting sum.
    stack: list[tuple[int, int, int, int, int]] = []
    current_id, base = -1, 0
    positive_rows = np.column_stack(
        [
            positive_idx,
            sequence_ids[positive_idx],
            prefix_sums[positive_idx],
            scores[positive_idx],
        ]
    ).tolist()
    for start, sequence_id, start_sum, score in positive_rows:
        if sequence_id != current_id:
            current_id, base = sequence_id, len(stack)
        end = start + 1
        end_sum = start_sum + score
        prev_idx = len(stack) - 1
        while True:
            while prev_idx >= base and stack[prev_idx][2] >= start_sum:
                prev_idx = stack[prev_idx][4]
            if prev_idx < base or stack[prev_idx][3] >= end_sum:
                break
            del stack[prev_idx + 1 :]
            start, _, start_sum, _, prev_idx = stack.pop()
        stack.append((start, end, start_sum, end_sum, prev_idx))
    start, end, start_sum, end_sum, _ = np.array(stack, np.int64).reshape(-1, 5).T
    return Segments(sequence_ids[start], start, end, end_sum - start_sum)
