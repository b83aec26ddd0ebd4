"""Tests for near-duplicate line removal against brute-force pairwise edit distance."""

from __future__ import annotations

import random

import pytest

from tests.llm.support import (
    disable_broadcast_and_coalescing,
    corpus,
    kept_its_columns,
    prose,
    doc_id_sort_key,
)
from tests.support import assert_same_rows, read_rows
from tripsieve.llm import queries
from tripsieve.llm.line_dedup import dedup_lines


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    mismatches = (n for n, (a, b) in enumerate(zip(left, right)) if a != b)
    prefix_len = next(mismatches, min(len(left), len(right)))
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def reference_dedup(rows: list[tuple], max_edits: int) -> list[tuple]:
    seen_by_length: dict[int, set[str]] = {}
    results = {}
    for doc_id, text in sorted(set(rows), key=lambda row: doc_id_sort_key(row[0])):
        lines, removed = (text or "").split("\n"), []
        for position, line in (
            (n, line) for n, line in enumerate(lines) if line.strip()
        ):
            lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
            if any(
                is_within_edit_distance(line, seen, max_edits)
                for n in lengths
                for seen in seen_by_length.get(n, ())
            ):
                removed.append(position)
            seen_by_length.setdefault(len(line), set()).add(line)
        deduped_lines = (
            lines[position]
            for position in sorted(set(range(len(lines))) - set(removed))
        )
        results[doc_id, text] = doc_id, text and "\n".join(deduped_lines), removed
    return [results[row] for row in rows]


def make_mutated_documents(seed: int, max_length: int) -> list[tuple]:
    rng, lines = random.Random(seed), []
    for _ in range(40):
        original = rng.choices("aaé😀b", k=rng.choice([1, 2, 5, 24, 49, max_length]))
        for _ in range(6):
            line = list(original)
            for _ in range(rng.randrange(4)):
                pos = rng.choice(
                    [0, len(line) // 2, len(line), rng.randrange(len(line) + 1)]
                )
                line[pos : pos + rng.randrange(2)] = rng.choice(["", "a", "z"])
            lines.append("".join(line))
    rng.shuffle(lines)
    return [(doc_id, "\n".join(lines[doc_id::30])) for doc_id in range(30)]


@pytest.mark.parametrize("edits, longest", [(1, 700), (2, 60)])
def test_deduplicates_for_any_edit_position_and_line_length(spark, edits, longest):
    rows = make_mutated_documents(edits, longest)
    with disable_broadcast_and_coalescing(spark):
        actual_df = dedup_lines(corpus(spark, rows), max_edits=edits)
        assert_same_rows(
            actual_df.select("doc_id", "text", "removed_lines"),
            reference_dedup(rows, edits),
        )


def test_handles_edge_case_rows(spark):
    long_line = prose(1, 20_000)
    rows = [
        (2, f"{long_line}\n\n \nfooter one"),
        (1, long_line[:70_000] + long_line[70_001:]),
        (3, None),
        (4, ""),
    ]
    rows += [(None, "footer one.\nlate line"), (7, "footer one"), (5, "another text")]
    rows += [(5, "ab-cd\nba-cd\nab-cd")] * 2 + [
        (6, "\n".join(f"item {n}" for n in range(300)))
    ]
    actual = dedup_lines(corpus(spark, rows)).collect()
    assert_same_rows(
        [(r.doc_id, r.text, r.removed_lines) for r in actual], reference_dedup(rows, 1)
    )
    assert all(map(kept_its_columns, actual))
    assert dedup_lines(corpus(spark, [])).count() == 0


def test_sample_data_matches_brute_force(spark, given_data):
    rows = [row[:2] for row in read_rows(given_data, "documents")]
    actual_df = queries.deduplicated_lines(spark, given_data).select(
        "doc_id", "text", "removed_lines"
    )
    assert_same_rows(actual_df, reference_dedup(rows, 1))
