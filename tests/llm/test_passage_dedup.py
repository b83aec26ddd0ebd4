"""Tests for line, paragraph and passage deduplication."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.support import (
    disable_broadcast_and_coalescing,
    corpus,
    kept_its_columns,
    prose,
)
from tests.support import assert_same_rows, read_rows
from tripsieve.llm import queries
from tripsieve.llm.passage_dedup import dedup_passages
from tripsieve.sources.inputs import read_input

RESULT_COLUMNS = ("doc_id", "text", "removed_spans")
WORD_PATTERN = r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"


def reference_line_dedup(rows) -> list[tuple]:
    first_seen, expected = {}, []
    for doc_id, text, *_ in sorted(rows):
        retained_lines, removed_spans, start = [], [], 0
        for line in re.findall(r"[^\n]*\n|[^\n]+", text):
            words = tuple(re.findall(WORD_PATTERN, line.casefold()))
            end = start + len(line.encode())
            first = first_seen.setdefault(words, (doc_id, start))
            if words and first != (doc_id, start):
                removed_spans.append((start, end, *first))
            else:
                retained_lines.append(line)
            start = end
        expected.append((doc_id, "".join(retained_lines), removed_spans))
    return expected


def find_repeated_runs(rows, n_words: int) -> dict[int, list[list[int]]]:
    """Return each document's previously seen word n-grams as lists of word byte offsets."""
    seen, repeats = set(), defaultdict(list)
    for doc_id, text, *_ in sorted(rows):
        matches = list(re.finditer(WORD_PATTERN.encode(), text.encode()))
        words = [match.group().decode().casefold() for match in matches]
        for i in range(len(words) - n_words + 1):
            if (ngram := " ".join(words[i : i + n_words])) in seen:
                repeats[doc_id].append(
                    [match.start() for match in matches[i : i + n_words]]
                )
            seen.add(ngram)
    return repeats


def covered_byte_offsets(spans) -> set[int]:
    return {offset for start, end, *_ in spans for offset in range(start, end)}


def test_line_dedup_matches_reference_on_input_documents(spark, given_data):
    result_df = dedup_passages(
        read_input(spark, given_data, "documents"), passage_words=None
    )
    expected = reference_line_dedup(read_rows(given_data, "documents"))
    assert sorted(result_df.select(*RESULT_COLUMNS).collect()) == expected


def test_removes_all_duplicate_passages_and_preserves_unique_text(spark, given_data):
    rows = sorted(read_rows(given_data, "documents"))
    must_remove = find_repeated_runs(rows, 50)
    may_remove = find_repeated_runs(rows, 34)
    actual = sorted(queries.deduplicated_passages(spark, given_data).collect())
    assert len(actual) == len(rows)
    for (doc_id, text, *_), (*_, line_spans), row in zip(
        rows, reference_line_dedup(rows), actual
    ):
        content, removed, line_offsets = (
            text.encode(),
            covered_byte_offsets(row.removed_spans),
            covered_byte_offsets(line_spans),
        )
        assert row.text.encode() == bytes(
            b for i, b in enumerate(content) if i not in removed
        )
        assert (
            row.doc_id == doc_id
            and row.n_removed == len(removed)
            and line_offsets <= removed
        )
        assert all(
            removed.issuperset(offsets[16:-16]) for offsets in must_remove[doc_id]
        )
        word_offsets = {
            match.start() for match in re.finditer(WORD_PATTERN.encode(), content)
        }
        assert removed & word_offsets <= line_offsets.union(*may_remove[doc_id])


def test_keeps_only_first_occurrence_of_embedded_passage(spark):
    passage = [f"shared{n}" for n in range(50)]
    variants = [" ".join(passage), ", ".join(passage).upper(), "\n".join(passage)]
    rows = [
        (n, f"{prose(n, 30 + n)} {variants[n % 3]} {prose(100 + n, 40)}")
        for n in range(30)
    ]
    rows += [
        (30, f"{prose(30, 40)} {' '.join(passage[:33])} {prose(31, 40)}"),
        (31, "ha " * 9999),
    ]
    with disable_broadcast_and_coalescing(spark):
        first, *duplicates, short_match, repetitive = sorted(
            dedup_passages(corpus(spark, rows)).collect()
        )
    assert (first.text, short_match.text) == (rows[0][1], rows[30][1])
    assert 0 < len(repetitive.text.split()) <= 17
    line_spans_by_doc = {
        doc_id: spans for doc_id, _, spans in reference_line_dedup(rows)
    }
    for row in duplicates:
        # The variant with one word per line also produces line-level duplicates.
        line_spans = line_spans_by_doc[row.doc_id]
        assert covered_byte_offsets(line_spans) <= covered_byte_offsets(
            row.removed_spans
        )
        ((start, end, kept_doc_id, kept_start),) = (
            s for s in row.removed_spans if s not in line_spans
        )
        removed = re.findall(
            WORD_PATTERN, rows[row.doc_id][1].encode()[start:end].decode().lower()
        )
        source = re.findall(
            WORD_PATTERN, rows[kept_doc_id][1].encode()[kept_start:].decode().lower()
        )
        assert (
            len(removed) >= 34
            and kept_doc_id < row.doc_id
            and removed[:34] == source[:34]
        )


def test_keeps_first_standalone_occurrence_of_frequent_line(spark):
    line = prose(1, 12)
    repeated_df = corpus(spark, [(n, f"{n}\n{line}") for n in range(100, 900)])
    with disable_broadcast_and_coalescing(spark):
        result_df = dedup_passages(
            repeated_df.union(corpus(spark, [(7, line), (999, line)], 1))
        )
        first, *duplicates = sorted(result_df.select(*RESULT_COLUMNS).collect())
    assert first == (7, line, []) and len(duplicates) == 801
    assert {tuple(span[2:] for span in row.removed_spans) for row in duplicates} == {
        ((7, 0),)
    }


def test_keeps_only_first_occurrence_of_short_lines(spark):
    # The copyright notice is synthetic test data.
    text = "Home\n\nAll rights reserved.\n"
    rows = [(n, text) for n in range(20)] + [(20, "HOME!\nnews")]
    with disable_broadcast_and_coalescing(spark):
        actual = sorted(
            dedup_passages(corpus(spark, rows)).select(*RESULT_COLUMNS).collect()
        )
    deduplicated = [(n, "\n", [(0, 5, 0, 0), (6, 27, 0, 6)]) for n in range(1, 20)]
    assert actual == [(0, text, []), *deduplicated, (20, "news", [(0, 6, 0, 0)])]


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    rows = [
        (2, "né\nﬁne, DAY!\nok"),
        (1, "Fine  day\nok"),
        (3, None),
        (4, ""),
        (None, "fine day"),
    ]
    rows += [
        (5, "a b\na b"),
        (5, "a b\na b"),
        (6, long_text),
        (7, f"x\n{long_text}\ny"),
    ]
    expected = [
        (1, "Fine  day\nok", []),
        (2, "né\nok", [(4, 16, 1, 0)]),
        (3, None, []),
        (4, "", []),
    ]
    expected += [(5, "a b\n", [(4, 7, 5, 0)])] * 2 + [(6, long_text, [])]
    expected += [
        (7, "x\ny", [(2, len(long_text.encode()) + 3, 6, 0)]),
        (None, "", [(0, 8, 1, 0)]),
    ]
    with disable_broadcast_and_coalescing(spark):
        actual = dedup_passages(corpus(spark, rows), min_words=2).collect()
    assert_same_rows(
        [(r.doc_id, r.text, list(map(tuple, r.removed_spans))) for r in actual],
        expected,
    )
    assert all(map(kept_its_columns, actual))
    assert dedup_passages(corpus(spark, [])).count() == 0


def test_keeps_paragraph_with_lowest_priority_value(spark):
    rows = [
        (1, "one two\nthree\n\nrest"),
        (2, "head\n \none\ntwo three"),
        (3, "one two three"),
    ]
    priority = F.when(F.col("doc_id") > 1, F.col("doc_id"))
    result_df = dedup_passages(
        corpus(spark, rows), unit="paragraph", min_words=1, priority=priority
    )
    expected = [
        (1, "rest", [(0, 15, 2, 7)]),
        (2, rows[1][1], []),
        (3, "", [(0, 13, 2, 7)]),
    ]
    assert sorted(result_df.select(*RESULT_COLUMNS).collect()) == expected
