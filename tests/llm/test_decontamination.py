"""Tests for the word suffix array and benchmark matching against brute-force n-gram search."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import corpus, kept_its_columns, prose
from tests.support import assert_matches_sql, connect_duckdb, get_final_plan
from tripsieve.llm import queries
from tripsieve.llm.decontamination import drop_contaminated, find_contamination
from tripsieve.llm.word_suffixes import WordSuffixArray
from tripsieve.sources.inputs import create_typed_df

BENCHMARK_SCHEMA = "item_id long, text string"
WORD_ID_LISTS = st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 3]), max_size=40)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(text: str | None, items: list[tuple], window: int) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + width]) in ngrams
        ):
            hit_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


def assert_matches_reference(spark, rows, items, window=10, **options):
    benchmark_df = create_typed_df(spark, items, BENCHMARK_SCHEMA)
    actual = find_contamination(
        corpus(spark, rows), benchmark_df, window=window, **options
    ).collect()
    assert len(actual) == len(rows) and all(map(kept_its_columns, actual))
    for row in actual:
        summary = row.n_words, row.n_hit, row.item_ids, row.contaminated
        assert summary == reference_contamination(row.text, items, window)
    return actual


@settings(deadline=None)
@given(WORD_ID_LISTS, WORD_ID_LISTS)
def test_suffix_array_finds_longest_match_for_each_query(text, query):
    text, query = [*text, 0], [*query, 0]

    def common_prefix_length(query_pos, text_pos):
        pairs = enumerate(zip(query[query_pos:], text[text_pos:]))
        return next(n for n, (a, b) in pairs if a != b or not a)

    index = WordSuffixArray(np.array(text))
    max_lengths = [0] * len(query)
    for length, query_positions, starts, ends in index.search(np.array(query)):
        for query_pos, start, end in zip(query_positions, starts, ends):
            max_lengths[query_pos] = length
            expected = {
                pos
                for pos in range(len(text))
                if common_prefix_length(query_pos, pos) >= length
            }
            assert set(index.order[start:end]) == expected
    for query_pos, length in enumerate(max_lengths):
        assert length == max(
            common_prefix_length(query_pos, pos) for pos in range(len(text))
        )


def test_matches_repetitive_texts_against_multi_block_benchmark(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(30))) for _ in range(90)]
    rows = list(enumerate(texts[:75]))
    items = list(enumerate(texts[75:]))
    assert_matches_reference(spark, rows, items, window=5, block_bytes=200)


def test_match_reports_document_and_benchmark_offsets(spark):
    item_words = [f"w{n}" for n in range(30)]
    text = "Three words first: " + ", ".join(item_words[5:22]).upper() + " and no more"
    (row,) = assert_matches_reference(spark, [(1, text)], [(7, " ".join(item_words))])
    assert row.matches == [(3, 17, "7", 5)]


def test_handles_edge_case_rows(spark):
    leaked_text = prose(1, 1500)
    item_words = prose(2, 10).split()
    items = [
        (1, leaked_text),
        (10, "Él said"),
        (10, "Él said"),
        (2, None),
        (3, "?!"),
        (None, "no name"),
    ]
    items += [(4, " ".join(item_words)), (9, "said")]
    rows = [(1, f"{prose(3, 60_000)} {leaked_text}"), (2, None), (3, "")]
    rows += [(None, "Él—no, Él SAID"), (4, "él")]
    rows += [
        (5, " ".join(item_words[:5])),
        (6, " ".join(item_words[5:])),
        (7, "no name"),
        (7, "no name"),
    ]
    assert_matches_reference(spark, rows, items)
    clean_df = drop_contaminated(
        corpus(spark, rows, 1), create_typed_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3, 4, 5, 6]
    assert_matches_reference(spark, rows[1:], [])
    assert_matches_reference(spark, [], items)


def test_sample_data_matches_sql_without_shuffle(spark, given_data):
    actual_df = queries.benchmark_contamination(spark, given_data)
    assert_matches_sql(actual_df, connect_duckdb(given_data), queries.CONTAMINATION_SQL)
    plan = get_final_plan(actual_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
