"""Tests for weighted source targets and the Pareto sampling used to meet them."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    disable_broadcast_and_coalescing,
    kept_its_columns,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows
from tripsieve.llm import queries
from tripsieve.llm.mixing import MixConfig, mix_sources, plan_mix
from tripsieve.operators import ordered
from tripsieve.sources.inputs import create_typed_df

WEIGHTS_SCHEMA = "source string, weight double"


def documents(spark, rows):
    return add_conflicting_columns(
        create_typed_df(spark, rows, "doc_id long, text string, source string")
    )


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped: set = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        scale = remaining / sum(weights[source] for source in sizes.keys() - capped)
        over_cap = {
            source for source in sizes if weights[source] * scale > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(weights[source] * scale, 3 * sizes[source])
                for source in sizes
            }
        capped |= over_cap


def assert_meets_targets(plan, weights):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes, weights).items():
        rows = by_source[source]
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in rows
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1 for row in rows if row.size
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_mix_plan_meets_targets_on_input_documents(spark, given_data):
    rows = read_rows(given_data, "documents")
    plan = queries.source_mix(spark, given_data).collect()
    sizes = {doc_id: len(text.encode().split()) for doc_id, text, *_ in rows}
    assert {row.doc_id: row.size for row in plan} == sizes
    sources = sorted({row[3] for row in rows})
    assert_meets_targets(
        plan, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    )


def test_sampling_favors_longer_texts_and_is_deterministic(spark):
    rows = [(n, "w " * (64 if n % 2 else 4), "large") for n in range(3000)]
    rows += [
        (-n, "w " * 10, source) for n in range(1, 400) for source in ("small", None)
    ]
    weights = {"large": 1, "small": 30, None: 0.15}
    weights_df = create_typed_df(spark, weights.items(), WEIGHTS_SCHEMA)
    plan = plan_mix(documents(spark, rows), weights_df).collect()
    assert_meets_targets(plan, weights)
    sampled_by_size = Counter(
        row.size for row in plan if row.source == "large" and row.copies
    )
    assert 3 < sampled_by_size[64] / sampled_by_size[4] < 5
    with disable_broadcast_and_coalescing(spark):
        assert_same_rows(
            plan_mix(documents(spark, rows[::-1]).repartition(5), weights_df), plan
        )


def test_sample_cutoff_can_fall_within_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "HOT_KEY_ROWS", 200)
    rows = [(1, "x y z", "a")] * 900 + [(None, "x y", None)] * 100
    rows += [(n, "w", "a") for n in range(2, 50)]
    weights = {"a": 5, None: 1}
    input_dfs = documents(spark, rows), create_typed_df(
        spark, weights.items(), WEIGHTS_SCHEMA
    )
    plan = plan_mix(*input_dfs).collect()
    assert_meets_targets(plan, weights)
    mixed = mix_sources(*input_dfs).collect()
    expected = [(row.doc_id, copy + 1) for row in plan for copy in range(row.copies)]
    assert_same_rows([(row.doc_id, row.copy) for row in mixed], expected)
    assert all(map(kept_its_columns, mixed))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", "blank"),
        (None, "x y", "a"),
        *[(3, "x\x0by", "a")] * 2,
    ]
    rows += [(4, "w " * 300_000, "unweighted"), (5, "x\xa0y", None)]
    weight_rows = [("a", 1), ("a", 1), ("blank", 1), (None, 1), ("unweighted", None)]
    weights_df = create_typed_df(spark, weight_rows, WEIGHTS_SCHEMA)
    plan_df = plan_mix(documents(spark, rows), weights_df, MixConfig(max_copies=2))
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 2, 4),
        (3, 2, 4),
        (3, 2, 4),
        (4, 300_000, 0),
        (5, 1, 2),
    ]
    assert_same_rows(plan_df.select("doc_id", "size", "taken"), expected)
    mixed = mix_sources(
        documents(spark, rows), weights_df, MixConfig(max_copies=2)
    ).collect()
    expected_copies = [(doc_id, copy) for doc_id in (None, 3, 3, 5) for copy in (1, 2)]
    assert_same_rows([(row.doc_id, row.copy) for row in mixed], expected_copies)
    assert all(map(kept_its_columns, mixed))
    assert plan_mix(documents(spark, []), weights_df).count() == 0


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    rows = [(1, "", source) for source in ("b", None, "Z", "é", "a", "b")]
    expected = [("Z", 5), ("a", 2), ("b", 1), ("é", 5), (None, 2)]
    assert_same_rows(queries.assign_source_weights(documents(spark, rows)), expected)
