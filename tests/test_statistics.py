"""Test outlier trimming, sketches and sampling against exact results on the same rows."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.builders import INF, NAN, make_df, is_approved, trip
from tests.support import assert_same_rows, connect_duckdb, read_rows, collect_rows
from tripsieve.operators.distribution import outlier_limits
from tripsieve.operators.sampling import stratified_sample
from tripsieve.queries import profiling, quality
from tripsieve.sources.inputs import create_typed_df
from tripsieve.trips import TRIP_COLUMNS


def compute_exact_limits(rows: list[tuple]) -> list[tuple]:
    amounts = defaultdict(list)
    for vendor, _, _, _, amount, *_ in filter(is_approved, rows):
        if math.isfinite(amount):
            amounts[vendor].append(Fraction(amount))
    limits = []
    for vendor, values in amounts.items():
        total = len(values)
        for trim_rounds in itertools.count():
            mean = sum(values) / len(values)
            limit = 16 * sum((value - mean) ** 2 for value in values) / len(values)
            inliers = [value for value in values if (value - mean) ** 2 <= limit]
            if len(inliers) == len(values):
                break
            values = inliers
        stats = map(float, (min(values), max(values), mean))
        limits.append((vendor, len(values), total - len(values), *stats, trim_rounds))
    return limits


def group_by_month(rows) -> dict[str, list[tuple]]:
    months = defaultdict(list)
    for row in rows:
        months["all"].append(row)
        months[f"{row[1]:%Y-%m}" if row[1] else "unknown"].append(row)
    return months


def canonical(value: object) -> object:
    """Normalize NaN so that it compares equal to itself in sets."""
    return "NaN" if value != value else value


def test_outlier_limits_match_exact_limits(spark, any_data):
    expected = compute_exact_limits(read_rows(any_data, "trip_records"))
    assert_same_rows(profiling.amount_outlier_limits(spark, any_data), expected)


@pytest.mark.parametrize("task_values", [0, 10, 1000])
def test_in_task_and_aggregate_trimming_give_same_limits(spark, task_values):
    rng = random.Random(1)
    amounts = {
        1: [0.1] * 50,
        2: [7.3] * 16 + [19.9],
        3: [7.3] * 17 + [19.9],
        4: [rng.uniform(90, 110) for _ in range(200)]
        + [0.0, 400.0, 1e6, 1e300, NAN, INF],
        5: [12.0],
        6: [NAN],
    }
    rows = [
        trip(vendor=vendor, amount=x)
        for vendor, values in amounts.items()
        for x in values
    ]
    trips_df = make_df(spark, rows)
    limits_df = outlier_limits(
        trips_df, "vendor_id", "total_amount", task_values=task_values
    )
    assert_same_rows(limits_df, compute_exact_limits(rows))


def test_percentile_rank_error_is_within_tolerance(spark, any_data):
    values = {}
    for month, rows in group_by_month(
        filter(is_approved, read_rows(any_data, "trip_records"))
    ).items():
        values[month, "total_amount"] = [
            row[4] for row in rows if math.isfinite(row[4])
        ]
        values[month, "duration_seconds"] = [
            (row[2] - row[1]).total_seconds() for row in rows
        ]
    estimates = collect_rows(profiling.approx_trip_percentiles(spark, any_data))
    assert_same_rows(
        (row[:4] for row in estimates),
        [
            (*key, rank, len(values[key]))
            for key in values
            if values[key]
            for rank in (50, 95, 99)
        ],
    )
    for month, measure, percentile, count, estimate in estimates:
        at_or_below = sum(value <= estimate for value in values[month, measure])
        below = sum(value < estimate for value in values[month, measure])
        assert 100 * at_or_below / count >= percentile - 0.1
        assert 100 * below / count <= percentile + 0.1


def test_distinct_estimates_are_within_five_percent(spark, any_data):
    values = {}
    for month, rows in group_by_month(read_rows(any_data, "trip_records")).items():
        trips = values[month, "trip"] = [tuple(map(canonical, row[:5])) for row in rows]
        for column, column_values in zip(TRIP_COLUMNS, zip(*trips)):
            values[month, column] = [
                value for value in column_values if value is not None
            ]
    estimates = collect_rows(profiling.approx_distinct_profile(spark, any_data))
    assert_same_rows(
        (row[:3] for row in estimates), [(*key, len(values[key])) for key in values]
    )
    for month, column, count, estimate in estimates:
        exact = len(set(values[month, column]))
        assert abs(estimate - exact) <= (max(2, 0.05 * exact) if count else 0)


def test_review_sample_has_up_to_twenty_rejected_rows_per_reason(spark, any_data):
    quarantine = defaultdict(Counter)
    for *row, reason, _ in (
        connect_duckdb(any_data).sql(quality.VALIDATED_TRIPS_SQL).fetchall()
    ):
        quarantine[reason][tuple(map(canonical, row))] += 1
    sampled = defaultdict(Counter)
    for reason, record_count, *row in collect_rows(
        quality.rejected_review_sample(spark, any_data)
    ):
        assert record_count == quarantine[reason].total()
        sampled[reason][tuple(map(canonical, row))] += 1
    assert set(sampled) == set(quarantine) - {""}
    for reason, row_counts in sampled.items():
        assert row_counts.total() == min(20, quarantine[reason].total())
        assert row_counts <= quarantine[reason]


def test_sample_depends_on_seed_not_row_order(spark):
    rows = [(i % 3, i % 200) for i in range(900)]

    def draw_sample(input_rows, num_partitions, seed):
        df = create_typed_df(spark, input_rows, "stratum int, value int").repartition(
            num_partitions
        )
        return sorted(
            collect_rows(stratified_sample(df, "stratum", 20, seed, "records"))
        )

    assert (
        draw_sample(rows, 1, seed=42)
        == draw_sample(rows[::-1], 7, seed=42)
        != draw_sample(rows, 1, seed=43)
    )


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    value_counts = {0: 60, 1: 20, 2: 4, **dict.fromkeys(range(3, 19), 1)}
    num_strata = 2000
    sample_size = 10
    values = [value for value, count in value_counts.items() for _ in range(count)]
    df = create_typed_df(
        spark, itertools.product(range(num_strata), values), "stratum int, value int"
    )
    sample_df = stratified_sample(df, "stratum", sample_size, 42, "records")
    for value, observed in collect_rows(sample_df.groupBy("value").count()):
        expected = num_strata * sample_size * value_counts[value] / len(values)
        assert abs(observed - expected) < 4 * math.sqrt(expected)
