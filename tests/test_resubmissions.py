"""Tests comparing resubmitted trip groups with brute-force connected components."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.builders import at, is_approved, trip, write_tables
from tests.support import assert_same_rows, read_rows, collect_rows
from tripsieve.operators.components import min_component_ids
from tripsieve.queries.profiling import CLOCK_TOLERANCE, resubmitted_trip_groups
from tripsieve.runtime import session_settings


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    counts_by_key = defaultdict(Counter)
    for vendor, pickup, dropoff, _, amount, *_ in filter(is_approved, rows):
        if math.isfinite(amount):
            counts_by_key[vendor, amount][pickup, dropoff] += 1
    groups = []
    for key, counts in counts_by_key.items():
        unvisited = set(counts)
        while unvisited:
            component = [unvisited.pop()]
            for start, end in component:
                distances = {
                    node: max(abs(node[0] - start), abs(node[1] - end))
                    for node in unvisited
                }
                neighbors = {
                    node for node in unvisited if distances[node] <= CLOCK_TOLERANCE
                }
                unvisited -= neighbors
                component += neighbors
            record_count = sum(map(counts.get, component))
            if record_count > 1:
                groups.append((*key, *min(component), max(component)[0], record_count))
    return groups


def test_groups_match_brute_force_on_full_tables(spark, any_data):
    expected = brute_force_groups(read_rows(any_data, "trip_records"))
    assert_same_rows(resubmitted_trip_groups(spark, any_data), expected)


@pytest.mark.parametrize("tick", [10, 1, 1e-6])
def test_groups_dense_trips_across_midnight_at_each_time_resolution(
    spark, tmp_path, tick
):
    rng, rows = random.Random(tick), []
    for amount in range(150):
        for _ in range(rng.randrange(2, 90)):
            start, end = (rng.randrange(round(300 / tick)) * tick for _ in range(2))
            pickup = at("2023-03-11 23:57:30") + timedelta(seconds=start)
            rows.append(trip(pickup, 9000 + end - start, amount=float(amount)))
    folder = write_tables(tmp_path, {"trip_records": rows})
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert_same_rows(
            resubmitted_trip_groups(spark, folder), brute_force_groups(rows)
        )


def test_multi_day_chain_forms_one_group_and_excludes_trip_just_past_tolerance(
    spark, tmp_path
):
    first_pickup = at("2023-02-01 10:00:07")
    num_edges = 12_000
    chain = [
        trip(first_pickup + step * CLOCK_TOLERANCE) for step in range(num_edges + 1)
    ]
    unmatched_trip = trip(
        chain[-1].pickup_ts + CLOCK_TOLERANCE + timedelta(microseconds=1)
    )
    folder = write_tables(
        tmp_path, {"trip_records": [unmatched_trip, *chain, *[chain[5]] * 6000]}
    )
    assert collect_rows(resubmitted_trip_groups(spark, folder)) == [
        (
            1,
            10.0,
            first_pickup,
            chain[0].dropoff_ts,
            chain[-1].pickup_ts,
            num_edges + 6001,
        )
    ]


def test_labels_each_edge_with_minimum_id_in_its_component():
    src_ids = np.array([9, 7, 3, 5, 8, 4])
    dst_ids = np.array([7, 3, -2, 5, 6, 6])
    assert min_component_ids(src_ids, dst_ids).tolist() == [-2, -2, -2, 5, 4, 4]
