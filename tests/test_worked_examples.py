"""Test reports on small datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.builders import NAN, at, ingestion_attempt, trip, write_tables
from tests.support import assert_same_rows
from tripsieve.queries import answers, corrections, lineage, monitoring, profiling

INGESTION_LOG = [
    ingestion_attempt("a", "r1", "2023-07-01", checksum="aa"),
    ingestion_attempt("a", "r1", "2023-07-01", checksum="aa"),
    ingestion_attempt("a", "r2", "2023-07-02", "ERROR", "ffff"),
    ingestion_attempt("a", "r3", "2023-07-03", "ERROR", None),
    ingestion_attempt("a", "r4", "2023-07-04", checksum="bbb"),
    ingestion_attempt("a", "r5", "2023-07-05", checksum="bbb"),
    ingestion_attempt("b", "r1", "2023-07-01", "ERROR", None),
]
LOADED_TRIPS = [trip(file="a", run=run) for run in ("r1", "r1", "r2", "r4", "r9")]


@pytest.fixture
def ask(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def test_refund_cancels_one_charge_and_duplicates_count_once(ask):
    amounts = {
        1: [10.0, -10.0],
        2: [20.0, 20.0, -20.0],
        3: [30.0, 30.0],
        4: [NAN, -5.0],
    }
    rows = [
        trip(vendor=vendor, amount=amount)
        for vendor in amounts
        for amount in amounts[vendor]
    ]
    result_df = ask(profiling.net_monthly_average, trip_records=rows)
    assert_same_rows(result_df, [("2023-05", 5, 2, 1, 2, 22.0, 25.0)])


def test_duplicates_are_attributed_to_later_delivery(ask):
    rows = [trip(amount=amount, file="z", loaded="2023-07-01") for amount in (1.0, 2.0)]
    rows += [
        trip(amount=amount, file="a", loaded="2023-07-31")
        for amount in (1.0, 2.0, 3.0, 3.0)
    ]
    assert_same_rows(
        ask(profiling.redelivered_trips, trip_records=rows), [("a", "z", 2, 4)]
    )


def test_spike_requires_over_three_times_previous_week_rate(ask):
    daily_counts = {
        "03-01": (1, 9),
        "03-08": (5, 5),
        "04-01": (1, 9),
        "04-02": (6, 14),
        "05-01": (9, 0),
    }
    rows = [
        trip(f"2023-{day}", vendor=vendor)
        for day, (invalid_count, valid_count) in daily_counts.items()
        for vendor in [None] * invalid_count + [1] * valid_count
    ]
    result_df = ask(monitoring.rule_rate_spikes, trip_records=rows)
    assert_same_rows(result_df, [(date(2023, 3, 8), "vendor_id_null", 5, 10, 1, 10)])


def test_reports_closed_and_ongoing_vendor_gaps_of_at_least_one_day(ask):
    pickups = ("2023-05-27 12:00", "2023-05-28 12:00", "2023-05-29 11:30")
    rows = [*map(trip, pickups), trip("2023-05-31 06:00", vendor=2)]
    assert_same_rows(
        ask(monitoring.vendor_silence, trip_records=rows),
        [
            (1, at(pickups[0]), at(pickups[1]), 24.0, True),
            (1, at(pickups[2]), at("2023-06-01"), 60.5, False),
        ],
    )


def test_drift_is_ks_statistic_between_consecutive_months(ask):
    amounts = {"01": [1.0, 2.0, 3.0, 4.0], "02": [3.0, 9.0, NAN], "04": [1.0]}
    rows = [
        trip(f"2023-{month}-05", amount=x) for month in amounts for x in amounts[month]
    ]
    result_df = ask(monitoring.amount_distribution_drift, trip_records=rows)
    assert_same_rows(result_df, [(1, "2023-02", 2, 4, 0.5)])


def test_extremes_keep_ties_after_rounding(ask):
    amounts = {"01": 10.001, "02": 10.004, "03": NAN, "05": 4.0}
    rows = [
        trip(f"2023-{month}-05 08:00", amount=amount)
        for month, amount in amounts.items()
    ]
    monthly = "gold_monthly_amount"
    hourly = "gold_hourly_passengers"
    assert_same_rows(
        ask(answers.bucket_extremes, trip_records=rows),
        [
            (monthly, "HIGHEST", "2023-01", 1, 10.0),
            (monthly, "HIGHEST", "2023-02", 1, 10.0),
            (monthly, "LOWEST", "2023-05", 1, 4.0),
            (hourly, "HIGHEST", "08", 1, 1.0),
            (hourly, "LOWEST", "08", 1, 1.0),
        ],
    )


def test_consecutive_failures_count_as_one_outage(ask):
    assert_same_rows(
        ask(lineage.file_outages, ingestion_log=INGESTION_LOG),
        [
            ("a", "r2", at("2023-07-02"), "failure in r2", 2, at("2023-07-04")),
            ("b", "r1", at("2023-07-01"), "failure in r1", 1, None),
        ],
    )


def test_checksum_changes_ignore_failed_attempts(ask):
    result_df = ask(lineage.checksum_changes, ingestion_log=INGESTION_LOG)
    assert_same_rows(result_df, [("a", "r4", at("2023-07-04"), "bbb", "aa", 1)])


def test_load_is_stale_if_file_changed_after_ingestion(ask):
    result_df = ask(
        lineage.stale_loads, trip_records=LOADED_TRIPS, ingestion_log=INGESTION_LOG
    )
    assert_same_rows(
        result_df.select(
            "ingestion_run_id", "total_records", "latest_run_id", "freshness"
        ),
        [
            ("r1", 2, "r5", "STALE"),
            ("r2", 1, "r5", "UNKNOWN"),
            ("r4", 1, "r5", "CURRENT"),
            ("r9", 1, "r5", "UNKNOWN"),
        ],
    )


def test_lineage_uses_checksum_from_matching_ingestion_run(ask):
    result_df = ask(
        lineage.trace_lineage, trip_records=LOADED_TRIPS, ingestion_log=INGESTION_LOG
    )
    assert_same_rows(
        result_df.select("ingestion_run_id", "sha256_checksum", "lineage_status"),
        [
            *[("r1", "aa", "TRACED")] * 2,
            ("r2", "ffff", "FAILED_FILE"),
            ("r4", "bbb", "TRACED"),
            ("r9", None, "UNLOGGED"),
        ],
    )


def test_diff_counts_duplicate_rows_individually(ask):
    existing = [trip(amount=amount, file="a") for amount in (1.0, 1.0, None, 2.0)]
    republished = [
        trip(amount=amount, file="a", run="r2")
        for amount in (1.0, None, None, 3.0, 4.0)
    ]
    republished.append(trip(file="new", run="r2"))
    result_df = ask(
        corrections.republished_diff,
        trip_records=existing,
        republished_trips=republished,
    )
    counts_df = result_df.select(
        "source_file", "unchanged_rows", "removed_rows", "added_rows"
    )
    assert_same_rows(counts_df, [("a", 2, 2, 3), ("new", 0, 0, 1)])
