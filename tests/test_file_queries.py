"""Tests for queries over landed files, checked against a non-Spark reference implementation."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from statistics import fmean

import pyarrow as pa
import pytest

from tests import plain_landing
from tests.builders import is_approved
from tests.support import assert_same_rows, read_rows, collect_rows
from tripsieve.queries import files, ingestion, live, refreshes

COLUMN_TYPE_CHECKS = {
    "vendor_id": pa.types.is_int64,
    "pickup_ts": pa.types.is_timestamp,
    "dropoff_ts": pa.types.is_timestamp,
    "passenger_count": pa.types.is_float64,
    "total_amount": pa.types.is_float64,
}


def expected_inventory_row(file: plain_landing.ExpectedFile) -> tuple:
    fingerprint = (
        (len(file.landed.content), file.landed.checksum)
        if file.landed
        else (None, None)
    )
    return (
        file.month,
        file.name,
        file.url,
        file.status(),
        *fingerprint,
        file.status() == "ERROR",
    )


def read_layer_stats(
    loaded_files: list,
) -> tuple[dict[str, int], dict[tuple[str, str], list[float]]]:
    """Return the row counts of the row-level tables and the values in each Gold bucket."""
    bronze = [row for file in loaded_files for row in file.landed.rows]
    silver = list(filter(is_approved, bronze))
    buckets = defaultdict(list)
    for _, pickup, _, passengers, amount in silver:
        buckets["gold_monthly_amount", f"{pickup:%Y-%m}"].append(amount)
        if pickup.month == 5:
            buckets["gold_hourly_passengers", f"{pickup:%H}"].append(passengers)
    row_counts = {
        "bronze": len(bronze),
        "silver": len(silver),
        "rejected": len(bronze) - len(silver),
    }
    return row_counts | {"dq_metrics": 9}, buckets


def test_file_status(spark, any_data):
    status_df = files.file_status(spark, any_data)
    expected_files = plain_landing.expected(any_data)
    actual = [
        (*row[:-1], bool(row[-1]))
        for row in collect_rows(status_df.drop("stored_rows"))
    ]
    assert_same_rows(
        actual, [(file.feed, *expected_inventory_row(file)) for file in expected_files]
    )
    assert_same_rows(
        status_df.select("file_name", "stored_rows"),
        [
            (file.name, file.landed and file.landed.stored_rows)
            for file in expected_files
        ],
    )


def test_file_inventory_preserves_history_and_appends_expected_files(spark, any_data):
    inventory_rows = collect_rows(files.file_inventory(spark, any_data))
    history_rows = [row for row in inventory_rows if row[0] != "current"]
    current_rows = [
        (*row[1:-1], bool(row[-1])) for row in inventory_rows if row[0] == "current"
    ]
    assert_same_rows(history_rows, read_rows(any_data, "ingestion_log"))
    expected = [
        (datetime(2024, 1, 1), *expected_inventory_row(file))
        for file in plain_landing.expected(any_data)
    ]
    assert_same_rows(current_rows, expected)


def test_completeness_gate(spark, any_data):
    failed_months = {file.feed: [] for file in plain_landing.expected(any_data)}
    for file in plain_landing.expected(any_data):
        if file.status() == "ERROR":
            failed_months[file.feed].append(f"{file.month:02}")
    expected = [
        (feed, 5, 5 - len(months), "|".join(months), not months)
        for feed, months in failed_months.items()
    ]
    assert_same_rows(files.completeness_gate(spark, any_data), expected)


def test_schema_drift_report(spark, any_data):
    expected = []
    for name, file in plain_landing.landed(any_data).items():
        if file.schema is None:
            expected.append((name, "", "UNREADABLE", None))
            continue
        source_fields = {field.name.lower(): field for field in file.schema}
        expected += [
            (name, column, "MISSING", None)
            for column in COLUMN_TYPE_CHECKS
            if column not in source_fields
        ]
        for column, field in source_fields.items():
            drifts = {
                "EXTRA": column not in COLUMN_TYPE_CHECKS,
                "TYPE": column in COLUMN_TYPE_CHECKS
                and not COLUMN_TYPE_CHECKS[column](field.type),
                "CASE": column in COLUMN_TYPE_CHECKS and field.name != column,
            }
            expected += [
                (name, column, drift, str(field.type))
                for drift in drifts
                if drifts[drift]
            ]
    assert_same_rows(files.schema_drift_report(spark, any_data), expected)


def test_file_read_audit(spark, any_data):
    expected = []
    for name, file in plain_landing.landed(any_data).items():
        pickups = [row[1] for row in file.rows if row[1]]
        row_count = len(file.rows) if file.verdict == "OK" else None
        pickup_range = min(pickups, default=None), max(pickups, default=None)
        expected.append((name, file.verdict, row_count, *pickup_range))
    assert_same_rows(files.file_read_audit(spark, any_data), expected)


def test_ingest_bronze(spark, any_data):
    bronze_df = ingestion.ingest_bronze(spark, any_data)
    audit_columns = ["ingestion_run_id", "ingestion_timestamp"]
    expected = [
        (*row, file.name, file.url, row[1] and row[1].year, row[1] and row[1].month)
        for file in plain_landing.loaded(any_data)
        for row in file.landed.rows
    ]
    assert_same_rows(bronze_df.drop(*audit_columns), expected)
    assert bronze_df.select(*audit_columns).dropna().count() == len(expected)
    assert bronze_df.select(*audit_columns).distinct().count() == min(len(expected), 1)


def test_ingest_retry_late_files(spark, any_data):
    row_counts = {
        file.name: len(file.landed.rows) for file in plain_landing.loaded(any_data)
    }
    expected = [
        (
            file.feed,
            file.name,
            file.status(datetime(2023, 7, 1)),
            file.status(),
            row_counts.get(file.name, 0),
        )
        for file in plain_landing.expected(any_data)
    ]
    assert_same_rows(ingestion.ingest_retry_late_files(spark, any_data), expected)


def assert_summary_matches(summary_df, row_counts, buckets):
    actual = {row[:2]: row[2:] for row in collect_rows(summary_df)}
    assert actual == {
        (table, "all"): (count, None) for table, count in row_counts.items()
    } | {
        bucket: (len(values), pytest.approx(fmean(values), abs=0.005001, nan_ok=True))
        for bucket, values in buckets.items()
    }


def test_full_refresh(spark, any_data):
    row_counts, buckets = read_layer_stats(plain_landing.loaded(any_data))
    row_counts["file_inventory"] = len(plain_landing.expected(any_data))
    assert_summary_matches(refreshes.full_refresh(spark, any_data), row_counts, buckets)


def test_stream_full_refresh(spark, any_data):
    landed_files = [file for file in plain_landing.expected(any_data) if file.landed]
    row_counts, buckets = read_layer_stats(landed_files)
    row_counts["file_inventory"] = len(landed_files)
    row_counts["dq_metrics_live"] = row_counts.pop("dq_metrics") * (
        row_counts["bronze"] > 0
    )
    assert_summary_matches(
        live.stream_full_refresh(spark, any_data), row_counts, buckets
    )


def test_full_refresh_rerun(spark, any_data):
    row_counts, buckets = read_layer_stats(plain_landing.loaded(any_data))
    inventory_count = 2 * len(plain_landing.expected(any_data))
    expected = [
        (table, count, "second" if count else "") for table, count in row_counts.items()
    ]
    expected.append(
        ("file_inventory", inventory_count, "first|second" if inventory_count else "")
    )
    for gold_table in ("gold_monthly_amount", "gold_hourly_passengers"):
        expected.append(
            (gold_table, sum(table == gold_table for table, _ in buckets), "")
        )
    assert_same_rows(refreshes.full_refresh_rerun(spark, any_data), expected)
