"""Tests for model accuracy on the holdout set and for leakage of holdout rows into training."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import timedelta
from statistics import fmean, median

import pytest

from tests.builders import NAN, at, make_df, is_approved, trip, write_tables
from tests.support import assert_same_rows, read_rows, collect_rows
from tripsieve import Run
from tripsieve.models.estimates import expected_amounts, impute_passengers
from tripsieve.operators.stored_rules import run_expectations
from tripsieve.plans.evaluations import MODEL_EVALUATIONS, record_evaluation
from tripsieve.queries import monitoring, predictions, rulebook
from tripsieve.queries.common import approved_trips
from tripsieve.trips import TRIPS

MAY = at("2023-05-01")


def split(folder: str, column_index: int) -> tuple[list[tuple], list[tuple]]:
    """Return approved training (pre-May) and holdout (May) trips whose given column is finite."""
    approved = filter(is_approved, read_rows(folder, "trip_records"))
    finite_rows = [row[:5] for row in approved if math.isfinite(row[column_index])]
    return [row for row in finite_rows if row[1] < MAY], [
        row for row in finite_rows if row[1] >= MAY
    ]


def generate_trips(count: int) -> list:
    rng, rows = random.Random(5), []
    for _ in range(count):
        seconds = round(rng.lognormvariate(6.5, 0.5))
        pickup = at("2023-01-01") + timedelta(seconds=rng.randrange(151 * 86400))
        rows.append(
            trip(
                pickup,
                seconds,
                vendor=rng.randrange(5),
                passengers=float(rng.choice((1, 1, 1, 2, 3))),
                amount=round(3 + seconds / 50, 2),
                file=f"feed{rng.randrange(4)}_{pickup:%Y-%m}.parquet",
            )
        )
    return rows


def test_imputation_covers_holdout_and_trips_missing_only_passenger_count(
    spark, any_data
):
    rows = read_rows(any_data, "trip_records")
    imputable = [
        row[:5] for row in rows if row[3] is None and is_approved((*row[:3], 1, row[4]))
    ]
    holdout = [("holdout", *row) for row in split(any_data, 3)[1]]
    result = collect_rows(predictions.impute_passenger_count(spark, any_data))
    assert_same_rows(
        (row[:-1] for row in result), holdout + [("imputed", *row) for row in imputable]
    )
    assert all(0 <= row[-1] < math.inf for row in result)


def test_amount_model_scores_every_holdout_trip(spark, any_data):
    result = collect_rows(predictions.expected_amount_model(spark, any_data))
    assert_same_rows((row[:5] for row in result), split(any_data, 4)[1])
    for *_, amount, expected, suspicious in result:
        assert 0 <= expected < math.inf
        assert suspicious == (amount > 3 * expected)


def test_forecast_covers_every_holdout_hour(spark, any_data):
    counts = Counter(
        (row[1] - MAY) // timedelta(hours=1) for row in split(any_data, 0)[1]
    )
    result = collect_rows(predictions.hourly_volume_forecast(spark, any_data))
    expected = [(MAY + timedelta(hours=hour), counts[hour]) for hour in range(744)]
    assert_same_rows((row[:2] for row in result), expected)
    assert all(0 <= row[2] < math.inf for row in result)


def test_imputation_beats_training_mean_baseline(spark, given_data):
    training, holdout = split(given_data, 3)
    training_mean = fmean(row[3] for row in training)
    result = collect_rows(
        predictions.impute_passenger_count(spark, given_data).dropna()
    )
    mse = fmean((row[4] - row[-1]) ** 2 for row in result)
    assert mse <= 0.9 * fmean((row[3] - training_mean) ** 2 for row in holdout)


def test_imputation_baseline_is_mean_of_raw_counts(spark):
    rows = [trip("2023-02-05", passengers=count) for count in (1.0, 2.0, 96.0)] + [
        trip()
    ]
    errors = impute_passengers(make_df(spark, rows), TRIPS.rules, MAY).errors.first()
    assert errors.baseline_absolute_error == 33 - 1


def test_amount_model_beats_training_median_baseline(spark, given_data):
    training, holdout = split(given_data, 4)
    training_median = median(row[4] for row in training)
    result = collect_rows(predictions.expected_amount_model(spark, given_data))
    mae = fmean(abs(row[4] - row[5]) for row in result)
    assert mae <= 0.7 * fmean(abs(row[4] - training_median) for row in holdout)


def test_forecast_beats_hourly_mean_baseline(spark, given_data):
    hourly_mean = len(split(given_data, 0)[0]) / (120 * 24)
    result = collect_rows(predictions.hourly_volume_forecast(spark, given_data))
    mae = fmean(abs(actual - forecast) for _, actual, forecast in result)
    assert mae <= 0.75 * fmean(abs(actual - hourly_mean) for _, actual, _ in result)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (predictions.impute_passenger_count, ["pickup_ts", "estimated_passengers"]),
        (predictions.expected_amount_model, ["pickup_ts", "expected_amount"]),
        (predictions.hourly_volume_forecast, ["hour_start", "forecast_trips"]),
    ],
)
def test_holdout_rows_do_not_leak_into_predictions(
    spark, tmp_path_factory, query, columns
):
    rows = [
        *generate_trips(1500),
        trip(vendor=99),
        trip(vendor=99, passengers=NAN, seconds=1e7),
    ]
    perturbed_holdout = [
        row._replace(passenger_count=row.passenger_count + 5, total_amount=900.0)
        for row in rows
        if row.pickup_ts >= MAY
    ]

    def collect_predictions(trips):
        folder = write_tables(tmp_path_factory.mktemp("trips"), {"trip_records": trips})
        return collect_rows(query(spark, folder).select(*columns).distinct())

    assert_same_rows(
        collect_predictions(rows + perturbed_holdout * 2), collect_predictions(rows)
    )


def test_injected_outage_is_only_reported_shortfall(spark, tmp_path):
    outage_start = at("2023-05-16 20:00")
    outage_end = at("2023-05-17 05:00")
    rows = [
        row
        for row in generate_trips(60_000)
        if not outage_start <= row.pickup_ts < outage_end
    ]
    rows += [
        trip("2023-05-16 23:30"),
        trip("2023-05-17 01:00", vendor=None),
        trip(None),
    ]
    folder = write_tables(tmp_path, {"trip_records": rows})
    result = collect_rows(predictions.hourly_volume_shortfalls(spark, folder))
    assert result == [
        (outage_start, outage_end, 1, pytest.approx(9 * 60_000 / (151 * 24), 0.1))
    ]


def test_shortfall_counts_trips_within_its_interval(spark, any_data):
    pickups = [row[1] for row in split(any_data, 0)[1]]
    for start, end, actual, _ in collect_rows(
        predictions.hourly_volume_shortfalls(spark, any_data)
    ):
        assert actual == sum(start <= pickup < end for pickup in pickups)


def test_flags_overcharge_and_records_error_metrics(spark, warehouse):
    rows = [*generate_trips(1500), trip(amount=500.0)]
    estimates = expected_amounts(make_df(spark, rows), MAY)
    assert collect_rows(estimates.rows.filter("suspicious").select("total_amount")) == [
        (500.0,)
    ]

    errors = record_evaluation(warehouse, estimates, Run.start())
    training_median = median(row.total_amount for row in rows if row.pickup_ts < MAY)
    baseline_mae = fmean(
        abs(row.total_amount - training_median) for row in rows if row.pickup_ts >= MAY
    )
    assert errors.mean_absolute_error < errors.baseline_absolute_error
    assert errors.baseline_absolute_error == pytest.approx(baseline_mae, 0.01)
    assert warehouse.read(MODEL_EVALUATIONS).select(*errors.asDict()).collect() == [
        errors
    ]


def test_suggested_rules_are_executable_and_report_accurate_metrics(spark, any_data):
    suggested_df = rulebook.suggest_quality_rules(spark, any_data)
    existing_ids = {row[0] for row in read_rows(any_data, "quality_rules")}
    assert not any(
        row.is_enabled or row.rule_id in existing_ids for row in suggested_df.collect()
    )
    enabled_df = suggested_df.withColumn("is_enabled", ~suggested_df.is_enabled)
    result_df = run_expectations(
        enabled_df, {"trip_records": approved_trips(spark, any_data)}
    )
    metric_cols = ["rule_id", "invalid_records", "total_records", "invalid_percentage"]
    assert_same_rows(
        suggested_df.select(*metric_cols), collect_rows(result_df.select(*metric_cols))
    )


def test_suggested_rules_catch_injected_anomalies_with_few_false_positives(
    spark, tmp_path
):
    anomalies = [trip(amount=9000.0), trip(seconds=172_800)]
    anomalies += [trip(passengers=24.0), trip(passengers=1.5)]
    existing_rules = [
        (5, "trip_records", "too_dear", None, "total_amount > 900", True),
        (6, "trip_records", "free", None, "total_amount <= 0", False),
    ]
    tables = {
        "trip_records": generate_trips(4000) + anomalies * 3,
        "quality_rules": existing_rules,
    }
    suggested = rulebook.suggest_quality_rules(
        spark, write_tables(tmp_path, tables)
    ).collect()
    counts = {
        row.rule_name: (row.invalid_records, row.newly_invalid_records)
        for row in suggested
    }
    assert counts["amount_implausibly_high"] == (3, 0)
    assert (
        counts["seconds_implausibly_high"]
        == counts["passengers_implausibly_high"]
        == (3, 3)
    )
    assert counts["passenger_count_not_whole"] == (3, 3)
    assert "total_amount_not_positive" not in counts
    assert all(row.invalid_percentage <= 0.01 for row in suggested)


@pytest.mark.parametrize("scale", [1e-9, 1e40])
def test_suggests_outlier_threshold_at_any_scale(spark, tmp_path, scale):
    rows = [
        row._replace(total_amount=row.total_amount * scale)
        for row in generate_trips(500)
    ]
    folder = write_tables(tmp_path, {"trip_records": [*rows, trip(amount=1e4 * scale)]})
    suggested_df = rulebook.suggest_quality_rules(spark, folder)
    (rule,) = suggested_df.filter("rule_name = 'amount_implausibly_high'").collect()
    assert 30 * scale < float(rule.violation_sql.split()[-1]) < 1e4 * scale


def test_finds_only_injected_rejection_causes(spark, tmp_path):
    rng, rows = random.Random(9), []
    for row in generate_trips(20_000):
        if row.vendor_id == 2 and row.pickup_ts.hour == 3 and rng.random() < 0.8:
            row = row._replace(total_amount=-1.0)
        elif row.source_file == "feed1_2023-02.parquet" and rng.random() < 0.5:
            row = row._replace(passenger_count=None)
        elif rng.random() < 0.02:
            row = row._replace(dropoff_ts=None)
        rows.append(row)
    folder = write_tables(tmp_path, {"trip_records": rows})
    result = collect_rows(monitoring.explain_rejection_spikes(spark, folder))
    assert [(*row[:5], row[-1]) for row in result] == [
        (1, None, "feed1_2023-02.parquet", None, None, "passenger_count_null"),
        (2, 2, None, None, 3, "total_amount_negative"),
        (3, None, None, None, None, "dropoff_datetime_null"),
    ]


def test_finds_all_of_many_small_rejection_causes(spark, tmp_path):
    rows = [
        row._replace(source_file=str(i % 3000))
        for i, row in enumerate(generate_trips(60_000))
    ]
    rows[::5] = [row._replace(passenger_count=None) for row in rows[::5]]
    rows[1] = rows[1]._replace(vendor_id=None)
    folder = write_tables(tmp_path, {"trip_records": rows})
    *causes, residual = monitoring.explain_rejection_spikes(spark, folder).collect()
    assert sorted(int(cause.source_file) for cause in causes) == list(range(0, 3000, 5))
    assert sum(cause.explained_rejections for cause in causes) == 12_000
    assert (
        residual.rank,
        residual.explained_rejections,
        residual.cumulative_share,
    ) == (601, 1, 1.0)
    assert residual.main_rule == "vendor_id_null"


def test_meter_clock_reset_is_reported_as_rejection_cause(spark, tmp_path):
    reset_trips = [
        row._replace(pickup_ts=at("0001-01-01 08:00")) for row in generate_trips(100)
    ]
    folder = write_tables(
        tmp_path, {"trip_records": generate_trips(2000) + reset_trips}
    )
    (cause,) = monitoring.explain_rejection_spikes(spark, folder).collect()
    assert (cause.pickup_date.year, cause.explained_rejections) == (1, 100)


def test_uniform_rejections_return_only_residual_row(spark, tmp_path):
    rows = generate_trips(5000)
    rows[::10] = [row._replace(passenger_count=None) for row in rows[::10]]
    folder = write_tables(tmp_path, {"trip_records": rows})
    (residual,) = monitoring.explain_rejection_spikes(spark, folder).collect()
    assert (*residual[1:5], residual.explained_rejections) == (
        None,
        None,
        None,
        None,
        500,
    )


def test_rejection_cause_metrics_are_exact(spark, any_data):
    rows = [
        (
            (row[0], row[5], row[1] and row[1].date(), row[1] and row[1].hour),
            not is_approved(row),
        )
        for row in read_rows(any_data, "trip_records")
    ]
    explained_ids = set()
    for cause in monitoring.explain_rejection_spikes(spark, any_data).collect():
        matching_ids = {
            row_id
            for row_id, (dimensions, _) in enumerate(rows)
            if all(
                filter_value in (None, value)
                for filter_value, value in zip(cause[1:5], dimensions)
            )
        }
        rejected_ids = {row_id for row_id in matching_ids if rows[row_id][1]}
        assert (cause.total_records, cause.rejected_records) == (
            len(matching_ids),
            len(rejected_ids),
        )
        assert cause.explained_rejections == len(rejected_ids - explained_ids)
        explained_ids |= rejected_ids
        assert cause.cumulative_share == len(explained_ids) / sum(
            is_rejected for _, is_rejected in rows
        )
