"""Tests for the standard data quality rules and the invariants of approved/rejected routing."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import INF, NAN, make_df, is_approved, trip
from tests.support import assert_same_rows, collect_rows
from tripsieve.operators import metrics, validation
from tripsieve.trips import FINITE_RULES, TRIPS

ALL_NULL_FIELDS = dict(
    pickup=None, seconds=None, vendor=None, passengers=None, amount=None
)
EDGE_CASES = {
    "clean": (trip(), ""),
    "zeros at the period's start": (
        trip("2023-01-01", 1, passengers=0.0, amount=0.0),
        "",
    ),
    "negative zero": (trip(passengers=-0.0, amount=-0.0), ""),
    "drop-off after the period": (trip("2023-05-31 23:59:59.999999"), ""),
    "across a daylight-saving gap": (trip("2023-03-12 02:30", 2400), ""),
    "not finite": (trip(passengers=INF, amount=NAN), ""),
    "no vendor": (trip(vendor=None), "vendor_id_null"),
    "no pickup": (trip(None), "pickup_datetime_null"),
    "no drop-off": (trip(seconds=None), "dropoff_datetime_null"),
    "no passenger count": (trip(passengers=None), "passenger_count_null"),
    "negative passengers": (trip(passengers=-1.0), "passenger_count_negative"),
    "no amount": (trip(amount=None), "total_amount_null"),
    "refund": (trip(amount=-0.01), "total_amount_negative"),
    "negative infinity": (trip(amount=-INF), "total_amount_negative"),
    "no duration": (trip(seconds=0), "dropoff_before_or_equal_pickup"),
    "just before the period": (
        trip("2022-12-31 23:59:59"),
        "pickup_outside_expected_period",
    ),
    "at the period's end": (trip("2023-06-01"), "pickup_outside_expected_period"),
    "all null": (
        trip(**ALL_NULL_FIELDS),
        "vendor_id_null|pickup_datetime_null|dropoff_datetime_null|passenger_count_null"
        "|total_amount_null",
    ),
    "many faults": (
        trip("2024-01-01 10:00", -3600, vendor=None, passengers=-2.0, amount=-5.0),
        "vendor_id_null|passenger_count_negative|total_amount_negative"
        "|dropoff_before_or_equal_pickup|pickup_outside_expected_period",
    ),
}

nullable_floats = st.none() | st.floats()
trip_strategy = st.builds(
    trip,
    st.none() | st.datetimes(datetime(2022, 12, 1), datetime(2023, 7, 1)),
    st.none() | st.integers(-5, 50),
    vendor=st.none() | st.integers(1, 3),
    passengers=nullable_floats,
    amount=nullable_floats,
)


@pytest.mark.parametrize("case", EDGE_CASES)
def test_edge_cases_list_reject_reasons_in_rule_order(spark, case):
    row, reason = EDGE_CASES[case]
    validated = validation.validate(make_df(spark, [row]), TRIPS.rules).first()
    assert validated.dq_reject_reason == reason
    assert validated.dq_status == ("REJECTED" if reason else "APPROVED")


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(trip_strategy, max_size=40))
def test_routes_each_row_to_either_approved_or_rejected(spark, rows):
    trips_df = make_df(spark, rows)
    approved_df = validation.approved_rows(trips_df, TRIPS.rules)
    rejected_df = validation.rejected_rows(trips_df, TRIPS.rules)
    assert_same_rows(approved_df, filter(is_approved, rows))
    assert_same_rows(approved_df.union(rejected_df.select(*trips_df.columns)), rows)
    assert validation.rejected_rows(approved_df, TRIPS.rules).isEmpty()

    reasons = collect_rows(rejected_df.select("dq_reject_reason"))
    metric_rows = collect_rows(metrics.rule_metrics(trips_df, TRIPS.rules))
    reason_counts = Counter(name for (reason,) in reasons for name in reason.split("|"))
    assert {
        rule: invalid for rule, invalid, *_ in metric_rows if invalid
    } == reason_counts


def test_finite_rules_reject_nan_and_infinity(spark):
    trips_df = make_df(
        spark, [trip(passengers=INF, amount=NAN), trip(amount=None), trip()]
    )
    reasons_df = validation.validate(trips_df, TRIPS.rules + FINITE_RULES).select(
        "dq_reject_reason"
    )
    non_finite_reason = "passenger_count_not_finite|total_amount_not_finite"
    assert collect_rows(reasons_df) == [
        (non_finite_reason,),
        ("total_amount_null",),
        ("",),
    ]


def test_empty_rule_set_approves_all_rows(spark):
    trips_df = make_df(spark, [trip(**ALL_NULL_FIELDS)])
    assert validation.validate(trips_df, []).first()[-2:] == ("", "APPROVED")
    assert validation.rule_violations(trips_df, []).isEmpty()
    assert metrics.rule_metrics(trips_df, []).isEmpty()
    assert collect_rows(metrics.scorecard(trips_df, [], "vendor_id")) == [
        (None, 1, 0, 0.0, None, 0)
    ]


def test_ranks_rules_by_descending_violation_count_then_name(spark):
    trips_df = make_df(
        spark, [trip(vendor=None), trip(amount=None), *[trip(seconds=0)] * 2]
    )
    ranked = collect_rows(
        metrics.rank_rules_by_violations(metrics.rule_metrics(trips_df, TRIPS.rules))
    )
    assert ranked[:4] == [
        ("dropoff_before_or_equal_pickup", 2, 4, 0.5, 1),
        ("total_amount_null", 1, 4, 0.25, 2),
        ("vendor_id_null", 1, 4, 0.25, 3),
        ("dropoff_datetime_null", 0, 4, 0.0, 4),
    ]
