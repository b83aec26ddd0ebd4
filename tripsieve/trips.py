"""Taxi trip dataset definition: schema contract, nine validation rules and two gold tables."""

from __future__ import annotations

from tripsieve.operators.rules import (
    at_least,
    finite,
    not_null,
    strictly_after,
    within_period,
)
from tripsieve.plans.dataset import Dataset, HourlyGold, MonthlyGold
from tripsieve.spec import Contract, Field, Period, Rule

# Date range covered by the source feeds, and the month used for the hourly aggregation.
EXPECTED_PERIOD = Period.of("2023-01-01", "2023-06-01")
REPORTED_MONTH = Period.month(2023, 5)

TRIP_CONTRACT = Contract(
    (
        Field("vendor_id", "bigint"),
        Field("pickup_ts", "timestamp_ntz"),
        Field("dropoff_ts", "timestamp_ntz"),
        Field("passenger_count", "double"),
        Field("total_amount", "double"),
    )
)
TRIP_COLUMNS = TRIP_CONTRACT.names

# NaN and positive infinity pass the standard rules. Add these rules to exclude them from averages.
FINITE_RULES = (
    finite("passenger_count_not_finite", "passenger_count"),
    finite("total_amount_not_finite", "total_amount"),
)


def trip_rules(period: Period = EXPECTED_PERIOD) -> tuple[Rule, ...]:
    """Return the standard validation rules.

    Rule names appear in the output as rejection reasons, in the order defined here.
    """
    return (
        not_null("vendor_id_null", "vendor_id"),
        not_null("pickup_datetime_null", "pickup_ts"),
        not_null("dropoff_datetime_null", "dropoff_ts"),
        not_null("passenger_count_null", "passenger_count"),
        at_least("passenger_count_negative", "passenger_count", 0),
        not_null("total_amount_null", "total_amount"),
        at_least("total_amount_negative", "total_amount", 0),
        strictly_after("dropoff_before_or_equal_pickup", "dropoff_ts", "pickup_ts"),
        within_period("pickup_outside_expected_period", "pickup_ts", period),
    )


def trip_dataset(
    period: Period = EXPECTED_PERIOD, hourly: Period = REPORTED_MONTH
) -> Dataset:
    """Build the dataset definition for trips picked up within ``period``.

    ``hourly`` sets the date range for the hourly passenger count aggregation.
    """
    return Dataset(
        contract=TRIP_CONTRACT,
        event_time="pickup_ts",
        partition_prefix="pickup",
        rules=trip_rules(period),
        monthly=MonthlyGold(
            table="gold_monthly_amount",
            measure="total_amount",
            count_as="total_trips",
            mean_as="avg_total_amount",
        ),
        hourly=HourlyGold(
            table="gold_hourly_passengers",
            measure="passenger_count",
            period=hourly,
            hour_as="pickup_hour",
            count_as="total_trips",
            mean_as="avg_passenger_count",
        ),
    )


TRIPS = trip_dataset()
