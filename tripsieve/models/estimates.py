"""Per-trip estimates of passenger count and expected total amount."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.functions.clock import is_weekend, timestamp_sql, seconds_between_sql
from tripsieve.functions.numbers import is_finite, is_finite_sql
from tripsieve.models.effects import fit_effects
from tripsieve.models.evaluation import Estimates, holdout_errors
from tripsieve.operators.validation import approved_rows
from tripsieve.spec import Rule

MISSING_PASSENGERS_RULE = "passenger_count_null"


def impute_passengers(
    trips: DataFrame, rules: Sequence[Rule], holdout_from: datetime
) -> Estimates:
    """Impute passenger counts from vendor, pickup hour and a weekend flag.

    The model is trained on approved trips before ``holdout_from``. The output contains the later
    approved trips (``row_role`` ``holdout``) and the trips whose only violation is a missing
    passenger count (``imputed``).
    """
    valid_df = approved_rows(
        trips, [rule for rule in rules if rule.name != MISSING_PASSENGERS_RULE]
    )
    has_count = is_finite_sql("passenger_count")
    is_holdout = f"pickup_ts >= {timestamp_sql(holdout_from)}"
    train_df = valid_df.filter(f"{has_count} AND NOT {is_holdout}")
    model = fit_effects(
        train_df,
        target=F.col("passenger_count"),
        features={
            "_vendor": F.col("vendor_id"),
            "_hour": F.hour("pickup_ts"),
            "_weekend": is_weekend("pickup_ts"),
        },
        terms=[["_vendor"], ["_weekend", "_hour"]],
        prior_rows=5,
    )
    role = F.expr("if(passenger_count IS NULL, 'imputed', 'holdout') AS row_role")
    scoring_df = valid_df.filter(
        f"passenger_count IS NULL OR ({has_count} AND {is_holdout})"
    ).select(role, "*")
    # Keep the estimate finite even if the sum of very large counts overflows.
    clamped = F.least(
        F.greatest("estimated_passengers", F.lit(0)), F.lit(sys.float_info.max)
    )
    predictions = model.predict(scoring_df, "estimated_passengers").withColumn(
        "estimated_passengers", clamped
    )
    errors = holdout_errors(
        predictions.filter("row_role = 'holdout'"),
        "passenger_count",
        "estimated_passengers",
        baseline=F.lit(model.mean),
    )
    return Estimates("passenger count", predictions, errors)


def expected_amounts(
    silver: DataFrame, holdout_from: datetime, factor: float = 3
) -> Estimates:
    """Predict each holdout trip's amount and flag charges above ``factor`` times the prediction.

    Duration, time of day and vendor tariff are multiplicative, so the additive model is fitted to
    the log amount. This also keeps overcharges in the training data from inflating predictions.
    Duration is bucketed rather than fitted linearly, because a meter left running for days does
    not increase the fare.
    """
    priced_df = silver.filter(is_finite("total_amount"))
    is_holdout = f"pickup_ts >= {timestamp_sql(holdout_from)}"
    train_df = priced_df.filter(f"NOT {is_holdout}")
    log2_minutes = f"log2(1 + {seconds_between_sql('pickup_ts', 'dropoff_ts')} / 60)"
    model = fit_effects(
        train_df,
        target=F.log1p("total_amount"),
        features={
            "_duration": F.expr(f"floor(8 * {log2_minutes})"),
            "_hour": F.hour("pickup_ts"),
            "_weekend": is_weekend("pickup_ts"),
            "_vendor": F.col("vendor_id"),
        },
        terms=[["_duration"], ["_weekend", "_hour"], ["_vendor"]],
        prior_rows=0.5,
    )
    predictions = (
        model.predict(priced_df.filter(is_holdout), "expected_amount")
        .withColumn(
            "expected_amount", F.expr("expm1(least(greatest(expected_amount, 0), 700))")
        )
        .withColumn(
            "suspicious", F.col("total_amount") > factor * F.col("expected_amount")
        )
    )
    median = train_df.agg(F.percentile_approx("total_amount", 0.5)).scalar()
    errors = holdout_errors(
        predictions, "total_amount", "expected_amount", baseline=median
    )
    return Estimates("expected amount", predictions, errors)
