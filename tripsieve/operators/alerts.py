"""Volume and data quality alerts. Rows are aggregated by day before any sorting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.functions.clock import to_day, timestamp_literal, seconds_between
from tripsieve.operators.analytics import build_time_spine, filter_period
from tripsieve.operators.metrics import rejection_rates, rule_metrics
from tripsieve.spec import Period, Rule

MAX_REJECTION_RATE = Fraction(1, 10)


def exceeds_rejection_threshold(max_rate: Fraction = MAX_REJECTION_RATE) -> Column:
    """Check ``rejected_records / total_records > max_rate`` using integer arithmetic."""
    return F.expr(
        f"rejected_records * {max_rate.denominator} > total_records * {max_rate.numerator}"
    )


def rejection_rate_alert(
    df: DataFrame,
    rules: Sequence[Rule],
    group_col: str,
    max_rate: Fraction = MAX_REJECTION_RATE,
) -> DataFrame:
    """Return the rejection rate per group, setting ``alert`` where it exceeds ``max_rate``."""
    return rejection_rates(df, rules, [group_col]).withColumn(
        "alert", exceeds_rejection_threshold(max_rate)
    )


def sliding_rejection_rates(
    df: DataFrame,
    rules: Sequence[Rule],
    time_col: str,
    window_duration: str,
    slide_duration: str,
) -> DataFrame:
    """Return the rejection rate of each non-empty sliding window. Supports streaming input."""
    rates = rejection_rates(
        df, rules, [F.window(time_col, window_duration, slide_duration)]
    )
    return rates.withColumn("window", F.col("window.start")).withColumnRenamed(
        "window", "period_start"
    )


def volume_drop(
    df: DataFrame, time_col: str, period: Period, min_ratio: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Count daily ``records`` and set ``alert`` below ``min_ratio`` of the previous day's count."""
    daily = (
        filter_period(df, time_col, period)
        .groupBy(to_day(time_col).alias("day"))
        .count()
    )
    day_spine = build_time_spine(
        df.sparkSession, period, timedelta(days=1), "start"
    ).select(to_day("start").alias("day"), F.lit(0).alias("count"))
    # An unpartitioned window is safe here: one row per day, regardless of input size.
    previous_records = F.lag("records").over(Window.orderBy("day"))
    drop_condition = (
        f"records * {min_ratio.denominator} < previous_records * {min_ratio.numerator}"
    )
    return (
        daily.unionByName(day_spine)
        .groupBy("day")
        .agg(F.sum("count").alias("records"))
        .withColumn("previous_records", previous_records)
        .selectExpr(
            "*",
            "try_divide(records, previous_records) AS volume_ratio",
            f"coalesce({drop_condition}, false) AS alert",
        )
    )


def rule_rate_spikes(
    trips: DataFrame,
    rules: Sequence[Rule],
    *,
    baseline_days: int = 7,
    factor: int = 3,
    min_violations: int = 5,
) -> DataFrame:
    """Find days on which a rule's violation rate exceeds ``factor`` times its trailing baseline."""
    dated = trips.filter("pickup_ts IS NOT NULL").withColumn(
        "pickup_date", to_day("pickup_ts")
    )
    baseline_window = (
        Window.partitionBy("quality_rule")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-baseline_days, -1)
    )
    # Compare rates by cross-multiplying. Use decimals because the products can overflow 64 bits.
    spike_condition = (
        "CAST(invalid_records AS DECIMAL(19)) * baseline_total"
        f" > CAST(baseline_invalid * {factor} AS DECIMAL(19)) * total_records"
    )
    return (
        rule_metrics(dated, rules, ["pickup_date"])
        .drop("invalid_percentage")
        .withColumns(
            {
                "baseline_invalid": F.sum("invalid_records").over(baseline_window),
                "baseline_total": F.sum("total_records").over(baseline_window),
            }
        )
        .filter(f"invalid_records >= {min_violations} AND {spike_condition}")
    )


def find_time_gaps(
    df: DataFrame,
    group_col: str,
    time_col: str,
    period: Period,
    min_gap_hours: int = 24,
) -> DataFrame:
    """Find gaps of at least ``min_gap_hours`` in each source's timestamps, up to the period's end.

    Such a gap cannot fall within one calendar day, so only each day's first and last timestamps
    are needed. The window therefore holds one row per day, regardless of the source's volume.
    """
    if min_gap_hours < 24:
        raise ValueError("a silence must last at least a day")
    daily_bounds = (
        filter_period(df, time_col, period)
        .filter(F.isnotnull(group_col))
        .groupBy(group_col, to_day(time_col))
        .agg(F.min(time_col).alias("first_time"), F.max(time_col).alias("silent_from"))
    )
    resumed_at = F.lead("first_time").over(
        Window.partitionBy(group_col).orderBy("first_time")
    )
    return (
        daily_bounds.withColumn("resumed_at", resumed_at)
        .withColumn(
            "silent_until", F.coalesce("resumed_at", timestamp_literal(period.end))
        )
        .filter(f"silent_until >= silent_from + INTERVAL {min_gap_hours} HOURS")
        .select(
            group_col,
            "silent_from",
            "silent_until",
            (seconds_between("silent_from", "silent_until") / 3600).alias(
                "silent_hours"
            ),
            F.isnotnull("resumed_at").alias("resumed"),
        )
    )
