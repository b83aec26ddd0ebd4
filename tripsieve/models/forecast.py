"""Hourly trip forecasting with weekly seasonality and a damped trend, and shortfall detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.functions.clock import hour_start, is_weekend, timestamp_sql
from tripsieve.functions.numbers import safe_ratio
from tripsieve.models.evaluation import Estimates, holdout_errors
from tripsieve.operators.analytics import build_time_spine, filter_period
from tripsieve.runtime import checkpoint
from tripsieve.spec import Period


def forecast_hourly_volume(
    trips: DataFrame,
    history: Period,
    horizon: Period,
    *,
    prior_trips: int = 500,
    trend_damping: float = 0.5,
) -> Estimates:
    """Fit on the hourly trip counts in ``history`` and forecast every hour in ``horizon``.

    The baseline for each hour of the week is its day-of-week mean times the workday or weekend
    hourly profile. The estimate shifts toward that hour's own mean as its trip count grows past
    ``prior_trips``. The trend is extrapolated at ``trend_damping`` times its fitted slope.
    After the initial aggregation, every step operates on one row per calendar hour.
    """
    if horizon.start < history.end:
        raise ValueError("the horizon must not start before the history ends")
    period = Period(history.start, horizon.end)
    cutoff = timestamp_sql(history.end)
    pickups = filter_period(trips, "pickup_ts", period).selectExpr(
        "pickup_ts", "1 AS trips"
    )
    hour_spine = build_time_spine(
        trips.sparkSession, period, timedelta(hours=1), "pickup_ts"
    )
    hourly = (
        pickups.unionByName(hour_spine.withColumn("trips", F.lit(0)))
        .groupBy(hour_start("pickup_ts").alias("hour_start"))
        .agg(F.sum("trips").alias("actual_trips"))
        .withColumns(
            {
                # Null outside the history to prevent future data from leaking into the fit.
                "seen": F.expr(f"if(hour_start < {cutoff}, actual_trips, NULL)"),
                "day": F.expr(f"date_diff(date(hour_start), date({cutoff}))"),
                "weekday": F.weekday("hour_start"),
                "weekend": is_weekend("hour_start"),
                "hour": F.hour("hour_start"),
            }
        )
        .repartition(1)
    )
    hour_factor = safe_ratio(
        F.expr("avg(seen) OVER (PARTITION BY weekend, hour)"),
        F.expr("avg(seen) OVER (PARTITION BY weekend)"),
    )
    hour_window = "OVER (PARTITION BY weekday, hour)"
    observed = f"sum(seen) {hour_window}"
    baseline = f"count(seen) {hour_window} * smooth"
    smoothed_ratio = f"({observed} + {prior_trips}) / ({baseline} + {prior_trips})"
    day_ratio = "try_divide(sum(seen) OVER (PARTITION BY day), sum(usual) OVER (PARTITION BY day))"
    trend = (
        "regr_intercept(relative, day) OVER ()"
        f" + regr_slope(relative, day) OVER () * day * {trend_damping}D"
    )
    forecast = checkpoint(
        hourly.withColumn(
            "smooth", hour_factor * F.expr("avg(seen) OVER (PARTITION BY weekday)")
        )
        .withColumn("usual", F.expr(f"smooth * {smoothed_ratio}"))
        .withColumn("relative", F.expr(day_ratio))
        .selectExpr(
            "hour_start",
            "actual_trips",
            f"greatest(usual * coalesce({trend}, 1), 0) AS forecast_trips",
            "avg(seen) OVER () AS mean_trips",
        )
        .filter(f"hour_start >= {timestamp_sql(horizon.start)}")
    )
    errors = holdout_errors(
        forecast, "actual_trips", "forecast_trips", F.col("mean_trips")
    )
    return Estimates("hourly volume", forecast.drop("mean_trips"), errors)


def volume_shortfalls(
    forecast: DataFrame,
    *,
    window_hours: int = 6,
    min_ratio: float = 0.5,
    llr_threshold: float = 12,
) -> DataFrame:
    """Find intervals where actual trips fall below ``min_ratio`` times the forecast.

    A single low-volume hour is weak evidence, so rolling windows of ``window_hours`` are scored
    by their Poisson log-likelihood ratio (LLR). Overlapping flagged windows are merged into one
    shortfall, from the start of the first hour below ``min_ratio`` to the end of the last.
    """
    # Unpartitioned windows are safe here: one row per horizon hour, regardless of input size.
    time_window = Window.orderBy("hour_start")
    rolling = time_window.rowsBetween(1 - window_hours, 0)
    actual = F.sum("actual_trips").over(rolling)
    expected = F.sum("forecast_trips").over(rolling)
    llr = (
        expected - actual + F.zeroifnull(actual * F.ln(F.try_divide(actual, expected)))
    )
    ends_low_window = (actual < min_ratio * expected) & (llr >= llr_threshold)
    in_low_window = F.max("ends_short_span").over(
        time_window.rowsBetween(0, window_hours - 1)
    )
    is_low = F.col("actual_trips") < min_ratio * F.col("forecast_trips")
    low_hour = F.when(is_low, F.col("hour_start"))
    interval_window = Window.partitionBy("stretch")
    return (
        forecast.withColumn("ends_short_span", ends_low_window)
        .withColumn("in_short_span", in_low_window)
        .withColumn("stretch", F.count_if(~F.col("in_short_span")).over(time_window))
        .filter("in_short_span")
        .withColumn("first_hour", F.min(low_hour).over(interval_window))
        .withColumn("last_hour", F.max(low_hour).over(interval_window))
        .filter("hour_start BETWEEN first_hour AND last_hour")
        .groupBy(F.col("first_hour").alias("short_from"))
        .agg(
            F.expr("max(last_hour) + INTERVAL 1 HOUR AS short_until"),
            F.sum("actual_trips").alias("actual_trips"),
            F.sum("forecast_trips").alias("forecast_trips"),
        )
    )
