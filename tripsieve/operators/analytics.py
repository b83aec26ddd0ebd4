"""Business aggregates by month and hour.

Map-side partial aggregation means that skew toward one month or vendor adds no cost. Windows and
sorts run only on the aggregated results, whose size is bounded by the number of time buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.functions.clock import (
    to_day,
    hour_start,
    in_period_sql,
    timestamp_sql,
    month_label,
    month_start,
)
from tripsieve.functions.names import quoted
from tripsieve.functions.numbers import is_finite, is_finite_sql
from tripsieve.operators.validation import violates_any
from tripsieve.spec import Period, Rule

MONTHLY_AMOUNT_STATEMENT = """
    SELECT printf('%04d-%02d', pickup_year, pickup_month) AS reference_month,
           count(*) AS total_trips, round(avg(total_amount), 2) AS avg_total_amount
    FROM IDENTIFIER(:silver)
    GROUP BY pickup_year, pickup_month
    ORDER BY reference_month
"""

HOURLY_PASSENGERS_STATEMENT = """
    SELECT hour(pickup_ts) AS pickup_hour,
           count(*) AS total_trips, round(avg(passenger_count), 2) AS avg_passenger_count
    FROM IDENTIFIER(:silver)
    WHERE pickup_year * 100 + pickup_month BETWEEN :first_month AND :last_month
      AND pickup_ts >= CAST(:period_start AS TIMESTAMP_NTZ)
      AND pickup_ts < CAST(:period_end AS TIMESTAMP_NTZ)
    GROUP BY pickup_hour
    ORDER BY pickup_hour
"""


def filter_period(
    df: DataFrame, time_col: str, period: Period, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Filter rows to a half-open period.

    Spark cannot prune year and month partitions from a timestamp predicate, so pass those
    columns in ``partition_by`` to read only the months that overlap the period.
    """
    if partition_by:
        year_col, month_col = map(quoted, partition_by)
        first_month, last_month = _month_range(period)
        df = df.filter(
            f"{year_col} * 100 + {month_col} BETWEEN {first_month} AND {last_month}"
        )
    return df.filter(in_period_sql(time_col, period))


def build_time_spine(
    spark: SparkSession, period: Period, step: timedelta, name: str
) -> DataFrame:
    """Generate timestamps ``step`` apart over a period, for filling in empty days or hours."""
    num_steps = -((period.start - period.end) // step)
    ts_expr = f"{timestamp_sql(period.start)} + id * INTERVAL '{step.total_seconds():f}' SECOND"
    return spark.range(0, num_steps, 1, 1).select(F.expr(ts_expr).alias(name))


def sort_by_bucket(df: DataFrame, bucket_col: str) -> DataFrame:
    """Sort an aggregate by its month or hour. Tables do not preserve row order, so sort on read."""
    return df.orderBy(bucket_col)


def preview(
    df: DataFrame, num_rows: int = 10, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by``, or arbitrary rows if it is empty."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def monthly_average(
    df: DataFrame, time_col: str, value_col: str, *, count_as: str, mean_as: str
) -> DataFrame:
    """Return the row count and mean per ``reference_month``, rounded half up to two decimals."""
    return (
        df.groupBy(month_start(time_col).alias("reference_month"))
        .agg(F.count("*").alias(count_as), F.round(F.avg(value_col), 2).alias(mean_as))
        .withColumn("reference_month", month_label("reference_month"))
    )


def hourly_average(
    df: DataFrame,
    time_col: str,
    value_col: str,
    *,
    hour_as: str,
    count_as: str,
    mean_as: str,
) -> DataFrame:
    """Return the row count and mean per hour of day across all days, rounded to two decimals."""
    return df.groupBy(F.hour(time_col).alias(hour_as)).agg(
        F.count("*").alias(count_as), F.round(F.avg(value_col), 2).alias(mean_as)
    )


def monthly_average_sql(spark: SparkSession, silver_table: str) -> DataFrame:
    """Query a Silver trip table with SQL for the mean amount per month."""
    return spark.sql(MONTHLY_AMOUNT_STATEMENT, args={"silver": silver_table})


def hourly_average_sql(
    spark: SparkSession, silver_table: str, period: Period
) -> DataFrame:
    """Query a Silver trip table with SQL for a period's mean passenger count per hour of day."""
    first_month, last_month = _month_range(period)
    parameters = {
        "silver": silver_table,
        "first_month": first_month,
        "last_month": last_month,
        "period_start": period.start.isoformat(),
        "period_end": period.end.isoformat(),
    }
    return spark.sql(HOURLY_PASSENGERS_STATEMENT, args=parameters)


def bucket_extremes(buckets: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's buckets with the ``HIGHEST`` and ``LOWEST`` finite value, with ties."""
    value = quoted(value_col)
    window = f"OVER (PARTITION BY {quoted(group_col)})"
    labels_expr = (
        f"array(if({value} = max({value}) {window}, 'HIGHEST', NULL),"
        f" if({value} = min({value}) {window}, 'LOWEST', NULL))"
    )
    return (
        buckets.filter(is_finite(value_col))
        .withColumn("extreme", F.expr(labels_expr))
        .withColumn("extreme", F.explode("extreme"))
        .filter("extreme IS NOT NULL")
    )


def monthly_revenue(trips: DataFrame) -> DataFrame:
    """Sum the finite amounts per month and add the average monthly revenue to each row."""
    return (
        trips.filter(is_finite("total_amount"))
        .groupBy(month_start("pickup_ts").alias("reference_month"))
        .agg(F.count("*").alias("total_trips"), F.sum("total_amount").alias("revenue"))
        .withColumn("reference_month", month_label("reference_month"))
        .withColumn("avg_monthly_revenue", F.expr("avg(revenue) OVER ()"))
    )


def hourly_passenger_load(trips: DataFrame, period: Period) -> DataFrame:
    """Return the average and peak passenger totals per hour of day across the period's days."""
    boardings = (
        filter_period(trips, "pickup_ts", period)
        .filter(is_finite("passenger_count"))
        .select("pickup_ts", "passenger_count")
    )
    hour_spine = build_time_spine(
        trips.sparkSession, period, timedelta(hours=1), "pickup_ts"
    )
    return (
        boardings.unionByName(hour_spine.withColumn("passenger_count", F.lit(0.0)))
        .groupBy(
            F.hour("pickup_ts").alias("pickup_hour"), to_day("pickup_ts").alias("day")
        )
        .agg(F.sum("passenger_count").alias("boarded"))
        .groupBy("pickup_hour")
        .agg(
            F.avg("boarded").alias("avg_passengers"),
            F.max("boarded").alias("peak_passengers"),
            F.expr("min(struct(-boarded, day)).day AS peak_date"),
        )
    )


def clock_hour_passengers(trips: DataFrame) -> DataFrame:
    """Return the trip count and unrounded mean passenger count per non-empty calendar hour."""
    return trips.groupBy(hour_start("pickup_ts").alias("hour_start")).agg(
        F.count("*").alias("total_trips"),
        F.avg("passenger_count").alias("avg_passenger_count"),
    )


def cube_of_means(
    df: DataFrame,
    time_col: str,
    group_col: str,
    means: Mapping[str, str],
    *,
    hour_as: str,
    count_as: str,
) -> DataFrame:
    """Return counts and per-row ``means`` (output name to input column) for every subtotal.

    The dimensions are month, hour of day and ``group_col``; null marks a rolled-up dimension.
    Rows are pre-aggregated at the finest grain so the cube does not expand the input eightfold.
    """
    sum_exprs = (F.sum(column).alias(name) for name, column in means.items())
    pre_aggregated = df.groupBy(
        month_start(time_col).alias("reference_month"),
        F.hour(time_col).alias(hour_as),
        group_col,
    ).agg(F.count("*").alias("_rows"), *sum_exprs)
    return (
        pre_aggregated.withColumn("reference_month", month_label("reference_month"))
        .cube("reference_month", hour_as, group_col)
        .agg(
            F.sum("_rows").alias(count_as),
            *((F.sum(name) / F.sum("_rows")).alias(name) for name in means),
        )
    )


def rejection_bias(
    trips: DataFrame, rules: Sequence[Rule], period: Period
) -> DataFrame:
    """Compare the monthly mean of all finite, non-negative fares with that of the approved ones."""
    return (
        filter_period(trips, "pickup_ts", period)
        .filter(f"total_amount >= 0 AND {is_finite_sql('total_amount')}")
        .withColumn("rejected", violates_any(rules))
        .groupBy(month_start("pickup_ts").alias("reference_month"))
        .agg(
            F.expr("count(*) AS usable_trips"),
            F.expr("count_if(rejected) AS rejected_trips"),
            F.expr("sum(if(rejected, total_amount, 0)) AS rejected_amount"),
            F.expr("avg(total_amount) AS avg_usable_amount"),
            F.expr(
                "avg(total_amount) FILTER (WHERE NOT rejected) AS avg_approved_amount"
            ),
        )
        .withColumn("reference_month", month_label("reference_month"))
    )


def _month_range(period: Period) -> tuple[int, int]:
    """Return the first and last month as ``yyyymm``, or an empty range for an empty period."""
    months = [year * 100 + month for year, month in period.months()]
    return min(months, default=1), max(months, default=0)
