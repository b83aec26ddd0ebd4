"""Queries for monthly average amount and hourly average passengers, plus related analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.operators import analytics
from tripsieve.plans import gold
from tripsieve.plans.dataset import SILVER, Dataset
from tripsieve.plans.silver import publish_silver
from tripsieve.queries.common import (
    APPROVED_SQL,
    IN_MAY_SQL,
    IN_PERIOD_SQL,
    MONTH_SQL,
    SILVER_SQL,
    TRIP_SQL,
    approved_trips,
    bronze_trips,
    rounded_mean_sql,
    warehouse_over_trips,
)
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Period, Run
from tripsieve.trips import (
    EXPECTED_PERIOD,
    REPORTED_MONTH,
    TRIP_COLUMNS,
    TRIPS,
    trip_dataset,
)

DASHBOARD = "gold_dashboard"


def monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average total amount of approved trips by pickup month."""
    result = gold.monthly_gold(approved_trips(spark, data_dir), TRIPS)
    return analytics.sort_by_bucket(result, "reference_month")


MONTHLY_AVERAGE_SQL = f"""
SELECT {MONTH_SQL} AS reference_month, count(*) AS total_trips,
       {rounded_mean_sql("total_amount")} AS avg_total_amount
FROM {SILVER_SQL} GROUP BY ALL
"""


def hourly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average passenger count of approved trips in May by pickup hour."""
    result = gold.hourly_gold(approved_trips(spark, data_dir), TRIPS)
    return analytics.sort_by_bucket(result, "pickup_hour")


HOURLY_AVERAGE_SQL = f"""
SELECT hour(pickup_ts)::INT AS pickup_hour, count(*) AS total_trips,
       {rounded_mean_sql("passenger_count")} AS avg_passenger_count
FROM {SILVER_SQL} WHERE {IN_MAY_SQL} GROUP BY ALL
"""


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both Gold tables from the stored Silver table and return their union."""
    warehouse = _publish_silver_and_gold(spark, data_dir, TRIPS)
    return gold.union_gold_tables(gold.stored_gold(warehouse, TRIPS), "total_trips")


STACKED_GOLD_SQL = f"""
SELECT 'gold_monthly_amount' AS table_name, reference_month AS bucket, total_trips,
       avg_total_amount AS average
FROM ({MONTHLY_AVERAGE_SQL})
UNION ALL
SELECT 'gold_hourly_passengers', printf('%02d', pickup_hour), total_trips, avg_passenger_count
FROM ({HOURLY_AVERAGE_SQL})
"""


def sql_answers_check(
    spark: SparkSession, data_dir: str, period: Period = REPORTED_MONTH
) -> DataFrame:
    """Compute both aggregates from Silver in Spark SQL and reconcile them with stored Gold."""
    dataset = trip_dataset(hourly=period)
    warehouse = _publish_silver_and_gold(spark, data_dir, dataset)
    silver_table = warehouse.qualified(SILVER)
    sql_results = {
        dataset.monthly.table: analytics.monthly_average_sql(spark, silver_table),
        dataset.hourly.table: analytics.hourly_average_sql(spark, silver_table, period),
    }
    sql_df = gold.union_gold_tables(sql_results, "total_trips")
    gold_df = gold.union_gold_tables(gold.stored_gold(warehouse, dataset), "gold_trips")
    matches = F.expr(
        "total_trips <=> gold_trips AND average <=> gold_average AS matches_gold"
    )
    return sql_df.join(
        gold_df.withColumnRenamed("average", "gold_average"),
        ["table_name", "bucket"],
        "left",
    ).select(*sql_df.columns, matches)


CHECKED_ANSWERS_SQL = f"SELECT *, true AS matches_gold FROM ({STACKED_GOLD_SQL})"


def silver_period_extract(
    spark: SparkSession, data_dir: str, period: Period = REPORTED_MONTH
) -> DataFrame:
    """Publish Silver and extract the trips in a half-open period, using partition pruning."""
    warehouse = warehouse_over_trips(spark, data_dir)
    publish_silver(warehouse, TRIPS, Run.start())
    trips = analytics.filter_period(
        warehouse.read(SILVER), "pickup_ts", period, TRIPS.partition_by
    )
    return trips.select(*TRIP_COLUMNS, "source_file", "ingestion_run_id")


MAY_EXTRACT_SQL = f"""
SELECT {TRIP_SQL}, source_file, ingestion_run_id FROM {SILVER_SQL} WHERE {IN_MAY_SQL}
"""


def bucket_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months and hours with the highest and lowest Gold averages, including ties."""
    results = gold.gold_results(approved_trips(spark, data_dir), TRIPS)
    buckets = gold.union_gold_tables(results, "total_trips")
    return analytics.bucket_extremes(buckets, "table_name", "average").select(
        "table_name", "extreme", "bucket", "total_trips", "average"
    )


BUCKET_EXTREMES_SQL = " UNION ALL ".join(f"""
    SELECT table_name, '{extreme}' AS extreme, bucket, total_trips, average
    FROM ({STACKED_GOLD_SQL}) WHERE isfinite(average)
    QUALIFY rank() OVER (PARTITION BY table_name ORDER BY average {direction}) = 1
    """ for extreme, direction in (("HIGHEST", "DESC"), ("LOWEST", "ASC")))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total fleet revenue per month and its average across months."""
    return analytics.monthly_revenue(approved_trips(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""
SELECT {MONTH_SQL} AS reference_month, count(*) AS total_trips, sum(total_amount) AS revenue,
       avg(sum(total_amount)) OVER () AS avg_monthly_revenue
FROM {SILVER_SQL} WHERE isfinite(total_amount) GROUP BY reference_month
"""


def hourly_passenger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average and peak passenger totals for each pickup hour across days in May."""
    return analytics.hourly_passenger_load(
        approved_trips(spark, data_dir), REPORTED_MONTH
    )


HOURLY_PASSENGER_LOAD_SQL = f"""
WITH loads AS (
    SELECT slot, coalesce(sum(passenger_count), 0) AS boarded
    FROM range(TIMESTAMP '2023-05-01', TIMESTAMP '2023-06-01', INTERVAL 1 HOUR) AS hours(slot)
    LEFT JOIN (SELECT * FROM {SILVER_SQL} WHERE isfinite(passenger_count))
        ON slot = date_trunc('hour', pickup_ts)
    GROUP BY slot
)
SELECT hour(slot)::INT AS pickup_hour, avg(boarded) AS avg_passengers,
       max(boarded) AS peak_passengers, first(slot::DATE ORDER BY boarded DESC, slot) AS peak_date
FROM loads GROUP BY ALL
"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a dashboard cube of both measures by month, hour and vendor, with all subtotals."""
    cube = analytics.cube_of_means(
        approved_trips(spark, data_dir),
        "pickup_ts",
        "vendor_id",
        {"avg_total_amount": "total_amount", "avg_passenger_count": "passenger_count"},
        hour_as="pickup_hour",
        count_as="total_trips",
    )
    warehouse = Warehouse.fresh(spark)
    warehouse.replace(DASHBOARD, cube, run=Run.start())
    return warehouse.read(DASHBOARD)


DASHBOARD_CUBE_SQL = f"""
SELECT reference_month, pickup_hour, vendor_id, count(*) AS total_trips,
       avg(total_amount) AS avg_total_amount, avg(passenger_count) AS avg_passenger_count
FROM (SELECT *, {MONTH_SQL} AS reference_month, hour(pickup_ts)::INT AS pickup_hour
      FROM {SILVER_SQL})
GROUP BY CUBE (reference_month, pickup_hour, vendor_id)
HAVING count(*) > 0
"""


def rejection_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how rejecting trips with valid fares affects the monthly average and revenue."""
    return analytics.rejection_bias(
        bronze_trips(spark, data_dir), TRIPS.rules, EXPECTED_PERIOD
    )


REJECTION_BIAS_SQL = f"""
SELECT {MONTH_SQL} AS reference_month, count(*) AS usable_trips,
       count(*) FILTER (NOT {APPROVED_SQL}) AS rejected_trips,
       coalesce(sum(total_amount) FILTER (NOT {APPROVED_SQL}), 0) AS rejected_amount,
       avg(total_amount) AS avg_usable_amount,
       avg(total_amount) FILTER ({APPROVED_SQL}) AS avg_approved_amount
FROM trip_records WHERE {IN_PERIOD_SQL} AND isfinite(total_amount) AND total_amount >= 0
GROUP BY ALL
"""


def _publish_silver_and_gold(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> Warehouse:
    """Create a new namespace and publish Silver and Gold to it."""
    warehouse = warehouse_over_trips(spark, data_dir)
    run = Run.start()
    publish_silver(warehouse, dataset, run)
    gold.build_gold(warehouse, dataset, run)
    return warehouse
