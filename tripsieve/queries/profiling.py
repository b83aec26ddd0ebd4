"""Data profiling queries for finding issues the quality rules miss and choosing thresholds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.functions.clock import seconds_between
from tripsieve.functions.numbers import is_finite
from tripsieve.operators import duplicates, profile
from tripsieve.operators.distribution import outlier_limits
from tripsieve.operators.resubmissions import resubmission_groups
from tripsieve.queries.common import (
    MONTH_SQL,
    PARTITION_SQL,
    SILVER_SQL,
    TRIP_SQL,
    approved_trips,
    bronze_trips,
)
from tripsieve.trips import TRIP_COLUMNS, TRIPS

MEASURES = ("passenger_count", "total_amount")
CLOCK_TOLERANCE = timedelta(seconds=30)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile Bronze's contract columns: nulls, distinct values, non-finite values and ranges."""
    return profile.column_profile(bronze_trips(spark, data_dir), TRIP_COLUMNS)


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS total_records,
           count(*) - count({name}) AS null_values, count(DISTINCT {name}) AS distinct_values,
           count(*) FILTER (NOT isfinite(number)) AS nonfinite_values,
           min(number) FILTER (isfinite(number)) AS min_number,
           max(number) FILTER (isfinite(number)) AS max_number,
           min(moment) AS min_time, max(moment) AS max_time
    FROM (SELECT *, {name if name in MEASURES else "NULL"}::DOUBLE AS number,
                 {name if name.endswith("_ts") else "NULL"}::TIMESTAMP AS moment
          FROM trip_records)
    """ for name in TRIP_COLUMNS)


def nonfinite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NaN and infinite values that pass validation and show their effect on monthly means."""
    trips = approved_trips(spark, data_dir)
    return profile.nonfinite_audit(trips, "pickup_ts", MEASURES, "total_trips")


NONFINITE_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT {MONTH_SQL} AS reference_month, '{name}' AS column_name, count(*) AS total_trips,
           count(*) FILTER (isnan({name})) AS nan_values,
           count(*) FILTER (isinf({name})) AS infinite_values,
           avg({name}) AS plain_average, avg({name}) FILTER (isfinite({name})) AS finite_average
    FROM {SILVER_SQL} GROUP BY reference_month
    """ for name in MEASURES)


def file_month_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by file and pickup month to expose rows dated before or after the file's month."""
    trips = TRIPS.with_partitions(bronze_trips(spark, data_dir))
    return profile.file_month_mismatch(trips, "source_file", TRIPS.partition_by)


FILE_MONTHS_SQL = f"""
SELECT source_file, {PARTITION_SQL}, count(*) AS total_records,
       date_diff('month', any_value(pickup_ts), try_strptime(
           regexp_extract(source_file, '_([0-9]{{4}}-[0-9]{{2}})[.]parquet$', 1), '%Y-%m'
       ))::INT AS months_late
FROM trip_records GROUP BY source_file, pickup_year, pickup_month
"""


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate trips in Silver, within a file or across files."""
    return duplicates.find_duplicate_rows(
        approved_trips(spark, data_dir), TRIP_COLUMNS, "source_file"
    )


DUPLICATE_TRIPS_SQL = f"""
SELECT {TRIP_SQL}, count(*) AS copies, count(DISTINCT source_file) AS files,
       min(source_file) AS first_file
FROM {SILVER_SQL} GROUP BY ALL HAVING copies > 1
"""


def redelivered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate another file's trips. Checksums only catch byte-identical files."""
    trips = approved_trips(spark, data_dir)
    return duplicates.count_redelivered_rows(
        trips, TRIP_COLUMNS, "source_file", "ingestion_timestamp"
    )


REDELIVERED_TRIPS_SQL = f"""
SELECT source_file, first_file, count(*) AS shared_records, total_records
FROM (SELECT source_file,
             first_value(source_file) OVER (
                 PARTITION BY {TRIP_SQL} ORDER BY ingestion_timestamp, source_file) AS first_file,
             count(*) OVER (PARTITION BY source_file) AS total_records
      FROM {SILVER_SQL})
WHERE source_file <> first_file GROUP BY ALL
"""


def resubmitted_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate approved trips resubmitted with slightly different timestamps."""
    trips = approved_trips(spark, data_dir).filter(is_finite("total_amount"))
    match_keys = ["vendor_id", "total_amount"]
    groups = resubmission_groups(
        trips, match_keys, "pickup_ts", "dropoff_ts", CLOCK_TOLERANCE
    )
    return groups.toDF(
        *match_keys, "first_pickup", "first_dropoff", "last_pickup", "records"
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rejected negative amounts to the approved charges that they reverse."""
    return duplicates.match_refunds(bronze_trips(spark, data_dir), TRIPS.rules)


REFUND_MATCHES_SQL = f"""
SELECT vendor_id, pickup_ts, dropoff_ts, refund_amount, refunds, coalesce(found, 0) AS charges,
       least(refunds, charges) AS reversed_charges
FROM (SELECT vendor_id, pickup_ts, dropoff_ts, -total_amount AS refund_amount, count(*) AS refunds
      FROM trip_records
      WHERE isfinite(total_amount) AND total_amount < 0
        AND vendor_id IS NOT NULL AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
      GROUP BY ALL)
LEFT JOIN (SELECT vendor_id, pickup_ts, dropoff_ts, total_amount AS refund_amount, count(*) AS found
           FROM {SILVER_SQL} GROUP BY ALL)
    USING (vendor_id, pickup_ts, dropoff_ts, refund_amount)
"""


def net_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how refunded and duplicate charges affect monthly trip counts and mean amounts."""
    return duplicates.net_monthly_average(bronze_trips(spark, data_dir), TRIPS.rules)


NET_MONTHLY_AVERAGE_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY vendor_id, pickup_ts, dropoff_ts, total_amount)
              - coalesce(refunds, 0) AS place
    FROM {SILVER_SQL}
    LEFT JOIN (SELECT *, refund_amount AS total_amount FROM ({REFUND_MATCHES_SQL}))
        USING (vendor_id, pickup_ts, dropoff_ts, total_amount)
    WHERE isfinite(total_amount)
)
SELECT {MONTH_SQL} AS reference_month, count(*) AS total_trips,
       count(*) FILTER (place < 1) AS refunded_trips, count(*) FILTER (place > 1) AS repeated_trips,
       count(*) FILTER (place = 1) AS net_trips, avg(total_amount) AS avg_total_amount,
       avg(total_amount) FILTER (place = 1) AS avg_net_amount
FROM placed GROUP BY ALL
"""


def amount_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's amount bounds by iteratively trimming outliers until none remain."""
    limits = outlier_limits(
        approved_trips(spark, data_dir), "vendor_id", "total_amount"
    )
    return limits.withColumnsRenamed(
        {"kept": "kept_trips", "outliers": "outlier_trips"}
    )


def approx_trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of amount and duration, by month and overall."""
    measures = {
        "total_amount": F.col("total_amount"),
        "duration_seconds": seconds_between("pickup_ts", "dropoff_ts"),
    }
    trips = approved_trips(spark, data_dir)
    return profile.percentile_estimates(trips, "pickup_ts", measures, [50, 95, 99])


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cardinality per column and month to detect constant columns and duplicate loads."""
    trips = bronze_trips(spark, data_dir)
    return profile.distinct_estimates(
        trips, "pickup_ts", TRIP_COLUMNS, together_as="trip"
    )


def approx_frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that occur in at least 1% of trips, such as flat fares and meter defaults."""
    frequent_amounts = profile.frequent_values(
        bronze_trips(spark, data_dir), "total_amount"
    )
    return frequent_amounts.withColumnRenamed("records", "estimated_trips")


FREQUENT_AMOUNTS_SQL = """
SELECT total_amount, count(*) AS estimated_trips, (sum(count(*)) OVER ())::BIGINT AS value_count
FROM trip_records WHERE isfinite(total_amount) GROUP BY total_amount
QUALIFY estimated_trips * 100 >= value_count
"""
