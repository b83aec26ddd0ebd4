"""Alerts on volume, rejection rates and fare distribution drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.functions.clock import to_day
from tripsieve.models.explanations import explain_rejections
from tripsieve.operators import alerts
from tripsieve.operators.distribution import monthly_drift
from tripsieve.plans.dataset import INVENTORY
from tripsieve.plans.monitoring import ALERTS, publish_alerts
from tripsieve.queries.common import (
    APPROVED_SQL,
    IN_PERIOD_SQL,
    SILVER_SQL,
    approved_trips,
    bronze_trips,
    per_rule_sql,
    warehouse_over_trips,
)
from tripsieve.queries.lineage import FAILED_RUNS_SQL
from tripsieve.sources.inputs import DECLARED_SCHEMAS, input_path
from tripsieve.spec import Run
from tripsieve.trips import EXPECTED_PERIOD, TRIPS

_TRIP_COUNT_RENAMES = {"records": "total_trips", "previous_records": "previous_trips"}


def volume_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on days with under half the previous day's trips. Days with no data count as zero."""
    daily_volume = alerts.volume_drop(
        bronze_trips(spark, data_dir), "pickup_ts", EXPECTED_PERIOD
    )
    return daily_volume.withColumnsRenamed({"day": "pickup_date"} | _TRIP_COUNT_RENAMES)


VOLUME_DROP_SQL = """
SELECT day::DATE AS pickup_date, count(pickup_ts) AS total_trips,
       lag(count(pickup_ts)) OVER (ORDER BY day) AS previous_trips,
       total_trips / nullif(previous_trips, 0) AS volume_ratio,
       coalesce(total_trips < previous_trips / 2, false) AS alert
FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-06-01', INTERVAL 1 DAY) AS days(day)
LEFT JOIN trip_records ON pickup_ts::DATE = day::DATE
GROUP BY day
"""


def rejection_rate_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on source files with a rejection rate above 10%."""
    return alerts.rejection_rate_alert(
        bronze_trips(spark, data_dir), TRIPS.rules, "source_file"
    )


FILE_REJECTION_RATES_SQL = f"""
SELECT source_file, count(*) AS total_records,
       count(*) FILTER (NOT {APPROVED_SQL}) AS rejected_records,
       rejected_records / total_records AS rejection_rate,
       rejected_records * 10 > total_records AS alert
FROM trip_records GROUP BY source_file
"""


def open_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish failed-run, volume-drop and rejection-rate alerts to a single table."""
    warehouse = warehouse_over_trips(spark, data_dir)
    log_table = "ingestion_log"
    warehouse.attach(
        INVENTORY, input_path(data_dir, log_table), DECLARED_SCHEMAS[log_table]
    )
    publish_alerts(warehouse, TRIPS, EXPECTED_PERIOD, Run.start())
    return warehouse.read(ALERTS).drop("raised_by")


OPEN_ALERTS_SQL = f"""
SELECT 'failed_run' AS kind, ingestion_run_id AS subject, failed_files AS observed,
       logged_files AS out_of
FROM ({FAILED_RUNS_SQL})
UNION ALL SELECT 'volume_drop', pickup_date::VARCHAR, total_trips, previous_trips
          FROM ({VOLUME_DROP_SQL}) WHERE alert
UNION ALL SELECT 'rejection_rate', source_file, rejected_records, total_records
          FROM ({FILE_REJECTION_RATES_SQL}) WHERE alert
"""


def rule_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a rule's violation rate exceeds three times its prior 7-day baseline."""
    return alerts.rule_rate_spikes(bronze_trips(spark, data_dir), TRIPS.rules)


_DAILY_VIOLATIONS_SQL = per_rule_sql(
    """SELECT pickup_ts::DATE AS pickup_date, '{rule}' AS quality_rule,
              count(*) FILTER ({broken}) AS invalid_records, count(*) AS total_records
       FROM trip_records WHERE pickup_ts IS NOT NULL GROUP BY pickup_date"""
)

RULE_RATE_SPIKES_SQL = f"""
WITH daily AS {_DAILY_VIOLATIONS_SQL}
SELECT * FROM (
    SELECT day.*, sum(prior.invalid_records)::BIGINT AS baseline_invalid,
           sum(prior.total_records)::BIGINT AS baseline_total
    FROM daily AS day JOIN daily AS prior
        ON day.quality_rule = prior.quality_rule
        AND day.pickup_date - prior.pickup_date BETWEEN 1 AND 7
    GROUP BY ALL
)
WHERE invalid_records >= 5
  AND invalid_records::HUGEINT * baseline_total > 3 * baseline_invalid::HUGEINT * total_records
"""


def explain_rejection_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the vendor, file, day and hour segments driving rejections, and report the remainder."""
    trips = bronze_trips(spark, data_dir).withColumns(
        {"pickup_date": to_day("pickup_ts"), "pickup_hour": F.hour("pickup_ts")}
    )
    dimensions = ["vendor_id", "source_file", "pickup_date", "pickup_hour"]
    return explain_rejections(trips, TRIPS.rules, dimensions)


def vendor_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least 24 hours in which a vendor reported no trips."""
    return alerts.find_time_gaps(
        bronze_trips(spark, data_dir), "vendor_id", "pickup_ts", EXPECTED_PERIOD
    )


VENDOR_SILENCE_SQL = f"""
SELECT vendor_id, pickup_ts AS silent_from,
       lead(pickup_ts, 1, TIMESTAMP '2023-06-01') OVER (PARTITION BY vendor_id ORDER BY pickup_ts)
           AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 3600e6 AS silent_hours,
       silent_until < '2023-06-01' AS resumed
FROM trip_records WHERE vendor_id IS NOT NULL AND {IN_PERIOD_SQL}
QUALIFY silent_hours >= 24
"""


def amount_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each vendor's distribution of amounts."""
    drift = monthly_drift(
        approved_trips(spark, data_dir), "vendor_id", "pickup_ts", "total_amount"
    )
    return drift.withColumnsRenamed(_TRIP_COUNT_RENAMES)


AMOUNT_DRIFT_SQL = f"""
WITH amounts AS (
    SELECT vendor_id, date_trunc('month', pickup_ts) AS month, total_amount
    FROM {SILVER_SQL} WHERE isfinite(total_amount)
), pooled AS (
    SELECT *, 1 AS later FROM amounts
    UNION ALL SELECT vendor_id, month + INTERVAL 1 MONTH, total_amount, 0 FROM amounts
), gaps AS (
    SELECT *, sum(later) OVER upto / sum(later) OVER pair
              - sum(1 - later) OVER upto / sum(1 - later) OVER pair AS gap
    FROM pooled
    WINDOW pair AS (PARTITION BY vendor_id, month),
           upto AS (PARTITION BY vendor_id, month ORDER BY total_amount)
)
SELECT vendor_id, strftime(month, '%Y-%m') AS reference_month, sum(later)::BIGINT AS total_trips,
       sum(1 - later)::BIGINT AS previous_trips, max(abs(gap)) AS distance
FROM gaps GROUP BY vendor_id, month HAVING total_trips > 0 AND previous_trips > 0
"""
