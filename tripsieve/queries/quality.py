"""Validation with the nine standard rules: routing, rejection reasons and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripsieve.operators import metrics, validation
from tripsieve.operators.sampling import stratified_sample
from tripsieve.plans import silver
from tripsieve.plans.dataset import REJECTED, SILVER
from tripsieve.queries.common import (
    APPROVED_SQL,
    IN_PERIOD_SQL,
    PARTITION_SQL,
    REASON_SQL,
    SILVER_SQL,
    TRIP_SQL,
    bronze_trips,
    per_rule_sql,
    warehouse_over_trips,
)
from tripsieve.sources.inputs import read_input
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Run
from tripsieve.trips import TRIP_COLUMNS, TRIPS


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Silver, quarantine and rule metrics tables from Bronze, and return Silver."""
    warehouse = warehouse_over_trips(spark, data_dir)
    silver.build_silver(warehouse, TRIPS, Run.start())
    return warehouse.read(SILVER)


UNSTAMPED_SILVER_SQL = f"SELECT *, {PARTITION_SQL} FROM {SILVER_SQL}"


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every trip that violates a rule, with all rejection reasons and its lineage."""
    warehouse = warehouse_over_trips(spark, data_dir)
    silver.publish_rejected(warehouse, TRIPS, Run.start())
    return warehouse.read(REJECTED)


UNSTAMPED_REJECTED_SQL = f"""
SELECT *, {PARTITION_SQL}, {REASON_SQL} AS dq_reject_reason, 'REJECTED' AS dq_status
FROM trip_records WHERE NOT {APPROVED_SQL}
"""


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each trip as approved or rejected and list all the rules it violates."""
    trips = bronze_trips(spark, data_dir).select(*TRIP_COLUMNS, "source_file")
    return validation.validate(trips, TRIPS.rules)


VALIDATED_TRIPS_SQL = f"""
SELECT {TRIP_SQL}, source_file, {REASON_SQL} AS dq_reject_reason,
       if({APPROVED_SQL}, 'APPROVED', 'REJECTED') AS dq_status
FROM trip_records
"""


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip and violated rule, evaluating each rule independently."""
    trips = bronze_trips(spark, data_dir).select(
        *TRIP_COLUMNS, "source_file", "ingestion_run_id"
    )
    return validation.rule_violations(trips, TRIPS.rules)


RULE_VIOLATIONS_SQL = "SELECT * FROM " + per_rule_sql(
    f"SELECT '{{rule}}' AS quality_rule, {TRIP_SQL}, source_file, ingestion_run_id"
    " FROM trip_records WHERE {broken}"
)


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule in one pass, and rank the rules by descending count."""
    return metrics.rank_rules_by_violations(
        metrics.rule_metrics(bronze_trips(spark, data_dir), TRIPS.rules)
    )


RULE_AGGREGATES_SQL = """'{rule}' AS quality_rule, count(*) FILTER ({broken}) AS invalid_records,
    count(*) AS total_records, invalid_records / greatest(total_records, 1) AS invalid_percentage"""

RULE_METRICS_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY invalid_records DESC, quality_rule))::INT AS worst_rank
FROM {per_rule_sql(f"SELECT {RULE_AGGREGATES_SQL} FROM trip_records")}
"""


def metrics_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the rule metrics of two runs to the audit history; retrying a run is idempotent."""
    warehouse = Warehouse.fresh(spark)
    first_run = Run.start("first")
    second_run = Run.start("second")
    input_by_run = {first_run: "trip_records", second_run: "republished_trips"}
    for run in (first_run, second_run, second_run):
        metrics_df = metrics.rule_metrics(
            read_input(spark, data_dir, input_by_run[run]), TRIPS.rules
        )
        silver.record_metrics(warehouse, metrics_df, run)
    return silver.metrics_history(warehouse)


UNSTAMPED_METRICS_HISTORY_SQL = f"""
SELECT 'first' AS quality_run_id, *
FROM {per_rule_sql(f"SELECT {RULE_AGGREGATES_SQL} FROM trip_records")}
UNION ALL
SELECT 'second', * FROM {per_rule_sql(f"SELECT {RULE_AGGREGATES_SQL} FROM republished_trips")}
"""


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the headline figures: all, approved and rejected trips, and their shares."""
    return metrics.status_counts(bronze_trips(spark, data_dir), TRIPS.rules)


STATUS_COUNTS_SQL = f"""
SELECT count(*) AS total_records, count(*) FILTER ({APPROVED_SQL}) AS approved_records,
       count(*) FILTER (NOT {APPROVED_SQL}) AS rejected_records,
       approved_records / greatest(total_records, 1) AS approved_share,
       rejected_records / greatest(total_records, 1) AS rejected_share
FROM trip_records
"""


def dimension_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that fail each quality dimension, once per dimension."""
    return metrics.dimension_metrics(bronze_trips(spark, data_dir), TRIPS.rules)


_DIMENSION_VIOLATION_SQL = {
    "completeness": " OR ".join(f"{column} IS NULL" for column in TRIP_COLUMNS),
    "validity": "passenger_count < 0 OR total_amount < 0",
    "consistency": "dropoff_ts <= pickup_ts",
    "temporal_conformity": f"NOT {IN_PERIOD_SQL}",
}

DIMENSION_METRICS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS quality_dimension, count(*) FILTER ({violation_sql}) AS invalid_records,
           count(*) AS total_records,
           invalid_records / greatest(total_records, 1) AS invalid_percentage
    FROM trip_records
    """ for name, violation_sql in _DIMENSION_VIOLATION_SQL.items())


def reason_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected trips per combination of violated rules, to show which violations co-occur."""
    return metrics.reason_overlap(bronze_trips(spark, data_dir), TRIPS.rules)


REASON_OVERLAP_SQL = f"""
SELECT dq_reject_reason, len(string_split(dq_reject_reason, '|'))::INT AS rules_broken,
       count(*) AS rejected_records, count(*) / sum(count(*)) OVER () AS rejected_share
FROM ({UNSTAMPED_REJECTED_SQL})
GROUP BY dq_reject_reason
"""


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's rejection rate and most frequently violated rule."""
    return metrics.scorecard(bronze_trips(spark, data_dir), TRIPS.rules, "vendor_id")


VENDOR_SCORECARD_SQL = f"""
WITH worst AS (
    SELECT vendor_id, quality_rule, count(*) AS records FROM ({RULE_VIOLATIONS_SQL})
    GROUP BY vendor_id, quality_rule
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY records DESC, quality_rule) = 1
), totals AS (
    SELECT vendor_id, count(*) AS total_records,
           count(*) FILTER (NOT {APPROVED_SQL}) AS rejected_records
    FROM trip_records GROUP BY vendor_id
)
SELECT totals.*, rejected_records / total_records AS rejection_rate, quality_rule AS worst_rule,
       coalesce(records, 0) AS worst_rule_records
FROM totals LEFT JOIN worst ON totals.vendor_id IS NOT DISTINCT FROM worst.vendor_id
"""


def rejected_review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 42
) -> DataFrame:
    """Draw a reproducible sample stratified by rejection reason, so rare reasons are included."""
    trips = bronze_trips(spark, data_dir).select(*TRIP_COLUMNS, "source_file")
    rejected = validation.rejected_rows(trips, TRIPS.rules).drop("dq_status")
    return stratified_sample(rejected, "dq_reject_reason", size, seed, "reason_records")
