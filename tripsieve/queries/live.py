"""Streaming jobs, each run until all available input has been processed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.plans.audit import refresh_summary, union_silver_and_rejected
from tripsieve.plans.dataset import BRONZE, INVENTORY
from tripsieve.queries.common import (
    APPROVED_SQL,
    REASON_SQL,
    SILVER_SQL,
    TRIP_SQL,
    expected_files,
    per_rule_sql,
)
from tripsieve.queries.lineage import ATTEMPTS_SQL
from tripsieve.queries.quality import RULE_AGGREGATES_SQL
from tripsieve.sources.inputs import stream_input
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Run
from tripsieve.streaming import jobs
from tripsieve.streaming.arrivals import Arrivals
from tripsieve.streaming.sinks import StreamManager
from tripsieve.trips import TRIP_COLUMNS, TRIPS


def stream_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed files through every layer and report table row counts and Gold metrics."""
    warehouse = Warehouse.fresh(spark)
    load_manifest = partial(expected_files, spark, data_dir)
    arrivals = Arrivals.in_table(stream_input(spark, data_dir, "landed_files"))
    with StreamManager(warehouse) as streams:
        jobs.refresh_continuously(streams, TRIPS, arrivals, load_manifest, Run.start())
    return refresh_summary(warehouse, TRIPS)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file exactly once as it lands and report its status and Bronze row counts."""
    warehouse = Warehouse.fresh(spark)
    load_manifest = partial(expected_files, spark, data_dir)
    arrivals = Arrivals.in_table(stream_input(spark, data_dir, "landed_files"))
    with StreamManager(warehouse) as streams:
        jobs.ingest_files(streams, TRIPS, arrivals, load_manifest, Run.start())
    file_counts = (
        warehouse.read(BRONZE)
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(F.isnull("pickup_ts")).alias("undated_rows"),
        )
    )
    inventory = warehouse.read(INVENTORY).select(
        "file_name", "status", "sha256_checksum"
    )
    return inventory.join(file_counts, "file_name", "left").fillna(0)


def stream_quality_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate trips as they arrive and route each exactly once to Silver or quarantine."""
    warehouse = Warehouse.fresh(spark)
    with StreamManager(warehouse) as streams:
        jobs.route_by_quality(
            streams, TRIPS, _read_trip_stream(spark, data_dir), Run.start()
        )
    routed = union_silver_and_rejected(warehouse)
    return routed.select(*TRIP_COLUMNS, "source_file", "stored_in", "dq_reject_reason")


ROUTED_TRIPS_SQL = f"""
SELECT {TRIP_SQL}, source_file, if({APPROVED_SQL}, 'silver', 'rejected') AS stored_in,
       {REASON_SQL} AS dq_reject_reason
FROM trip_records
"""


def stream_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running violation counts per ingestion run and rule."""
    warehouse = Warehouse.fresh(spark)
    with StreamManager(warehouse) as streams:
        jobs.track_rule_metrics(streams, TRIPS, _read_trip_stream(spark, data_dir))
    return warehouse.read(jobs.LIVE_METRICS)


RUN_RULE_METRICS_SQL = "SELECT * FROM " + per_rule_sql(
    f"SELECT ingestion_run_id, {RULE_AGGREGATES_SQL} FROM trip_records GROUP BY ingestion_run_id"
)


def stream_monthly_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly Gold as trips arrive, revising earlier months for late-arriving rows."""
    warehouse = Warehouse.fresh(spark)
    with StreamManager(warehouse) as streams:
        jobs.track_monthly_gold(streams, TRIPS, _read_trip_stream(spark, data_dir))
    return warehouse.read(TRIPS.monthly.table)


def stream_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly trip counts and mean passenger counts, accepting arbitrarily late data."""
    warehouse = Warehouse.fresh(spark)
    with StreamManager(warehouse) as streams:
        jobs.track_clock_hours(streams, TRIPS, _read_trip_stream(spark, data_dir))
    return warehouse.read(jobs.CLOCK_HOUR_PASSENGERS)


CLOCK_HOUR_PASSENGERS_SQL = f"""
SELECT date_trunc('hour', pickup_ts) AS hour_start, count(*) AS total_trips,
       avg(passenger_count) AS avg_passenger_count
FROM {SILVER_SQL} GROUP BY ALL
"""


def stream_rejection_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the 24-hour sliding windows whose rejection rate exceeds the alert threshold."""
    warehouse = Warehouse.fresh(spark)
    with StreamManager(warehouse) as streams:
        jobs.track_rejection_alerts(streams, TRIPS, _read_trip_stream(spark, data_dir))
    return warehouse.read(jobs.REJECTION_ALERTS)


SLIDING_ALERTS_SQL = f"""
SELECT time_bucket(INTERVAL 6 HOUR, pickup_ts) - to_hours(back) AS period_start,
       count(*) AS total_records, count(*) FILTER (NOT {APPROVED_SQL}) AS rejected_records,
       rejected_records / total_records AS rejection_rate
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM trip_records WHERE pickup_ts IS NOT NULL)
GROUP BY period_start HAVING total_records >= 20 AND rejected_records * 10 > total_records
"""


def stream_file_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each file's current ingestion state from a stream of inventory entries."""
    warehouse = Warehouse.fresh(spark)
    with StreamManager(warehouse) as streams:
        jobs.track_file_state(streams, stream_input(spark, data_dir, "ingestion_log"))
    return warehouse.read(jobs.FILE_STATE)


_INGESTION_ORDER_SQL = "ORDER BY ingestion_timestamp, ingestion_run_id"

FILE_STATE_SQL = f"""
SELECT file_name, last(ingestion_run_id {_INGESTION_ORDER_SQL}) AS last_run_id,
       max(ingestion_timestamp) AS last_attempt_at, last(status {_INGESTION_ORDER_SQL}) AS last_status,
       last(sha256_checksum {_INGESTION_ORDER_SQL}) FILTER (succeeded) AS good_checksum,
       count(*) AS attempts, count(*) FILTER (NOT succeeded) AS failed_attempts
FROM {ATTEMPTS_SQL} GROUP BY file_name
"""


def _read_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "trip_records")
