"""Updates to published tables: republished files, backfills, relaxed rules and schema changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.functions.clock import seconds_between
from tripsieve.operators.validation import reject_reason
from tripsieve.operators.versions import version_diff
from tripsieve.plans import corrections
from tripsieve.plans.audit import reconcile_layers, union_silver_and_rejected
from tripsieve.plans.dataset import BRONZE, SILVER
from tripsieve.plans.refresh import refresh_from_bronze
from tripsieve.plans.silver import publish_silver, split_bronze
from tripsieve.queries.common import (
    APPROVED_SQL,
    MONTH_SQL,
    REASON_SQL,
    SILVER_SQL,
    TRIP_SQL,
    VIOLATIONS_SQL,
    bronze_trips,
    reason_sql,
    rounded_mean_sql,
    warehouse_over_trips,
)
from tripsieve.sources.inputs import read_input
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Period, Run
from tripsieve.trips import TRIP_COLUMNS, TRIPS, trip_dataset

RELAXED_PERIOD = Period.of("2022-12-01", "2023-07-01")
WAIVED_RULES = ("passenger_count_null",)


def merge_republished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge republished files into Bronze, keeping only the latest version of each file."""
    warehouse = Warehouse.fresh(spark)
    trips = bronze_trips(spark, data_dir)
    warehouse.replace(BRONZE, TRIPS.with_partitions(trips), TRIPS.partition_by)
    corrections.merge_republished(
        warehouse, TRIPS, _read_republished_trips(spark, data_dir)
    )
    return warehouse.read(BRONZE).select(*trips.columns)


LATEST_VERSIONS_SQL = """
SELECT * EXCLUDE (republished)
FROM (SELECT *, 0 AS republished FROM trip_records UNION ALL SELECT *, 1 FROM republished_trips)
QUALIFY rank() OVER (PARTITION BY source_file
                     ORDER BY ingestion_timestamp DESC, ingestion_run_id DESC, republished DESC) = 1
"""


def incremental_gold_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly Gold from republished rows and include its previous counts."""
    warehouse = warehouse_over_trips(spark, data_dir)
    table = TRIPS.monthly.table
    corrections.initialise_monthly_gold(warehouse, TRIPS)
    previous = warehouse.read(table).selectExpr(
        "reference_month", "total_trips AS previous_trips"
    )
    corrections.update_monthly_gold(
        warehouse, TRIPS, _read_republished_trips(spark, data_dir)
    )
    updated = warehouse.read(table).join(previous, "reference_month", "left")
    return updated.fillna({"previous_trips": 0})


UPDATED_MONTHLY_GOLD_SQL = f"""
SELECT reference_month, total_trips, avg_total_amount, coalesce(trips, 0) AS previous_trips
FROM (SELECT {MONTH_SQL} AS reference_month, count(*) AS total_trips,
             {rounded_mean_sql("total_amount")} AS avg_total_amount
      FROM ({LATEST_VERSIONS_SQL}) WHERE {APPROVED_SQL} GROUP BY ALL)
LEFT JOIN (SELECT {MONTH_SQL} AS reference_month, count(*) AS trips FROM {SILVER_SQL} GROUP BY ALL)
    USING (reference_month)
"""


def republished_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate republished files to all published tables and reconcile the layers."""
    warehouse = Warehouse.fresh(spark)
    trips = bronze_trips(spark, data_dir)
    warehouse.replace(BRONZE, TRIPS.with_partitions(trips), TRIPS.partition_by)
    refresh_from_bronze(warehouse, TRIPS, Run.start())
    corrections.apply_republished(
        warehouse, TRIPS, _read_republished_trips(spark, data_dir), Run.start()
    )
    return reconcile_layers(warehouse, TRIPS).drop("gold_rows", "hourly_rows")


CORRECTED_LAYERS_SQL = f"""
SELECT coalesce({MONTH_SQL}, 'unknown') AS reference_month, count(*) AS bronze_rows,
       count(*) FILTER ({APPROVED_SQL}) AS silver_rows, bronze_rows - silver_rows AS rejected_rows,
       true AS balanced
FROM ({LATEST_VERSIONS_SQL}) GROUP BY reference_month
"""


def backfill_silver_month(
    spark: SparkSession, data_dir: str, year: int = 2023, month: int = 3
) -> DataFrame:
    """Backfill one Silver month from republished files and return totals by month, file and run."""
    warehouse = warehouse_over_trips(spark, data_dir)
    publish_silver(warehouse, TRIPS, Run.start())
    republished = _read_republished_trips(spark, data_dir)
    corrections.backfill_month(warehouse, TRIPS, republished, year, month, Run.start())
    return (
        warehouse.read(SILVER)
        .groupBy("pickup_month", "source_file", "ingestion_run_id")
        .agg(
            F.count("*").alias("total_trips"), F.sum("total_amount").alias("amount_sum")
        )
    )


BACKFILLED_SILVER_SQL = f"""
SELECT month(pickup_ts)::INT AS pickup_month, source_file, ingestion_run_id,
       count(*) AS total_trips, sum(total_amount) AS amount_sum
FROM (SELECT * FROM trip_records WHERE month(pickup_ts) <> 3
      UNION ALL SELECT * FROM ({LATEST_VERSIONS_SQL}) WHERE month(pickup_ts) = 3)
WHERE {APPROVED_SQL} GROUP BY ALL
"""


def republished_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, removed and added rows for each republished version before merging it."""
    return version_diff(
        bronze_trips(spark, data_dir),
        _read_republished_trips(spark, data_dir),
        TRIP_COLUMNS,
    )


REPUBLISHED_DIFF_SQL = f"""
WITH versions AS (
    SELECT DISTINCT source_file, ingestion_run_id, ingestion_timestamp FROM republished_trips
), both_sides AS (
    SELECT versions.*, {TRIP_SQL}, 1 AS old, 0 AS new
    FROM versions JOIN trip_records USING (source_file)
    UNION ALL
    SELECT source_file, ingestion_run_id, ingestion_timestamp, {TRIP_SQL}, 0, 1
    FROM republished_trips
)
SELECT source_file, ingestion_run_id, ingestion_timestamp,
       sum(least(old, new))::BIGINT AS unchanged_rows,
       sum(greatest(old - new, 0))::BIGINT AS removed_rows,
       sum(greatest(new - old, 0))::BIGINT AS added_rows
FROM (SELECT * EXCLUDE (old, new), sum(old) AS old, sum(new) AS new FROM both_sides GROUP BY ALL)
GROUP BY ALL
"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move quarantined trips that pass relaxed rules to Silver and report each trip's outcome."""
    warehouse = warehouse_over_trips(spark, data_dir)
    replay_run = Run.start()
    split_bronze(warehouse, TRIPS, Run.start())
    relaxed_dataset = trip_dataset(RELAXED_PERIOD).waiving(WAIVED_RULES)
    corrections.replay_quarantine(warehouse, relaxed_dataset, replay_run)
    return (
        union_silver_and_rejected(warehouse)
        .filter(F.col("quality_run_id") == replay_run.id)
        .select(
            *TRIP_COLUMNS,
            "source_file",
            reject_reason(TRIPS.rules).alias("old_reason"),
            F.col("dq_reject_reason").alias("new_reason"),
            "stored_in",
        )
    )


_RELAXED_VIOLATIONS_SQL = VIOLATIONS_SQL | {
    "passenger_count_null": "false",
    "pickup_outside_expected_period": "pickup_ts < '2022-12-01' OR pickup_ts >= '2023-07-01'",
}

REPLAYED_QUARANTINE_SQL = f"""
SELECT {TRIP_SQL}, source_file, {REASON_SQL} AS old_reason,
       {reason_sql(_RELAXED_VIOLATIONS_SQL)} AS new_reason,
       if(new_reason = '', 'silver', 'rejected') AS stored_in
FROM trip_records WHERE NOT {APPROVED_SQL}
"""


def overwrite_new_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a published trip table to a new schema, keeping the table name."""
    warehouse = Warehouse.fresh(spark)
    warehouse.replace("trips", bronze_trips(spark, data_dir))
    migrated = warehouse.read("trips").select(
        F.col("vendor_id").cast("string"),
        "pickup_ts",
        seconds_between("pickup_ts", "dropoff_ts").alias("duration_seconds"),
        "passenger_count",
        "total_amount",
        "source_file",
    )
    warehouse.replace("trips", migrated)
    return warehouse.read("trips")


MIGRATED_TRIPS_SQL = """
SELECT vendor_id::VARCHAR AS vendor_id, pickup_ts,
       (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1e6 AS duration_seconds,
       passenger_count, total_amount, source_file
FROM trip_records
"""


def _read_republished_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "republished_trips")
