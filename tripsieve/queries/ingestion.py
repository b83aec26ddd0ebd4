"""Bronze ingestion from landed files and from batches with all-string schemas."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripsieve.operators.conform import cast_failures, conform_schema, union_batches
from tripsieve.plans.audit import file_outcomes
from tripsieve.plans.bronze import build_bronze
from tripsieve.plans.dataset import BRONZE
from tripsieve.queries.common import (
    PARTITION_SQL,
    TRIP_SQL,
    expected_files,
    landed_files,
)
from tripsieve.sources.inputs import read_input
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Run
from tripsieve.trips import TRIPS

DELIVERY_DEADLINE = datetime(2023, 7, 1)


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory the landed files and load every complete feed into a partitioned Bronze table."""
    warehouse = Warehouse.fresh(spark)
    landing = landed_files(spark, data_dir)
    manifest = expected_files(spark, data_dir)
    build_bronze(warehouse, TRIPS, landing, manifest, Run.start())
    return warehouse.read(BRONZE)


def ingest_retry_late_files(
    spark: SparkSession, data_dir: str, deadline: datetime = DELIVERY_DEADLINE
) -> DataFrame:
    """Ingest at the deadline, retry only late feeds, and report statuses and row counts by file."""
    warehouse = Warehouse.fresh(spark)
    landing = landed_files(spark, data_dir)
    manifest = expected_files(spark, data_dir)
    build_bronze(
        warehouse, TRIPS, landing.landed_before(deadline), manifest, Run.start("first")
    )
    build_bronze(
        warehouse, TRIPS, landing, manifest, Run.start("second"), changed_only=True
    )
    return (
        file_outcomes(warehouse, ["first", "second"])
        .join(manifest, "file_name")
        .select("feed", "file_name", "first_status", "second_status", "bronze_rows")
    )


def conform_text_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all-string trips to Bronze types. Invalid values become null without failing the job."""
    return _read_conformed(spark, data_dir, "text_trips")


def _parse_sql(column: str, sql_type: str, pattern: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS {sql_type}) END"


_NUMBER_PATTERN = r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?"
_PARSED_SQL = {
    "vendor_id": _parse_sql("vendor_id", "BIGINT", r"[-+]?\d+"),
    "pickup_ts": _parse_sql("pickup_ts", "TIMESTAMP", _TIMESTAMP_PATTERN),
    "dropoff_ts": _parse_sql("dropoff_ts", "TIMESTAMP", _TIMESTAMP_PATTERN),
    "passenger_count": _parse_sql("passenger_count", "DOUBLE", _NUMBER_PATTERN),
    "total_amount": _parse_sql("total_amount", "DOUBLE", _NUMBER_PATTERN),
}

CONFORMED_TEXT_TRIPS_SQL = f"""
SELECT *, {PARTITION_SQL}
FROM (SELECT {", ".join(f"{sql} AS {name}" for name, sql in _PARSED_SQL.items())}, source_file
      FROM text_trips)
"""


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cast failures per file and column, separately from values missing in the source."""
    return cast_failures(
        read_input(spark, data_dir, "text_trips"), TRIPS.contract, "source_file"
    )


CAST_FAILURES_SQL = " UNION ALL ".join(f"""
    SELECT source_file, '{name}' AS column_name, count(*) AS total_records,
           count(*) FILTER (missing) AS missing_values,
           count(*) FILTER (NOT missing AND parsed IS NULL) AS failed_values,
           min({name}) FILTER (NOT missing AND parsed IS NULL) AS first_failed
    FROM (SELECT *, coalesce(trim({name}, ' '), '') = '' AS missing, {sql} AS parsed
          FROM text_trips)
    GROUP BY source_file
    """ for name, sql in _PARSED_SQL.items())


def union_drifted_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union typed and all-string batches by column name and write them to one partitioned table."""
    warehouse = Warehouse.fresh(spark)
    batches = (
        _read_conformed(spark, data_dir, name)
        for name in ("trip_records", "text_trips")
    )
    warehouse.replace(BRONZE, union_batches(batches), TRIPS.partition_by)
    return warehouse.read(BRONZE)


COMBINED_BATCHES_SQL = f"""
SELECT {TRIP_SQL}, source_file, {PARTITION_SQL} FROM trip_records
UNION ALL {CONFORMED_TEXT_TRIPS_SQL}
"""


def _read_conformed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    df = conform_schema(
        read_input(spark, data_dir, table), TRIPS.contract, keep=["source_file"]
    )
    return TRIPS.with_partitions(df)
