"""Queries over the file inventory history: row lineage, file changes and ingestion failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripsieve.operators import lineage
from tripsieve.queries.common import TRIP_SQL, bronze_trips
from tripsieve.sources.inputs import read_input
from tripsieve.trips import TRIP_COLUMNS

ATTEMPTS_SQL = "(SELECT DISTINCT *, status = 'SUCCESS' AS succeeded FROM ingestion_log)"
_FILE_WINDOW_SQL = (
    "(PARTITION BY file_name ORDER BY ingestion_timestamp, ingestion_run_id)"
)


def trace_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to its source file's size and checksum as of the run that loaded it."""
    trips = bronze_trips(spark, data_dir).select(
        *TRIP_COLUMNS, "source_file", "ingestion_run_id"
    )
    return lineage.trace_lineage(trips, _read_ingestion_log(spark, data_dir))


TRACED_TRIPS_SQL = f"""
SELECT {TRIP_SQL}, source_file, trip.ingestion_run_id, file_size_bytes, sha256_checksum,
       CASE WHEN succeeded THEN 'TRACED' WHEN NOT succeeded THEN 'FAILED_FILE' ELSE 'UNLOGGED' END
           AS lineage_status
FROM trip_records AS trip LEFT JOIN {ATTEMPTS_SQL} AS attempt
    ON source_file = file_name AND trip.ingestion_run_id = attempt.ingestion_run_id
"""


def ingestion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on the ingestion runs in which at least one file failed."""
    return lineage.failed_runs(_read_ingestion_log(spark, data_dir))


FAILED_RUNS_SQL = f"""
SELECT ingestion_run_id, min(ingestion_timestamp) AS started_at, count(*) AS logged_files,
       count(*) FILTER (NOT succeeded) AS failed_files,
       count(*) FILTER (NOT succeeded AND file_size_bytes IS NULL) AS absent_files,
       string_agg(file_name, '|' ORDER BY file_name) FILTER (NOT succeeded) AS failed_names
FROM {ATTEMPTS_SQL} GROUP BY ingestion_run_id HAVING failed_files > 0
"""


def checksum_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source files whose content changed between successful runs."""
    return lineage.checksum_changes(_read_ingestion_log(spark, data_dir))


CHECKSUM_CHANGES_SQL = f"""
SELECT file_name, ingestion_run_id, ingestion_timestamp, sha256_checksum,
       lag(sha256_checksum) OVER {_FILE_WINDOW_SQL} AS previous_checksum,
       file_size_bytes - lag(file_size_bytes) OVER {_FILE_WINDOW_SQL} AS size_change
FROM {ATTEMPTS_SQL} WHERE succeeded AND sha256_checksum IS NOT NULL
QUALIFY sha256_checksum <> previous_checksum
"""


def stale_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads whose source file has changed since ingestion and needs reloading."""
    return lineage.flag_stale_loads(
        bronze_trips(spark, data_dir), _read_ingestion_log(spark, data_dir)
    )


STALE_LOADS_SQL = f"""
WITH good AS (SELECT *, file_name AS source_file FROM {ATTEMPTS_SQL} WHERE succeeded)
SELECT *, CASE WHEN loaded_checksum IS NULL OR latest_checksum IS NULL THEN 'UNKNOWN'
               WHEN loaded_checksum = latest_checksum THEN 'CURRENT' ELSE 'STALE' END AS freshness
FROM (SELECT source_file, ingestion_run_id, count(*) AS total_records
      FROM trip_records GROUP BY ALL)
LEFT JOIN (SELECT source_file, ingestion_run_id, sha256_checksum AS loaded_checksum FROM good)
    USING (source_file, ingestion_run_id)
LEFT JOIN (SELECT source_file, ingestion_run_id AS latest_run_id, sha256_checksum AS latest_checksum
           FROM good QUALIFY lead(true) OVER {_FILE_WINDOW_SQL} IS NULL)
    USING (source_file)
"""


def file_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each file's consecutive failures into outages, with failure count and recovery time."""
    return lineage.file_outages(_read_ingestion_log(spark, data_dir))


FILE_OUTAGES_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER {_FILE_WINDOW_SQL} AS place,
           sum(succeeded::INT) OVER {_FILE_WINDOW_SQL} - succeeded::INT AS successes_before
    FROM {ATTEMPTS_SQL}
)
SELECT file_name, first(ingestion_run_id ORDER BY place) AS first_run_id,
       min(ingestion_timestamp) AS failed_from, first(error_message ORDER BY place) AS first_error,
       count(*) FILTER (NOT succeeded) AS failed_attempts,
       max(ingestion_timestamp) FILTER (succeeded) AS recovered_at
FROM numbered GROUP BY file_name, successes_before HAVING failed_attempts > 0
"""


def _read_ingestion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ingestion_log")
