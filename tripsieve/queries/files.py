"""Landing zone reports: landed files, their status and pending deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripsieve.operators import inventory
from tripsieve.operators.conform import project_contract
from tripsieve.plans.bronze import record_inventory
from tripsieve.plans.dataset import INVENTORY
from tripsieve.queries.common import expected_files, landed_files
from tripsieve.sources import manifest
from tripsieve.sources.inputs import read_input
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Run
from tripsieve.trips import TRIPS

CURRENT_RUN = Run("current", datetime(2024, 1, 1))


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected file and its source URL for each feed and month."""
    return expected_files(spark, data_dir)


EXPECTED_FILES_SQL = """
SELECT feed, reference_month, printf('%s_2023-%02d.parquet', feed, reference_month) AS file_name,
       base_url || file_name AS source_url
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS reference_month FROM landing_feeds)
"""


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected files that have not landed, with their source URLs."""
    landed = landed_files(spark, data_dir).files
    return manifest.pending_files(expected_files(spark, data_dir), landed)


PENDING_FILES_SQL = (
    f"SELECT * FROM ({EXPECTED_FILES_SQL}) ANTI JOIN landed_files USING (file_name)"
)


def file_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and SHA-256 checksum of each landed file for change detection."""
    return landed_files(spark, data_dir).fingerprints().drop("landed_at")


FILE_FINGERPRINT_SQL = """
SELECT file_name, octet_length(content) AS file_size_bytes, sha256(content) AS sha256_checksum
FROM landed_files
"""


def file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each expected file can be loaded and, if not, why. Nothing is written."""
    inspected = landed_files(spark, data_dir).inspect()
    return inventory.file_status(
        expected_files(spark, data_dir), inspected, TRIPS.contract
    )


def completeness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per feed that all monthly files can be loaded, before any table is written."""
    return inventory.completeness_gate(file_status(spark, data_dir))


def file_inventory(
    spark: SparkSession, data_dir: str, run: Run = CURRENT_RUN
) -> DataFrame:
    """Append a run to the inventory history, with one row per expected file, including failures."""
    warehouse = Warehouse.fresh(spark)
    history = read_input(spark, data_dir, "ingestion_log")
    warehouse.append(INVENTORY, project_contract(history, inventory.INVENTORY_SCHEMA))
    landing = landed_files(spark, data_dir)
    record_inventory(warehouse, TRIPS, landing, expected_files(spark, data_dir), run)
    return warehouse.read(INVENTORY)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, extra columns, and type and name mismatches per landed file."""
    return inventory.schema_drift(
        landed_files(spark, data_dir).inspect(), TRIPS.contract
    )


def file_read_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each landed file in full to detect corruption even when the Parquet footer is valid."""
    audit = landed_files(spark, data_dir).audit(TRIPS.contract, TRIPS.event_time)
    return audit.withColumnsRenamed(
        {"first_time": "first_pickup", "last_time": "last_pickup"}
    )


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a different name, whose trips would be double-counted."""
    return inventory.duplicate_files(landed_files(spark, data_dir).fingerprints())


DUPLICATE_FILES_SQL = """
SELECT file_name,
       first_value(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name)
           AS original_file,
       octet_length(content) AS file_size_bytes, count(*) OVER (PARTITION BY content) AS copies
FROM landed_files
WHERE octet_length(content) > 0
QUALIFY file_name <> original_file
"""
