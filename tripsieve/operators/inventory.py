"""Inventory of landed files: status against the manifest, schema drift and duplicates.

All operators work on one small metadata row per file. File contents are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.operators.conform import project_contract, add_run_metadata
from tripsieve.operators.joins import lookup_join
from tripsieve.runtime import checkpoint
from tripsieve.spec import Contract, Run

SUCCESS, ERROR = "SUCCESS", "ERROR"
SUCCEEDED = f"status = '{SUCCESS}'"

# Published schema of the file inventory.
INVENTORY_SCHEMA = (
    "ingestion_run_id string NOT NULL, ingestion_timestamp timestamp_ntz NOT NULL, "
    "reference_month int NOT NULL, file_name string NOT NULL, source_url string NOT NULL, "
    "status string NOT NULL, file_size_bytes bigint, sha256_checksum string, error_message string"
)

# Maps each contract type to a regex matching the compatible Arrow type names.
_CONFORMING_TYPES = {
    "bigint": "^int64$",
    "double": "^double$",
    "timestamp_ntz": "^timestamp",
    "string": "^string$",
}


def file_status(
    manifest_df: DataFrame, metadata_df: DataFrame, contract: Contract
) -> DataFrame:
    """Return the ``status``, fingerprint, row count and ``error_message`` of each expected file.

    A file succeeds if it has landed with a readable footer that lists every contract column.
    """
    required_cols = F.lit([field.stored_name.lower() for field in contract.fields])
    missing_cols = F.array_except(
        required_cols, F.expr("transform(stored_columns, it -> lower(it.name))")
    )
    missing_cols_message = F.format_string(
        "MISSING_COLUMN: %s", F.array_join(missing_cols, ", ")
    )
    error_message = F.coalesce(
        "footer_error",
        F.when(F.isnull("file_size_bytes"), "ABSENT: the file has not landed"),
        F.when(F.size(missing_cols) > 0, missing_cols_message),
    )
    files_df = manifest_df.join(metadata_df, "file_name", "left")
    status_cols = (
        "status",
        "file_size_bytes",
        "sha256_checksum",
        "stored_rows",
        "error_message",
    )
    return with_status(files_df, error_message).select(
        *manifest_df.columns, *status_cols
    )


def with_status(files_df: DataFrame, error_message: Column) -> DataFrame:
    """Add ``error_message`` and the ``status`` derived from it."""
    status = F.expr(f"if(error_message IS NULL, '{SUCCESS}', '{ERROR}')")
    return files_df.withColumn("error_message", error_message).withColumn(
        "status", status
    )


def inventory_entries(status_df: DataFrame, run: Run) -> DataFrame:
    """Convert file statuses into file inventory rows for one run."""
    return project_contract(
        add_run_metadata(status_df, run, "ingestion"), INVENTORY_SCHEMA
    )


def completeness_gate(status_df: DataFrame) -> DataFrame:
    """Check whether all expected files can be loaded for each feed."""
    failed_months_sql = (
        f"collect_list(lpad(reference_month, 2, '0')) FILTER (WHERE NOT {SUCCEEDED})"
    )
    return status_df.groupBy("feed").agg(
        F.expr("int(count(*)) AS expected_files"),
        F.expr(f"int(count_if({SUCCEEDED})) AS loaded_files"),
        F.expr(f"array_join(sort_array({failed_months_sql}), '|') AS failed_months"),
        F.expr(f"every({SUCCEEDED}) AS passed"),
    )


def schema_drift(metadata_df: DataFrame, contract: Contract) -> DataFrame:
    """List the differences between each file's stored schema and the contract.

    ``drift`` is ``MISSING``, ``EXTRA``, ``TYPE`` or ``CASE`` for a column, and ``UNREADABLE``
    for a file without a footer. Column order is ignored.
    """
    expected_fields = F.array(
        *(
            F.struct(
                F.lit(field.stored_name).alias("name"),
                F.lit(_CONFORMING_TYPES[field.type]).alias("type"),
            )
            for field in contract.fields
        )
    )
    all_names_sql = "array_distinct(transform(concat(expected, stored_columns), it -> lower(it.name)))"
    columns_df = (
        metadata_df.withColumn("expected", expected_fields)
        .withColumn(
            "column_name", F.expr(f"explode(coalesce({all_names_sql}, array('')))")
        )
        .selectExpr(
            "file_name",
            "column_name",
            "get(filter(expected, it -> lower(it.name) = column_name), 0) AS expected",
            "filter(stored_columns, it -> lower(it.name) = column_name) AS stored",
        )
    )
    drift_checks_sql = """array(
        if(stored IS NULL, 'UNREADABLE', NULL),
        if(array_size(stored) = 0, 'MISSING', NULL),
        if(array_size(stored) > 0 AND expected IS NULL, 'EXTRA', NULL),
        if(exists(stored, it -> it.type NOT RLIKE expected.type), 'TYPE', NULL),
        if(exists(stored, it -> it.name != expected.name), 'CASE', NULL))"""
    return columns_df.selectExpr(
        "file_name",
        "column_name",
        f"explode({drift_checks_sql}) AS drift",
        "get(stored, 0).type AS stored_type",
    ).filter("drift IS NOT NULL")


def duplicate_files(fingerprints_df: DataFrame) -> DataFrame:
    """List non-empty files that match an earlier file's size and SHA-256, with the original."""
    fingerprint_cols = ["sha256_checksum", "file_size_bytes"]
    files_df = checkpoint(fingerprints_df.filter("file_size_bytes > 0"))
    duplicate_groups_df = (
        files_df.groupBy(*fingerprint_cols)
        .agg(
            F.expr("min(struct(landed_at, file_name)).file_name AS original_file"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        lookup_join(files_df, duplicate_groups_df, fingerprint_cols, "inner")
        .filter("file_name != original_file")
        .select("file_name", "original_file", "file_size_bytes", "copies")
    )
