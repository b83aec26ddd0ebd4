"""Run, file and row lineage derived from the file inventory history.

An attempt is the ingestion of one file by one run, successful or not. The history may contain
exact duplicates of an attempt. A file's attempts are ordered by timestamp, then by run ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.operators.inventory import SUCCEEDED
from tripsieve.operators.joins import lookup_join
from tripsieve.operators.ordered import OrderedGroups

_ATTEMPT_ORDER = ("ingestion_timestamp", "ingestion_run_id")
_LOAD_KEY = ["source_file", "ingestion_run_id"]


def attempts(history_df: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated attempts with their file name, run ID, timestamp and ``columns``."""
    return history_df.select("file_name", *_ATTEMPT_ORDER, *columns).distinct()


def latest_run(history_df: DataFrame) -> DataFrame:
    """Return the attempts of the most recently started run."""
    run_key = F.struct(*_ATTEMPT_ORDER)
    return history_df.filter(
        run_key == history_df.select(F.max(run_key)).scalar()
    ).distinct()


def failed_runs(history_df: DataFrame) -> DataFrame:
    """Summarise the runs in which at least one file failed, listing the failed files."""
    is_failed = f"NOT {SUCCEEDED}"
    failed_names_sql = f"sort_array(collect_list(file_name) FILTER (WHERE {is_failed}))"
    return (
        attempts(history_df, "status", "file_size_bytes")
        .groupBy("ingestion_run_id")
        .agg(
            F.expr("min(ingestion_timestamp) AS started_at"),
            F.expr("count(*) AS logged_files"),
            F.expr(f"count_if({is_failed}) AS failed_files"),
            F.expr(
                f"count_if({is_failed} AND file_size_bytes IS NULL) AS absent_files"
            ),
            F.expr(f"array_join({failed_names_sql}, '|') AS failed_names"),
        )
        .filter("failed_files > 0")
    )


def checksum_changes(history_df: DataFrame) -> DataFrame:
    """List successful attempts whose checksum differs from the file's previous successful one."""
    fingerprint_cols = ("sha256_checksum", "file_size_bytes")
    successful_df = history_df.filter(f"{SUCCEEDED} AND sha256_checksum IS NOT NULL")
    return (
        _attempts_by_file(successful_df, *fingerprint_cols)
        .nearest_value(F.struct(*fingerprint_cols), "previous")
        .filter("sha256_checksum != previous.sha256_checksum")
        .selectExpr(
            "file_name",
            "ingestion_run_id",
            "ingestion_timestamp",
            "sha256_checksum",
            "previous.sha256_checksum AS previous_checksum",
            "file_size_bytes - previous.file_size_bytes AS size_change",
        )
    )


def file_outages(history_df: DataFrame) -> DataFrame:
    """Return one row per sequence of consecutive failures for a file, with its recovery time.

    Failures are grouped into outages by the next successful attempt, or null if there is none.
    """
    successful_attempt = F.when(F.expr(SUCCEEDED), F.struct(*_ATTEMPT_ORDER))
    return (
        _attempts_by_file(history_df, "status", "error_message")
        .nearest_value(successful_attempt, "recovery", following=True)
        .filter(f"NOT {SUCCEEDED}")
        .groupBy("file_name", "recovery")
        .agg(
            F.min(F.struct(*_ATTEMPT_ORDER, "error_message")).alias("opening"),
            F.count("*").alias("failed_attempts"),
        )
        .selectExpr(
            "file_name",
            "opening.ingestion_run_id AS first_run_id",
            "opening.ingestion_timestamp AS failed_from",
            "opening.error_message AS first_error",
            "failed_attempts",
            "recovery.ingestion_timestamp AS recovered_at",
        )
    )


def file_states(history_df: DataFrame) -> DataFrame:
    """Return each file's latest attempt, last good checksum and counts. Supports streaming."""
    successful_attempt = F.when(
        F.expr(SUCCEEDED), F.struct(*_ATTEMPT_ORDER, "sha256_checksum")
    )
    return (
        history_df.select("file_name", *_ATTEMPT_ORDER, "status", "sha256_checksum")
        .dropDuplicates(["file_name", "ingestion_run_id"])
        .groupBy("file_name")
        .agg(
            F.max(F.struct(*_ATTEMPT_ORDER, "status")).alias("latest"),
            F.max(successful_attempt).alias("good"),
            F.expr("count(*) AS attempts"),
            F.expr(f"count_if(NOT {SUCCEEDED}) AS failed_attempts"),
        )
        .selectExpr(
            "file_name",
            "latest.ingestion_run_id AS last_run_id",
            "latest.ingestion_timestamp AS last_attempt_at",
            "latest.status AS last_status",
            "good.sha256_checksum AS good_checksum",
            "attempts",
            "failed_attempts",
        )
    )


def trace_lineage(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add each row's source file fingerprint, as recorded by the run that loaded it.

    ``lineage_status`` is ``TRACED``, ``FAILED_FILE`` or ``UNLOGGED``. The history is first
    filtered to the loads referenced by ``df``, which keeps it small enough to broadcast for as
    long as possible.
    """
    lineage_df = (
        attempts(history_df, "status", "file_size_bytes", "sha256_checksum")
        .withColumnRenamed("file_name", "source_file")
        .join(df.select(*_LOAD_KEY).distinct(), _LOAD_KEY, "left_semi")
        .selectExpr(
            *_LOAD_KEY,
            "file_size_bytes",
            "sha256_checksum",
            f"{SUCCEEDED} AS _succeeded",
        )
    )
    status_sql = "CASE _succeeded WHEN true THEN 'TRACED' WHEN false THEN 'FAILED_FILE' ELSE 'UNLOGGED' END"
    return lookup_join(df, lineage_df, _LOAD_KEY, "left").select(
        *df.columns,
        "file_size_bytes",
        "sha256_checksum",
        F.expr(status_sql).alias("lineage_status"),
    )


def summarise_loads(
    df: DataFrame, history_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per file and run, with the ``loaded_checksum`` that the run recorded."""
    loads_df = df.groupBy(*_LOAD_KEY, *by).agg(F.count("*").alias("total_records"))
    checksums_df = history_df.filter(SUCCEEDED).selectExpr(
        "file_name AS source_file",
        "ingestion_run_id",
        "sha256_checksum AS loaded_checksum",
    )
    return loads_df.join(checksums_df.distinct(), _LOAD_KEY, "left")


def loaded_files(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return ``loaded_rows`` per source file, and ``loaded_checksum`` if it has a single load."""
    return (
        summarise_loads(df, history_df)
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(
            F.expr("sum(total_records) AS loaded_rows"),
            F.expr("if(count(*) = 1, max(loaded_checksum), NULL) AS loaded_checksum"),
        )
    )


def flag_stale_loads(
    df: DataFrame, history_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Flag whether each load's checksum matches its file's latest successful attempt.

    ``by`` lists additional columns to group each load's rows by.
    """
    latest_df = (
        history_df.filter(SUCCEEDED)
        .groupBy("file_name")
        .agg(F.max(F.struct(*_ATTEMPT_ORDER, "sha256_checksum")).alias("latest"))
        .selectExpr(
            "file_name AS source_file",
            "latest.ingestion_run_id AS latest_run_id",
            "latest.sha256_checksum AS latest_checksum",
        )
    )
    freshness_sql = (
        "CASE loaded_checksum = latest_checksum"
        " WHEN true THEN 'CURRENT' WHEN false THEN 'STALE' ELSE 'UNKNOWN' END"
    )
    joined_df = lookup_join(
        summarise_loads(df, history_df, by), latest_df, ["source_file"], "left"
    )
    return joined_df.withColumn("freshness", F.expr(freshness_sql))


def _attempts_by_file(history_df: DataFrame, *columns: str) -> OrderedGroups:
    attempts_df = history_df.select("file_name", *_ATTEMPT_ORDER, *columns)
    return OrderedGroups.of(
        attempts_df, ["file_name"], _ATTEMPT_ORDER, lambda df: df.distinct()
    )
