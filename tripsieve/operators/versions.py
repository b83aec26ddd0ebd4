"""Resolve and compare versions of republished files.

A version is the set of rows in a table with the same source file, ingestion timestamp and run id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.functions.names import quoted
from tripsieve.operators.joins import broadcast_if_small, lookup_join
from tripsieve.runtime import checkpoint

VERSION_KEY = ("source_file", "ingestion_timestamp", "ingestion_run_id")
INCOMING = "_incoming"


def union_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union stored and incoming rows, flagging their origin in the ``INCOMING`` column."""
    return stored.withColumn(INCOMING, F.lit(False)).unionByName(
        incoming.withColumn(INCOMING, F.lit(True))
    )


def drop_redelivered_versions(summary: DataFrame, combined: DataFrame) -> DataFrame:
    """Drop incoming versions from ``summary`` if they exactly duplicate a stored version.

    ``summary`` is a materialised summary of ``combined``. Only versions present on both sides are
    compared, using their row count and the sum of their row hashes.
    """
    keys = list(VERSION_KEY)
    incoming = F.col(INCOMING)
    presence = summary.groupBy(*keys).agg(
        (F.some(incoming) & F.some(~incoming)).alias("tied")
    )
    shared_versions = checkpoint(presence.filter("tied").drop("tied"))
    if shared_versions.isEmpty():
        return summary
    hashes = (F.xxhash64(quoted(name)) for name in combined.columns if name != INCOMING)
    sign = F.when(incoming, 1).otherwise(-1)
    is_duplicate = (F.sum(sign) == 0) & (
        F.sum(F.xxhash64(*hashes).cast("decimal(20)") * sign) == 0
    )
    candidates = combined.join(broadcast_if_small(shared_versions), keys, "semi")
    comparison = candidates.groupBy(*keys).agg(is_duplicate.alias(INCOMING))
    return checkpoint(
        summary.join(comparison.filter(incoming), comparison.columns, "anti")
    )


def superseded_versions(combined: DataFrame) -> DataFrame:
    """Return all but the latest version of each file.

    Versions are ordered by timestamp, then run id, with incoming versions winning ties. The result
    scales with the number of republished files, not the table size. It is checkpointed and
    size-checked for broadcast, ready to be joined on all of its columns.
    """
    file_col, *order_cols = (*VERSION_KEY, INCOMING)
    versions = checkpoint(combined.select(file_col, *order_cols).distinct())
    latest = versions.groupBy(file_col).agg(
        F.max(F.struct(*order_cols)).alias("newest")
    )
    superseded = versions.join(
        latest.select(file_col, "newest.*"), versions.columns, "left_anti"
    )
    return broadcast_if_small(checkpoint(superseded))


def drop_versions(combined: DataFrame, versions: DataFrame) -> DataFrame:
    """Remove the rows that belong to the given versions, and drop the ``INCOMING`` column."""
    columns = [name for name in combined.columns if name != INCOMING]
    return combined.join(versions, versions.columns, "left_anti").select(*columns)


def flag_latest_versions(combined: DataFrame, superseded: DataFrame) -> DataFrame:
    """Add ``is_newest``, and ``is_change`` for stored rows to delete or incoming rows to insert."""
    outdated = superseded.withColumn("is_newest", F.lit(False))
    flagged = combined.join(outdated, superseded.columns, "left").fillna(
        {"is_newest": True}
    )
    return flagged.withColumn("is_change", F.col("is_newest") == F.col(INCOMING))


def version_diff(
    stored: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count unchanged, removed and added rows per incoming version, relative to its stored file.

    Both sides are aggregated to distinct rows with counts before the join, so duplicates cannot
    cause fan-out. Stored files that were not republished are filtered out before any shuffle.
    """
    file_col, keys = VERSION_KEY[0], list(VERSION_KEY)
    stored = lookup_join(
        stored, incoming.select(file_col).distinct(), [file_col], "left_semi"
    )
    old_counts = (
        stored.groupBy(file_col, *columns)
        .agg(F.count("*").alias("before"))
        .alias("old")
    )
    new_counts = (
        incoming.groupBy(*keys, *columns).agg(F.count("*").alias("after")).alias("new")
    )
    join_cond = [
        F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in (file_col, *columns)
    ]
    overlap = (
        new_counts.join(old_counts, join_cond, "left")
        .groupBy(*(f"new.{name}" for name in keys))
        .agg(
            F.expr("sum(least(after, coalesce(before, 0))) AS unchanged_rows"),
            F.expr("sum(after) AS version_rows"),
        )
    )
    stored_totals = stored.groupBy(file_col).agg(F.count("*").alias("stored_rows"))
    return overlap.join(stored_totals, file_col, "left").selectExpr(
        "source_file",
        "ingestion_run_id",
        "ingestion_timestamp",
        "unchanged_rows",
        "coalesce(stored_rows, 0) - unchanged_rows AS removed_rows",
        "version_rows - unchanged_rows AS added_rows",
    )
