"""Idempotent corrections to published tables that do not require a full refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.functions.clock import month_label, month_start
from tripsieve.operators.analytics import filter_period
from tripsieve.operators.joins import broadcast_if_small
from tripsieve.operators.validation import violates_any
from tripsieve.operators.versions import (
    INCOMING,
    VERSION_KEY,
    drop_versions,
    flag_latest_versions,
    union_versions,
    superseded_versions,
    drop_redelivered_versions,
)
from tripsieve.plans.dataset import BRONZE, REJECTED, SILVER, Dataset, Partition
from tripsieve.plans.exchange import replace_file_rows, replace_files_in_all_layers
from tripsieve.plans.silver import quarantine_rows, silver_rows
from tripsieve.runtime import checkpoint
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Period, Run

MONTHLY_PARTS = "gold_monthly_parts"
_QUARANTINE_COLUMNS = (
    "dq_reject_reason",
    "dq_status",
    "quality_run_id",
    "quality_timestamp",
)


def merge_republished(
    warehouse: Warehouse, dataset: Dataset, republished: DataFrame
) -> list[Partition]:
    """Merge into Bronze, keeping each file's latest version, and return the changed partitions.

    Only partitions containing a superseded version are rewritten. Repeating a merge is a no-op.
    """
    files, df = _changed_files(warehouse, dataset, republished)
    return (
        []
        if files.isEmpty()
        else replace_file_rows(warehouse, BRONZE, dataset, files, df)
    )


def apply_republished(
    warehouse: Warehouse, dataset: Dataset, republished: DataFrame, run: Run
) -> list[Partition]:
    """Merge republished files and update every table, validating only the changed files."""
    files, bronze_df = _changed_files(warehouse, dataset, republished)
    if files.isEmpty():
        return []
    layers = {
        BRONZE: bronze_df,
        SILVER: silver_rows(bronze_df, dataset, run),
        REJECTED: quarantine_rows(bronze_df, dataset, run),
    }
    return replace_files_in_all_layers(warehouse, dataset, files, layers, run)


def backfill_month(
    warehouse: Warehouse,
    dataset: Dataset,
    republished: DataFrame,
    year: int,
    month: int,
    run: Run,
) -> None:
    """Rebuild only the given month's Silver partition from the latest version of each file."""
    combined = union_versions(
        dataset.with_partitions(warehouse.read(BRONZE)),
        dataset.with_partitions(republished),
    )
    # Resolve versions across all months: a newer version may have removed this month's rows.
    superseded = superseded_versions(combined)
    period = Period.month(year, month)
    month_df = filter_period(combined, dataset.event_time, period, dataset.partition_by)
    silver_df = silver_rows(drop_versions(month_df, superseded), dataset, run)
    warehouse.replace_partitions(
        SILVER, silver_df, dataset.partition_by, [(year, month)]
    )


def initialise_monthly_gold(warehouse: Warehouse, dataset: Dataset) -> None:
    """Build monthly Gold from Bronze, storing per-version aggregates for incremental updates."""
    warehouse.replace(
        MONTHLY_PARTS, _monthly_partial_aggregates(warehouse.read(BRONZE), dataset)
    )
    partial_aggs = warehouse.read(MONTHLY_PARTS).filter("approved")
    gold_df = partial_aggs.groupBy("reference_month").agg(
        *_gold_aggregate_columns(dataset, "true")
    )
    warehouse.replace(dataset.monthly.table, gold_df)


def update_monthly_gold(
    warehouse: Warehouse, dataset: Dataset, republished: DataFrame
) -> None:
    """Upsert or delete the Gold months affected by republished files.

    Only the republished rows are scanned. Months are recomputed from the latest versions' partial
    aggregates rather than adjusted by subtraction, so a NaN in a superseded version cannot persist.
    """
    incoming_aggs = checkpoint(_monthly_partial_aggregates(republished, dataset))
    combined = union_versions(warehouse.read(MONTHLY_PARTS), incoming_aggs)
    superseded = superseded_versions(combined)
    changes = (
        flag_latest_versions(combined.filter("approved"), superseded)
        .groupBy("reference_month")
        .agg(
            *_gold_aggregate_columns(dataset, "is_newest"),
            F.bool_or("is_change").alias("affected"),
        )
        .filter("affected")
        .drop("affected")
    )
    gold = dataset.monthly
    # Write Gold first: until the partial aggregates are replaced, a retry finds the same changes.
    warehouse.upsert(
        gold.table, changes, ["reference_month"], keep=F.col(gold.count_as) > 0
    )
    warehouse.replace(MONTHLY_PARTS, drop_versions(combined, superseded))


def replay_quarantine(warehouse: Warehouse, dataset: Dataset, run: Run) -> None:
    """Revalidate Rejected against the dataset's current rules and move passing rows to Silver.

    Failing rows stay quarantined with updated reasons. If interrupted, retry with the same run id:
    rows that the run already appended to Silver are not duplicated.
    """
    quarantined_df = warehouse.read(REJECTED).drop(*_QUARANTINE_COLUMNS)
    publishing_run = warehouse.published_by(SILVER)
    if publishing_run and publishing_run.id == run.id:
        raise ValueError(
            f"run {run.id} published Silver; a replay needs an id of its own"
        )
    replayed_df = warehouse.read(SILVER).filter(F.col("quality_run_id") == run.id)
    pending_df = quarantined_df
    if not replayed_df.isEmpty():
        pending_df = quarantined_df.exceptAll(
            replayed_df.select(*quarantined_df.columns)
        )
    warehouse.append(
        SILVER, silver_rows(pending_df, dataset, run), dataset.partition_by
    )
    warehouse.replace(REJECTED, quarantine_rows(quarantined_df, dataset, run), run=run)


def _changed_files(
    warehouse: Warehouse, dataset: Dataset, republished: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Checkpoint and return the names of the files a merge changes and their post-merge rows."""
    combined = union_versions(
        warehouse.read(BRONZE), dataset.with_partitions(republished)
    )
    summary = checkpoint(
        combined.select(*VERSION_KEY, INCOMING, *dataset.partition_by).distinct()
    )
    summary = drop_redelivered_versions(summary, combined)
    superseded = superseded_versions(summary)
    flagged = flag_latest_versions(summary, superseded)
    files = checkpoint(flagged.filter("is_change").select("source_file").distinct())

    # Read only the Bronze partitions that contain the latest version of a changed file.
    latest = checkpoint(flagged.filter("is_newest").join(files, "source_file", "semi"))
    partitions = (
        latest.filter(~F.col(INCOMING))
        .select(*dataset.partition_by)
        .distinct()
        .collect()
    )
    candidates = combined.filter(F.col(INCOMING) | dataset.in_partitions(partitions))
    versions = broadcast_if_small(latest.select(*VERSION_KEY, INCOMING))
    return files, checkpoint(
        candidates.join(versions, versions.columns, "semi").drop(INCOMING)
    )


def _monthly_partial_aggregates(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count and sum by version and month, including rejected rows so every version is tracked."""
    return (
        df.groupBy(
            *VERSION_KEY,
            month_start(dataset.event_time).alias("reference_month"),
            (~violates_any(dataset.rules)).alias("approved"),
        )
        .agg(
            F.count("*").alias("records"),
            F.count(dataset.monthly.measure).alias("measured"),
            F.sum(dataset.monthly.measure).alias("total"),
        )
        .withColumn("reference_month", month_label("reference_month"))
    )


def _gold_aggregate_columns(dataset: Dataset, filter_sql: str) -> list[Column]:
    row_count, measure_sum, measure_count = (
        F.expr(f"sum(if({filter_sql}, {name}, 0))")
        for name in ("records", "total", "measured")
    )
    mean = F.round(F.try_divide(measure_sum, measure_count), 2)
    return [
        row_count.alias(dataset.monthly.count_as),
        mean.alias(dataset.monthly.mean_as),
    ]
