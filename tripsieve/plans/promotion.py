"""Audit a staging namespace and promote the feeds that pass to production."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.operators.conform import add_run_metadata, union_batches
from tripsieve.operators.inventory import SUCCESS
from tripsieve.operators.joins import broadcast_if_small
from tripsieve.operators.lineage import file_states
from tripsieve.plans.dataset import BRONZE, INVENTORY, REJECTED, SILVER, Dataset
from tripsieve.plans.exchange import ChangedMonths, replace_files_in_all_layers
from tripsieve.runtime import checkpoint
from tripsieve.sources.manifest import extract_feed
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Run

PROMOTIONS = "promotions"
PROMOTED = "PROMOTED"

_COUNT_COLUMNS = ("previous_rows", "staged_rows", "staged_rejected")


def promote_feeds(
    staging: Warehouse,
    production: Warehouse,
    dataset: Dataset,
    run: Run,
    *,
    least_volume: float = 0.5,
    most_rejected: float = 0.1,
) -> DataFrame:
    """Promote passing feeds from a refreshed staging namespace and return each feed's decision.

    A feed is blocked as ``INCOMPLETE`` if any file's latest ingestion attempt failed, as
    ``VOLUME_DROP`` if any file has fewer than ``least_volume`` times its production rows, and as
    ``HIGH_REJECTION`` if its rejection rate exceeds ``most_rejected``. Passing feeds replace their
    production rows with the staged rows, including lineage. Staging is not modified, so blocked
    feeds can be inspected there. Production keeps every run's decisions, and reruns are idempotent.
    """
    counts = checkpoint(_monthly_counts(staging, production, dataset))
    stats = checkpoint(_file_stats(staging, counts))
    audit = add_run_metadata(
        _decide_promotions(stats, least_volume, most_rejected), run, "promotion"
    )
    production.replace_partitions(PROMOTIONS, audit, ["promotion_run_id"], [(run.id,)])
    decisions = production.read(PROMOTIONS).filter(F.col("promotion_run_id") == run.id)

    passing_feeds = decisions.filter(F.col("decision") == PROMOTED)
    promoted = checkpoint(
        stats.join(passing_feeds, "feed", "semi").select("source_file")
    )
    if not promoted.isEmpty():
        file_names = broadcast_if_small(promoted)
        _copy_inventory(staging, production, file_names)
        layers = {
            table: staging.read(table).join(file_names, "source_file", "semi")
            for table in (BRONZE, SILVER, REJECTED)
        }
        months = _changed_bronze_months(
            counts.join(file_names, "source_file", "semi"), dataset
        )
        replace_files_in_all_layers(
            production, dataset, promoted, layers, run, bronze_months=months
        )
    return decisions


def _monthly_counts(
    staging: Warehouse, production: Warehouse, dataset: Dataset
) -> DataFrame:
    """Count audited rows by file and month, which also identifies each file's partitions."""
    keys = ["source_file", *dataset.partition_by]
    tables = production.read(BRONZE), staging.read(BRONZE), staging.read(REJECTED)
    tagged_dfs = [
        dataset.with_partitions(df).select(*keys, F.lit(True).alias(name))
        for name, df in zip(_COUNT_COLUMNS, tables, strict=True)
    ]
    counts = (F.count(name).alias(name) for name in _COUNT_COLUMNS)
    return union_batches(tagged_dfs, fill_missing=True).groupBy(*keys).agg(*counts)


def _file_stats(staging: Warehouse, counts: DataFrame) -> DataFrame:
    files = file_states(staging.read(INVENTORY)).select(
        extract_feed("file_name").alias("feed"),
        F.col("file_name").alias("source_file"),
        (F.col("last_status") == SUCCESS).alias("sound"),
    )
    totals = counts.groupBy("source_file").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return files.join(totals, "source_file", "left").fillna(0)


def _changed_bronze_months(counts: DataFrame, dataset: Dataset) -> ChangedMonths:
    """Derive the affected Bronze partitions from the promoted files' monthly row counts."""
    bronze_counts = counts.filter("previous_rows > 0 OR staged_rows > 0")
    totals = (
        bronze_counts.groupBy(*dataset.partition_by)
        .agg(F.sum("previous_rows"))
        .collect()
    )
    return ChangedMonths(
        losing={
            (year, month) for year, month, previous_rows in totals if previous_rows
        },
        gaining={
            (year, month) for year, month, previous_rows in totals if not previous_rows
        },
    )


def _decide_promotions(
    stats: DataFrame, least_volume: float, most_rejected: float
) -> DataFrame:
    # Use decimals for exact threshold comparisons: 3 rows out of 30 must not exceed 0.1.
    min_ratio, max_rate = (
        F.lit(Decimal(str(limit))) for limit in (least_volume, most_rejected)
    )
    decision = (
        F.when(~F.every("sound"), "INCOMPLETE")
        .when(
            F.some(F.col("staged_rows") < min_ratio * F.col("previous_rows")),
            "VOLUME_DROP",
        )
        .when(
            F.sum("staged_rejected") > max_rate * F.sum("staged_rows"), "HIGH_REJECTION"
        )
        .otherwise(PROMOTED)
    )
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return stats.groupBy("feed").agg(*sums, decision.alias("decision"))


def _copy_inventory(
    staging: Warehouse, production: Warehouse, file_names: DataFrame
) -> None:
    entries = staging.read(INVENTORY).join(
        file_names, F.expr("file_name = source_file"), "semi"
    )
    join_keys = ["ingestion_run_id", "ingestion_timestamp", "file_name"]
    new_entries = entries.join(production.read(INVENTORY), join_keys, "anti")
    production.append(INVENTORY, checkpoint(new_entries))
