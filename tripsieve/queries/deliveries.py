"""Queries over a second file delivery: incremental reloads, feed promotion and provenance."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.plans import inspection
from tripsieve.plans.bronze import build_bronze
from tripsieve.plans.dataset import BRONZE, SILVER
from tripsieve.plans.promotion import promote_feeds
from tripsieve.plans.refresh import refresh_from_files
from tripsieve.queries.common import expected_files, landed_files
from tripsieve.runtime import run_concurrently
from tripsieve.sources.inputs import read_input
from tripsieve.sources.landing import TableLanding
from tripsieve.sources.manifest import extract_feed
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Run
from tripsieve.trips import TRIP_COLUMNS, TRIPS


def ingest_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the files whose checksum changed since the last load, and return Bronze."""
    warehouse = Warehouse.fresh(spark)
    manifest = expected_files(spark, data_dir)
    for run_id, landing in _landings_by_run(spark, data_dir).items():
        build_bronze(
            warehouse, TRIPS, landing, manifest, Run.start(run_id), changed_only=True
        )
    return warehouse.read(BRONZE).select(
        *TRIP_COLUMNS, "source_file", "ingestion_run_id"
    )


def gold_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each monthly aggregate to its source files and checksums, flagging superseded files."""
    warehouse = Warehouse.fresh(spark)
    manifest = expected_files(spark, data_dir)
    for run_id, landing in _landings_by_run(spark, data_dir).items():
        refresh_from_files(warehouse, TRIPS, landing, manifest, Run.start(run_id))
    provenance = inspection.gold_provenance(spark, warehouse.namespace)
    return provenance.withColumnsRenamed(
        {"total_records": "total_trips", "gold_records": "gold_trips"}
    )


def promote_staged_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new delivery into staging and promote only the feeds that pass an audit."""
    production = Warehouse.fresh(spark)
    staging = Warehouse.fresh(spark, "staging")
    manifest = expected_files(spark, data_dir)
    deliveries = _landings_by_run(spark, data_dir)
    refresh_tasks = (
        partial(
            refresh_from_files, warehouse, TRIPS, landing, manifest, Run.start(run_id)
        )
        for warehouse, (run_id, landing) in zip(
            (production, staging), deliveries.items()
        )
    )
    run_concurrently(spark, *refresh_tasks)
    decisions = promote_feeds(staging, production, TRIPS, Run.start())
    # Aggregate first to extract the feed once per file. The null-safe join stops Spark from pushing
    # an inferred not-null filter down to the scan, which would extract the feed for every trip.
    file_counts = production.read(SILVER).groupBy("source_file").count()
    by_feed = file_counts.groupBy(extract_feed("source_file").alias("source_feed"))
    published_counts = by_feed.agg(F.sum("count").alias("published_trips"))
    audit_results = decisions.drop("promotion_run_id", "promotion_timestamp")
    joined = audit_results.join(
        published_counts, F.expr("feed <=> source_feed"), "left"
    )
    return joined.drop("source_feed").fillna(0)


def _landings_by_run(spark: SparkSession, data_dir: str) -> dict[str, TableLanding]:
    """Return the landing zone before and after the second delivery, keyed by run ID."""
    initial = landed_files(spark, data_dir)
    replacements = read_input(spark, data_dir, "replacement_files")
    return {"first": initial, "second": initial.overwritten(replacements)}
