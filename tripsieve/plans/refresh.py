"""Run full refreshes and resume interrupted ones."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tripsieve.plans.bronze import IngestionReport, build_bronze, load_bronze
from tripsieve.plans.dataset import BRONZE, METRICS, REJECTED, SILVER, Dataset
from tripsieve.plans.gold import build_gold
from tripsieve.plans.silver import (
    QualityReport,
    build_silver,
    publish_metrics,
    publish_rejected,
    publish_silver,
)
from tripsieve.runtime import run_concurrently
from tripsieve.sources.landing import Landing
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Run


@dataclass(frozen=True)
class RefreshReport:
    """Results of the ingestion and quality stages of a full refresh."""

    ingestion: IngestionReport
    quality: QualityReport


def refresh_from_files(
    warehouse: Warehouse,
    dataset: Dataset,
    landing: Landing,
    manifest: DataFrame,
    run: Run,
    *,
    require_all: bool = False,
) -> RefreshReport:
    """Ingest, validate and publish, appending to the inventory and overwriting all other tables."""
    ingestion = build_bronze(
        warehouse, dataset, landing, manifest, run, require_all=require_all
    )
    return RefreshReport(ingestion, refresh_from_bronze(warehouse, dataset, run))


def refresh_from_table(
    warehouse: Warehouse, dataset: Dataset, source: DataFrame, run: Run
) -> QualityReport:
    """Load a table as Bronze, then validate and publish it."""
    load_bronze(warehouse, dataset, source, run)
    return refresh_from_bronze(warehouse, dataset, run)


def refresh_from_bronze(
    warehouse: Warehouse, dataset: Dataset, run: Run
) -> QualityReport:
    """Rebuild the quality tables and then the Gold tables from the stored Bronze table."""
    report = build_silver(warehouse, dataset, run)
    build_gold(warehouse, dataset, run)
    return report


def resume_refresh(
    warehouse: Warehouse, dataset: Dataset, run_id: str | None = None
) -> list[str]:
    """Resume a run (the latest by default) and return the names of the tables that were pending.

    Each table records the run that published it, so recovery needs no separate state.
    Bronze and completed tables are skipped; the rest are written with the original start time.
    """
    tables = [SILVER, REJECTED, METRICS, *dataset.gold_tables]
    run_by_table = {table: warehouse.published_by(table) for table in (BRONZE, *tables)}
    candidate_runs = [
        run for run in run_by_table.values() if run and run_id in (None, run.id)
    ]
    run = max(candidate_runs, key=lambda run: run.started_at, default=Run.start(run_id))
    pending = [table for table in tables if run_by_table[table] != run]

    writers = {SILVER: publish_silver, REJECTED: publish_rejected}
    steps = (
        partial(writers[name], warehouse, dataset, run)
        for name in writers
        if name in pending
    )
    run_concurrently(warehouse.spark, *steps)
    if METRICS in pending:
        publish_metrics(warehouse, dataset, run)
    build_gold(warehouse, dataset, run, skip=set(tables) - set(pending))
    return pending
