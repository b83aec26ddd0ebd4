"""Quality stage: split Bronze into Silver and the Rejected quarantine, and publish rule metrics.

Bronze is scanned twice, concurrently and without a shuffle, regardless of the number of rules.
Rejected holds every row that violates a rule, so the metrics are computed from it. They are
published last and so act as the stage's completion marker.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.operators.conform import project_contract, add_run_metadata
from tripsieve.operators.metrics import rule_metrics
from tripsieve.operators.validation import approved_rows, rejected_rows
from tripsieve.plans.dataset import (
    BRONZE,
    METRICS,
    METRICS_HISTORY,
    REJECTED,
    SILVER,
    Dataset,
)
from tripsieve.runtime import run_concurrently
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Run

log = logging.getLogger(__name__)

# Output schema of the rule metrics table.
METRICS_SCHEMA = (
    "quality_run_id string NOT NULL, quality_timestamp timestamp_ntz NOT NULL, "
    "target_table string NOT NULL, quality_rule string NOT NULL, invalid_records bigint NOT NULL, "
    "total_records bigint NOT NULL, invalid_percentage double NOT NULL"
)


@dataclass(frozen=True)
class QualityReport:
    """Counts of the rows that a quality run wrote to Silver and Rejected."""

    approved: int
    rejected: int


def silver_rows(bronze: DataFrame, dataset: Dataset, run: Run) -> DataFrame:
    """Return approved rows in the Silver schema: lineage, run metadata, then partition columns."""
    approved = add_run_metadata(approved_rows(bronze, dataset.rules), run, "quality")
    columns = [name for name in approved.columns if name not in dataset.partition_by]
    return dataset.with_partitions(approved).select(*columns, *dataset.partition_by)


def quarantine_rows(bronze: DataFrame, dataset: Dataset, run: Run) -> DataFrame:
    """Return rejected rows with all Bronze columns, rejection reason, status and run metadata."""
    return add_run_metadata(
        rejected_rows(dataset.with_partitions(bronze), dataset.rules), run, "quality"
    )


def publish_silver(
    warehouse: Warehouse, dataset: Dataset, run: Run, bronze: str = BRONZE
) -> int:
    """Overwrite Silver, partitioned by year and month, and return its row count."""
    approved = silver_rows(warehouse.read(bronze), dataset, run)
    return warehouse.replace_and_count(SILVER, approved, dataset.partition_by, run=run)


def publish_rejected(
    warehouse: Warehouse, dataset: Dataset, run: Run, bronze: str = BRONZE
) -> int:
    """Overwrite Rejected and return its row count."""
    rejected = quarantine_rows(warehouse.read(bronze), dataset, run)
    return warehouse.replace_and_count(REJECTED, rejected, run=run)


def publish_metrics(
    warehouse: Warehouse,
    dataset: Dataset,
    run: Run,
    *,
    history: bool = False,
    report: QualityReport | None = None,
) -> QualityReport:
    """Recompute and overwrite the rule metrics from the stored Silver and Rejected tables.

    Pass known row counts in ``report`` to avoid counting both tables again.
    """
    rejected = warehouse.read(REJECTED)
    if report is None:
        counts = run_concurrently(
            warehouse.spark, warehouse.read(SILVER).count, rejected.count
        )
        report = QualityReport(*counts)
    metrics = rule_metrics(rejected, dataset.rules, clean_rows=report.approved)
    if history:
        record_metrics(warehouse, metrics, run)
    warehouse.replace(METRICS, _metric_entries(warehouse, metrics, run), run=run)
    log.info(
        "run %s: %d rows approved, %d rejected",
        run.id,
        report.approved,
        report.rejected,
    )
    return report


def record_metrics(warehouse: Warehouse, metrics: DataFrame, run: Run) -> None:
    """Write a run's metrics to its own history partition, which is overwritten on retry."""
    entries = _metric_entries(warehouse, metrics, run)
    warehouse.replace_partitions(
        METRICS_HISTORY, entries, ["quality_run_id"], [(run.id,)]
    )


def metrics_history(warehouse: Warehouse) -> DataFrame:
    """Read the metrics of every recorded run."""
    return project_contract(warehouse.read(METRICS_HISTORY), METRICS_SCHEMA)


def split_bronze(
    warehouse: Warehouse, dataset: Dataset, run: Run, bronze: str = BRONZE
) -> QualityReport:
    """Overwrite Silver and Rejected, routing each Bronze row to exactly one of them."""
    counts = run_concurrently(
        warehouse.spark,
        partial(publish_silver, warehouse, dataset, run, bronze),
        partial(publish_rejected, warehouse, dataset, run, bronze),
    )
    return QualityReport(*counts)


def build_silver(
    warehouse: Warehouse,
    dataset: Dataset,
    run: Run,
    bronze: str = BRONZE,
    *,
    history: bool = False,
) -> QualityReport:
    """Run the quality stage on the ``bronze`` table. Set ``history`` to record metrics history."""
    report = split_bronze(warehouse, dataset, run, bronze)
    return publish_metrics(warehouse, dataset, run, history=history, report=report)


def _metric_entries(warehouse: Warehouse, metrics: DataFrame, run: Run) -> DataFrame:
    with_target = metrics.withColumn("target_table", F.lit(warehouse.qualified(SILVER)))
    return project_contract(
        add_run_metadata(with_target, run, "quality"), METRICS_SCHEMA
    )
