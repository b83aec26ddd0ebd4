"""Read-only inspection of a published namespace, looked up by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.functions.clock import month_label, month_start
from tripsieve.operators.analytics import preview, sort_by_bucket
from tripsieve.operators.inventory import SUCCEEDED
from tripsieve.operators.joins import broadcast_if_small
from tripsieve.operators.lineage import latest_run, flag_stale_loads
from tripsieve.operators.metrics import rank_rules_by_violations
from tripsieve.plans.audit import published_tables, table_sizes
from tripsieve.plans.dataset import (
    BRONZE,
    INVENTORY,
    METRICS,
    REJECTED,
    SILVER,
    Dataset,
)
from tripsieve.sources.warehouse import Warehouse
from tripsieve.trips import TRIPS

LAYERS = (BRONZE, SILVER, REJECTED)


@dataclass(frozen=True)
class NamespaceReport:
    """Summary of a namespace's tables. Entries for missing tables are None or omitted."""

    tables: list[str]
    sizes: DataFrame | None
    latest_inventory: DataFrame | None
    failures: DataFrame | None
    previews: dict[str, DataFrame]
    rule_metrics: DataFrame | None
    gold: dict[str, DataFrame]


def inspect_namespace(
    spark: SparkSession,
    namespace: str,
    dataset: Dataset = TRIPS,
    preview_rows: int = 10,
) -> NamespaceReport:
    """Report table sizes, the latest run's inventory, layer previews, rule metrics and Gold."""
    warehouse = Warehouse.existing(spark, namespace)
    tables = {table: warehouse.read(table) for table in published_tables(warehouse)}
    inventory = latest_run(tables[INVENTORY]) if INVENTORY in tables else None
    gold = (table for table in dataset.gold_tables if table in tables)
    return NamespaceReport(
        tables=list(tables),
        sizes=table_sizes(warehouse, list(tables)) if tables else None,
        latest_inventory=inventory,
        failures=inventory and inventory.filter(f"NOT {SUCCEEDED}"),
        previews={
            name: preview(tables[name], preview_rows)
            for name in LAYERS
            if name in tables
        },
        rule_metrics=(
            rank_rules_by_violations(tables[METRICS]) if METRICS in tables else None
        ),
        gold={
            table: sort_by_bucket(tables[table], tables[table].columns[0])
            for table in gold
        },
    )


def gold_provenance(
    spark: SparkSession, namespace: str, dataset: Dataset = TRIPS
) -> DataFrame:
    """Return the lineage of each Gold month: its source files, ingestion runs and checksums.

    Each row has one file's approved row count for a month (``total_records``) and the Gold total
    for that month (``gold_records``). It is ``stale`` if the file's checksum has since changed.
    """
    warehouse = Warehouse.existing(spark, namespace)
    spec = dataset.monthly
    silver = warehouse.read(SILVER).withColumn(
        "reference_month", month_start(dataset.event_time)
    )
    loads = flag_stale_loads(
        silver, warehouse.read(INVENTORY), by=["reference_month", "source_url"]
    )
    gold_counts = warehouse.read(spec.table).select("reference_month", spec.count_as)
    return (
        loads.withColumn("reference_month", month_label("reference_month"))
        .join(broadcast_if_small(gold_counts), "reference_month", "left")
        .select(
            "reference_month",
            "source_file",
            "source_url",
            "ingestion_run_id",
            "total_records",
            F.col(spec.count_as).alias("gold_records"),
            "loaded_checksum",
            "latest_checksum",
            F.expr("loaded_checksum != latest_checksum AS stale"),
        )
    )
