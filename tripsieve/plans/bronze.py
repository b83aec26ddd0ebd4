"""Ingest landing files or an existing table into Bronze."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripsieve.functions.names import quoted
from tripsieve.operators.conform import conform_schema, add_run_metadata
from tripsieve.operators.inventory import (
    INVENTORY_SCHEMA,
    SUCCEEDED,
    completeness_gate,
    file_status,
    inventory_entries,
    with_status,
)
from tripsieve.operators.joins import broadcast_if_small
from tripsieve.operators.lineage import loaded_files
from tripsieve.plans.dataset import BRONZE, INVENTORY, Dataset
from tripsieve.plans.exchange import replace_file_rows
from tripsieve.runtime import checkpoint
from tripsieve.sources.inputs import create_typed_df
from tripsieve.sources.landing import Landing
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Run

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionReport:
    """A run's completeness check results. ``gate`` has one row per feed, with its failed months."""

    expected_files: int
    loaded_files: int
    passed_feeds: int
    failed_feeds: int
    gate: DataFrame

    def __str__(self) -> str:
        return (
            f"{self.loaded_files} of {self.expected_files} expected files can be loaded; "
            f"{self.passed_feeds} feeds are complete and {self.failed_feeds} are not"
        )


class IncompleteIngestion(RuntimeError):
    """Raised when a required feed is incomplete. The inventory is saved; Bronze is unchanged."""

    def __init__(self, report: IngestionReport) -> None:
        super().__init__(str(report))
        self.report = report


def record_inventory(
    warehouse: Warehouse,
    dataset: Dataset,
    landing: Landing,
    manifest: DataFrame,
    run: Run,
) -> DataFrame:
    """Append one row per expected file to the inventory.

    Returns those files with their status, and with ``admitted`` true where the feed is complete.
    """
    statuses = file_status(manifest, landing.inspect(), dataset.contract)
    # A feed has one file per month, so the window stays small regardless of data volume.
    is_feed_complete = F.every(F.expr(SUCCEEDED)).over(Window.partitionBy("feed"))
    statuses = checkpoint(statuses.withColumn("admitted", is_feed_complete))
    warehouse.append(INVENTORY, inventory_entries(statuses, run))
    return statuses


def build_bronze(
    warehouse: Warehouse,
    dataset: Dataset,
    landing: Landing,
    manifest: DataFrame,
    run: Run,
    *,
    require_all: bool = False,
    changed_only: bool = False,
) -> IngestionReport:
    """Save the inventory, check feed completeness, and replace complete feeds' files in Bronze.

    A feed with a missing or unreadable file keeps its existing rows, so a partial delivery is never
    mistaken for a low-volume month. With ``require_all``, any incomplete feed fails the run.

    With ``changed_only``, files already loaded into Bronze keep their rows and run metadata. New
    files are appended, and a changed file rewrites only the months that contained its rows.
    """
    statuses = record_inventory(warehouse, dataset, landing, manifest, run)
    report = _report(completeness_gate(statuses))
    log.log(
        logging.WARNING if report.failed_feeds else logging.INFO,
        "run %s: %s",
        run.id,
        report,
    )
    if require_all and report.failed_feeds:
        raise IncompleteIngestion(report)

    eligible_files = statuses.filter("admitted")
    if not warehouse.exists(BRONZE):
        bronze_df = _read_bronze_rows(dataset, landing, eligible_files, run)
        warehouse.replace(BRONZE, bronze_df, dataset.partition_by, run=run)
    elif changed_only:
        _load_changed_files(warehouse, dataset, landing, eligible_files, run)
    elif report.passed_feeds:
        _reload_files(warehouse, dataset, landing, eligible_files, run)
    return report


def declare_bronze(warehouse: Warehouse, dataset: Dataset, run: Run) -> None:
    """Create empty inventory and Bronze tables if they do not exist."""
    warehouse.declare(INVENTORY, StructType.fromDDL(INVENTORY_SCHEMA).toNullable())
    if not warehouse.exists(BRONZE):
        columns = [
            f"{quoted(field.name)} {field.type}" for field in dataset.contract.fields
        ]
        schema = ", ".join([*columns, "source_file string", "source_url string"])
        empty_df = bronze_rows(
            create_typed_df(warehouse.spark, [], schema), dataset, run
        )
        warehouse.replace(BRONZE, empty_df, dataset.partition_by)


def append_valid_files(
    warehouse: Warehouse,
    dataset: Dataset,
    landing: Landing,
    manifest: DataFrame,
    run: Run,
) -> None:
    """Verify the expected landing files, record each once, and load the valid ones.

    The inventory is written first and determines what is loaded. A file already in the inventory
    comes from an interrupted call, so only its rows still missing from Bronze are appended.
    """
    verified_files = manifest.join(landing.verify(dataset.contract), "file_name")
    statuses = with_status(verified_files, F.col("damage"))
    recorded = warehouse.read(INVENTORY).selectExpr(
        "file_name", "struct(sha256_checksum) AS entry"
    )
    files = checkpoint(statuses.join(recorded, "file_name", "left"))
    n_new, n_recorded = files.selectExpr(
        "count_if(entry IS NULL)", "count(entry)"
    ).first()
    if n_new:
        warehouse.append(
            INVENTORY, inventory_entries(files.filter("entry IS NULL"), run)
        )
    elif not n_recorded:
        return
    is_new_or_unchanged = "entry IS NULL OR entry.sha256_checksum = sha256_checksum"
    incoming_df = landing.read(
        files.filter(SUCCEEDED).filter(is_new_or_unchanged), dataset.contract
    )
    if n_recorded:
        file_names = broadcast_if_small(files.selectExpr("file_name AS source_file"))
        existing_df = warehouse.read(BRONZE).join(
            file_names, "source_file", "left_semi"
        )
        incoming_df = checkpoint(
            incoming_df.exceptAll(existing_df.select(*incoming_df.columns))
        )
    warehouse.append(
        BRONZE, bronze_rows(incoming_df, dataset, run), dataset.partition_by
    )


def load_bronze(
    warehouse: Warehouse, dataset: Dataset, source_df: DataFrame, run: Run
) -> None:
    """Overwrite Bronze from a source table, rebalancing because its rows may be in any order."""
    bronze_df = bronze_rows(conform_schema(source_df, dataset.contract), dataset, run)
    warehouse.replace(BRONZE, bronze_df, dataset.partition_by, run=run, rebalance=True)


def bronze_rows(conformed_df: DataFrame, dataset: Dataset, run: Run) -> DataFrame:
    """Add Bronze's ingestion metadata and partition columns to conformed rows."""
    return dataset.with_partitions(add_run_metadata(conformed_df, run, "ingestion"))


def _read_bronze_rows(
    dataset: Dataset, landing: Landing, files: DataFrame, run: Run
) -> DataFrame:
    return bronze_rows(landing.read(files, dataset.contract), dataset, run)


def _reload_files(
    warehouse: Warehouse, dataset: Dataset, landing: Landing, files: DataFrame, run: Run
) -> None:
    """Replace the Bronze rows for ``files``, preserving rows from all other files."""
    new_df = _read_bronze_rows(dataset, landing, files, run)
    file_names = broadcast_if_small(files.selectExpr("file_name AS source_file"))
    unchanged_df = warehouse.read(BRONZE).join(file_names, "source_file", "left_anti")
    bronze_df = new_df.unionByName(unchanged_df, allowMissingColumns=True).select(
        *new_df.columns
    )
    warehouse.replace(BRONZE, bronze_df, dataset.partition_by, run=run)


def _load_changed_files(
    warehouse: Warehouse, dataset: Dataset, landing: Landing, files: DataFrame, run: Run
) -> None:
    """Load files that are missing from Bronze or whose checksum or row count differs.

    The row count check detects files left partially loaded by an interrupted append.
    """
    existing_files = loaded_files(warehouse.read(BRONZE), warehouse.read(INVENTORY))
    is_new = "loaded_rows IS NULL"
    is_unchanged = "loaded_checksum <=> sha256_checksum AND loaded_rows = stored_rows"
    comparison = files.join(existing_files, "file_name", "left")
    changes = checkpoint(
        comparison.filter(f"NOT if({is_new}, stored_rows = 0, {is_unchanged})")
    )
    n_new, n_changed = changes.selectExpr(
        f"count_if({is_new})", "count(loaded_rows)"
    ).first()
    log.info("run %s: %d new and %d changed files to load", run.id, n_new, n_changed)
    if n_changed:
        incoming_df = checkpoint(_read_bronze_rows(dataset, landing, changes, run))
        file_names = changes.selectExpr("file_name AS source_file")
        replace_file_rows(warehouse, BRONZE, dataset, file_names, incoming_df, run)
    elif n_new:
        incoming_df = _read_bronze_rows(dataset, landing, changes, run)
        warehouse.append(BRONZE, incoming_df, dataset.partition_by, run=run)


def _report(completeness_df: DataFrame) -> IngestionReport:
    totals = completeness_df.selectExpr(
        "coalesce(sum(expected_files), 0)",
        "coalesce(sum(loaded_files), 0)",
        "count_if(passed)",
        "count_if(NOT passed)",
    )
    return IngestionReport(*totals.first(), completeness_df)
