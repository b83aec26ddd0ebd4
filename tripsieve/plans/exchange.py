"""Replace the rows of selected source files in published tables, preserving all other rows."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripsieve.operators.joins import broadcast_if_small
from tripsieve.plans.dataset import BRONZE, REJECTED, SILVER, Dataset, Partition
from tripsieve.plans.gold import update_gold
from tripsieve.plans.silver import QualityReport, publish_metrics
from tripsieve.runtime import run_concurrently
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Run


class ChangedMonths(NamedTuple):
    """Month partitions with rows to delete (``losing``) or only rows to insert (``gaining``)."""

    losing: set[Partition]
    gaining: set[Partition]


def replace_file_rows(
    warehouse: Warehouse,
    table: str,
    dataset: Dataset,
    files: DataFrame,
    new_rows: DataFrame,
    run: Run | None = None,
    *,
    months: ChangedMonths | None = None,
) -> list[Partition]:
    """Replace a table's rows from ``files`` with ``new_rows`` and return the changed partitions.

    ``files`` needs a ``source_file`` column, and both DataFrames should be materialized. A file's
    rows can fall in any month, so the affected partitions are derived from the data. Partitions
    with deletes are overwritten; insert-only partitions are appended to. The operation is
    idempotent, and a failed write leaves the table unchanged.

    Pass precomputed ``months`` to skip the partition lookup. ``files`` is then joined as is, so it
    should already have been passed through ``broadcast_if_small``.
    """
    if months is None:
        files = _select_file_names(files)
        months = _changed_months(warehouse, dataset, files, {table: new_rows})[table]
    to_overwrite, to_append = months
    overwrite_filter = dataset.in_partitions(to_overwrite)
    appended = new_rows.filter(~overwrite_filter) if to_append else None
    if to_overwrite:
        retained = (
            warehouse.read(table)
            .filter(overwrite_filter)
            .join(files, "source_file", "anti")
        )
        merged = retained.unionByName(new_rows.filter(overwrite_filter))
        keys = dataset.partition_by
        warehouse.replace_partitions(
            table, merged, keys, to_overwrite, added=appended, run=run
        )
    elif to_append:
        warehouse.append(table, appended, dataset.partition_by, run=run)
    return list(to_overwrite | to_append)


def replace_files_in_all_layers(
    warehouse: Warehouse,
    dataset: Dataset,
    files: DataFrame,
    layers: dict[str, DataFrame],
    run: Run,
    *,
    bronze_months: ChangedMonths | None = None,
) -> list[Partition]:
    """Replace the files' rows in Bronze, Silver and Rejected, and update the metrics and Gold.

    Bronze is written last so that a retry after a failure finds the same files and partitions.
    Pass ``bronze_months``, if known, to avoid scanning Bronze for the affected partitions.
    """
    names = _select_file_names(files)
    to_scan = [SILVER] if bronze_months else [SILVER, BRONZE]
    changes = _changed_months(
        warehouse, dataset, names, {table: layers[table] for table in to_scan}
    )
    months = {BRONZE: bronze_months, **changes}

    def replace_in_layer(table: str) -> list[Partition]:
        rows = layers[table]
        return replace_file_rows(
            warehouse, table, dataset, names, rows, run, months=months[table]
        )

    quarantine = warehouse.read(REJECTED)
    retained = quarantine.join(names, "source_file", "anti")
    rejected = retained.unionByName(layers[REJECTED]).select(*quarantine.columns)
    _, rejected_count = run_concurrently(
        warehouse.spark,
        partial(replace_in_layer, SILVER),
        partial(warehouse.replace_and_count, REJECTED, rejected, run=run),
    )
    report = QualityReport(warehouse.read(SILVER).count(), rejected_count)
    publish_metrics(warehouse, dataset, run, report=report)
    update_gold(warehouse, dataset, months[BRONZE].losing | months[BRONZE].gaining, run)
    return replace_in_layer(BRONZE)


def _select_file_names(files: DataFrame) -> DataFrame:
    return broadcast_if_small(files.select("source_file"))


def _changed_months(
    warehouse: Warehouse,
    dataset: Dataset,
    file_names: DataFrame,
    layers: dict[str, DataFrame],
) -> dict[str, ChangedMonths]:
    """Find the affected month partitions for each table in ``layers``.

    Partitions with deletes are overwritten regardless of inserts, so their new rows are skipped.
    """
    old_rows = (
        warehouse.read(table).join(file_names, "source_file", "semi")
        for table in layers
    )
    to_overwrite = dict(zip(layers, _collect_partitions(warehouse, dataset, *old_rows)))
    added = (
        df.filter(~dataset.in_partitions(to_overwrite[table]))
        for table, df in layers.items()
    )
    to_append = dict(zip(layers, _collect_partitions(warehouse, dataset, *added)))
    return {
        table: ChangedMonths(to_overwrite[table], to_append[table]) for table in layers
    }


def _collect_partitions(
    warehouse: Warehouse, dataset: Dataset, *dfs: DataFrame
) -> list[set[Partition]]:
    actions = (df.select(*dataset.partition_by).distinct().collect for df in dfs)
    return [
        set(map(tuple, rows)) for rows in run_concurrently(warehouse.spark, *actions)
    ]
