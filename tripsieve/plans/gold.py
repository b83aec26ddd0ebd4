"""Gold stage: aggregate Silver into the published reporting tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.functions.clock import UNKNOWN_MONTH
from tripsieve.operators.analytics import filter_period, hourly_average, monthly_average
from tripsieve.operators.conform import union_batches
from tripsieve.plans.dataset import SILVER, Dataset, Partition
from tripsieve.runtime import run_concurrently
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Run


def monthly_gold(silver: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute the monthly Gold table. Supports streaming DataFrames."""
    spec = dataset.monthly
    return monthly_average(
        silver,
        dataset.event_time,
        spec.measure,
        count_as=spec.count_as,
        mean_as=spec.mean_as,
    )


def hourly_gold(silver: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute the hourly Gold table, with partition pruning if Silver is partitioned."""
    spec = dataset.hourly
    time_col = dataset.event_time
    partition_by = [name for name in dataset.partition_by if name in silver.columns]
    return hourly_average(
        filter_period(silver, time_col, spec.period, partition_by),
        time_col,
        spec.measure,
        hour_as=spec.hour_as,
        count_as=spec.count_as,
        mean_as=spec.mean_as,
    )


def gold_results(silver: DataFrame, dataset: Dataset) -> dict[str, DataFrame]:
    """Compute the dataset's Gold tables, keyed by table name."""
    results = {dataset.monthly.table: monthly_gold(silver, dataset)}
    if dataset.hourly:
        results[dataset.hourly.table] = hourly_gold(silver, dataset)
    return results


def build_gold(
    warehouse: Warehouse, dataset: Dataset, run: Run, skip: Collection[str] = ()
) -> None:
    """Rebuild the Gold tables from the stored Silver table, except those listed in ``skip``."""
    writes = (
        partial(warehouse.replace, table, df, run=run)
        for table, df in gold_results(warehouse.read(SILVER), dataset).items()
        if table not in skip
    )
    run_concurrently(warehouse.spark, *writes)


def update_gold(
    warehouse: Warehouse, dataset: Dataset, months: Collection[Partition], run: Run
) -> None:
    """Update Gold incrementally, recomputing only aggregates affected by the changed months."""
    silver = warehouse.read(SILVER)
    results = stored_gold(warehouse, dataset)
    labels = [
        UNKNOWN_MONTH if year is None else f"{year:04}-{month:02}"
        for year, month in months
    ]
    unchanged = results[dataset.monthly.table].filter(
        ~F.col("reference_month").isin(labels)
    )
    recomputed = monthly_gold(silver.filter(dataset.in_partitions(months)), dataset)
    results[dataset.monthly.table] = recomputed.unionByName(unchanged)
    if dataset.hourly and not set(months).isdisjoint(dataset.hourly.period.months()):
        results[dataset.hourly.table] = hourly_gold(silver, dataset)
    writes = (
        partial(warehouse.replace, table, df, run=run) for table, df in results.items()
    )
    run_concurrently(warehouse.spark, *writes)


def stored_gold(warehouse: Warehouse, dataset: Dataset) -> dict[str, DataFrame]:
    """Read the dataset's Gold tables, keyed by table name."""
    return {table: warehouse.read(table) for table in dataset.gold_tables}


def union_gold_tables(results: Mapping[str, DataFrame], count_as: str) -> DataFrame:
    """Union Gold tables into one report of ``table_name``, ``bucket``, a count and ``average``."""
    dfs = []
    for table, df in results.items():
        (bucket_col, dtype), (count_col, _), (mean_col, _) = df.dtypes
        label = (
            F.col(bucket_col)
            if dtype == "string"
            else F.format_string("%02d", bucket_col)
        )
        dfs.append(
            df.select(F.lit(table), label, count_col, mean_col).toDF(
                "table_name", "bucket", count_as, "average"
            )
        )
    return union_batches(dfs)
