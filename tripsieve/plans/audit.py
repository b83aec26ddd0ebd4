"""Audit checks for a namespace, computed directly from its stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.functions.clock import month_label, month_start
from tripsieve.functions.names import quoted
from tripsieve.operators.conform import union_batches
from tripsieve.operators.metrics import row_count
from tripsieve.operators.validation import APPROVED
from tripsieve.plans.dataset import BRONZE, INVENTORY, REJECTED, SILVER, Dataset
from tripsieve.plans.gold import union_gold_tables, stored_gold
from tripsieve.runtime import checkpoint
from tripsieve.sources.inputs import create_typed_df
from tripsieve.sources.warehouse import VERSION_PATTERN, Warehouse

# Columns that identify the run that wrote a row, latest stage first.
_RUN_COLUMNS = ("quality_run_id", "ingestion_run_id")


def published_tables(warehouse: Warehouse) -> list[str]:
    """List the namespace's table names in alphabetical order."""
    return sorted(name for (name,) in warehouse.list_tables().collect())


def table_sizes(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return each table's ``row_count``."""
    return union_batches(
        row_count(warehouse.read(table)).select(
            F.lit(table).alias("table_name"), "row_count"
        )
        for table in tables
    )


def refresh_summary(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Return each Gold bucket's row count and mean, and other tables' counts as bucket ``all``."""
    layers = [
        name for name in published_tables(warehouse) if name not in dataset.gold_tables
    ]
    layer_counts = table_sizes(warehouse, layers).withColumn("bucket", F.lit("all"))
    gold_metrics = union_gold_tables(stored_gold(warehouse, dataset), "row_count")
    return union_batches([gold_metrics, layer_counts], fill_missing=True)


def table_runs(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return each table's ``row_count`` and its distinct ``run_ids``, sorted and pipe-delimited."""
    tagged_dfs = []
    for table in tables:
        df = warehouse.read(table)
        run_id_sql = next(
            (name for name in _RUN_COLUMNS if name in df.columns), "string(NULL)"
        )
        tagged_dfs.append(df.select(F.lit(table), F.expr(run_id_sql), F.lit(1)))
    tagged_dfs.append(
        warehouse.spark.range(0, 1, 1, 1).select(
            F.explode(F.lit(list(tables))), F.expr("string(NULL)"), F.lit(0)
        )
    )
    return (
        union_batches(df.toDF("table_name", "run_id", "row_count") for df in tagged_dfs)
        .groupBy("table_name", "run_id")
        .agg(F.sum("row_count").alias("row_count"))
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.expr("array_join(sort_array(collect_list(run_id)), '|') AS run_ids"),
        )
    )


def partition_sizes(
    warehouse: Warehouse, table: str, partition_by: Sequence[str]
) -> DataFrame:
    """Snapshot each non-empty partition's ``row_count``. Later writes do not affect the result."""
    counts = (
        warehouse.read(table)
        .groupBy(*partition_by)
        .agg(F.count("*").alias("row_count"))
    )
    return checkpoint(counts)


def find_unreferenced_files(warehouse: Warehouse) -> DataFrame:
    """List the ``path`` and ``bytes`` of orphan files that contribute no rows to any table.

    Call this only while no job is writing, as files from in-progress writes would be listed too.
    """
    spark = warehouse.spark
    tables = spark.catalog.listTables(quoted(warehouse.namespace))
    path_dfs = [
        spark.table(warehouse.qualified(table.name)).selectExpr(
            "_metadata.file_path AS address"
        )
        for table in tables
        if not table.isTemporary
    ]
    if not path_dfs:
        return create_typed_df(spark, [], "path string, bytes bigint")

    # Listings format the root path differently, so match paths from the version directory onward.
    path_suffix = F.regexp_extract("address", f"/{VERSION_PATTERN}/.*", 0)
    referenced_files = union_batches(path_dfs).distinct()
    all_files = spark.read.load(
        warehouse.location, "binaryFile", recursiveFileLookup=True
    )
    return (
        all_files.selectExpr(
            "path", "length AS bytes", "_metadata.file_path AS address"
        )
        .withColumn("file", path_suffix)
        .filter("file != ''")
        .join(referenced_files.select(path_suffix.alias("file")), "file", "left_anti")
        .select("path", "bytes")
    )


def file_outcomes(warehouse: Warehouse, run_ids: Sequence[str]) -> DataFrame:
    """Return each inventoried file's ``<run id>_status``, ``bronze_rows`` and ``bronze_run_id``."""
    statuses = (
        warehouse.read(INVENTORY)
        .groupBy("file_name")
        .agg(
            *(
                F.max(F.when(F.col("ingestion_run_id") == run, F.col("status"))).alias(
                    f"{run}_status"
                )
                for run in run_ids
            )
        )
    )
    load_stats = (
        warehouse.read(BRONZE)
        .groupBy(F.col("source_file").alias("file_name"), "ingestion_run_id")
        .count()
        .groupBy("file_name")
        .agg(
            F.sum("count").alias("bronze_rows"),
            F.max("ingestion_run_id").alias("bronze_run_id"),
        )
    )
    return statuses.join(load_stats, "file_name", "left").fillna({"bronze_rows": 0})


def union_silver_and_rejected(warehouse: Warehouse) -> DataFrame:
    """Union Silver and Rejected, tagged by ``stored_in``. Silver rows get an empty reason."""
    layers = (
        warehouse.read(t).withColumn("stored_in", F.lit(t)) for t in (SILVER, REJECTED)
    )
    combined = union_batches(layers, fill_missing=True)
    return combined.fillna({"dq_reject_reason": "", "dq_status": APPROVED})


def rows_per_month(df: DataFrame, dataset: Dataset, count_col: str) -> DataFrame:
    """Count rows by event-time month, regardless of the partition they are stored in."""
    return (
        df.groupBy(month_start(dataset.event_time).alias("reference_month"))
        .agg(F.count("*").alias(count_col))
        .withColumn("reference_month", month_label("reference_month"))
    )


def reconcile_layers(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Reconcile monthly row counts across Bronze, Silver, Rejected and Gold.

    A month is ``balanced`` if Silver plus Rejected equals Bronze and the Gold count equals Silver.
    The hourly table is also checked if its period is exactly that month.
    """
    layers = {BRONZE: "bronze_rows", SILVER: "silver_rows", REJECTED: "rejected_rows"}
    count_dfs = [
        rows_per_month(warehouse.read(table), dataset, layers[table])
        for table in layers
    ]
    count_dfs.append(
        warehouse.read(dataset.monthly.table).select(
            "reference_month",
            F.col(dataset.monthly.count_as).alias("gold_rows"),
            F.expr("bigint(NULL) AS hourly_rows"),
        )
    )
    hourly = dataset.hourly
    if hourly and hourly.period.is_month:
        count_dfs.append(
            warehouse.read(hourly.table).agg(
                F.lit(f"{hourly.period.start:%Y-%m}").alias("reference_month"),
                F.zeroifnull(F.sum(hourly.count_as)).alias("hourly_rows"),
            )
        )
    balanced_sql = (
        "bronze_rows = silver_rows + rejected_rows AND gold_rows = silver_rows"
        " AND coalesce(hourly_rows = silver_rows, true)"
    )
    return (
        union_batches(count_dfs, fill_missing=True)
        .groupBy("reference_month")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in (*layers.values(), "gold_rows")
            ),
            F.sum("hourly_rows").alias("hourly_rows"),
        )
        .filter(
            "greatest(bronze_rows, silver_rows, rejected_rows, gold_rows, hourly_rows) > 0"
        )
        .withColumn("balanced", F.expr(balanced_sql))
    )
