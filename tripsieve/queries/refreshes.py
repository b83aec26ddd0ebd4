"""Full refreshes, including reruns and resumed runs, and post-refresh checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.operators.analytics import preview
from tripsieve.operators.conform import union_batches
from tripsieve.orders import ORDERS
from tripsieve.plans import audit, inspection
from tripsieve.plans.dataset import BRONZE, METRICS, REJECTED, SILVER
from tripsieve.plans.gold import build_gold, union_gold_tables, stored_gold
from tripsieve.plans.refresh import (
    refresh_from_bronze,
    refresh_from_files,
    refresh_from_table,
    resume_refresh,
)
from tripsieve.plans.silver import publish_silver, split_bronze
from tripsieve.queries.answers import HOURLY_AVERAGE_SQL, MONTHLY_AVERAGE_SQL
from tripsieve.queries.common import (
    APPROVED_SQL,
    MONTH_SQL,
    expected_files,
    landed_files,
    rounded_mean_sql,
    warehouse_over_trips,
)
from tripsieve.sources.inputs import read_input
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Period, Run
from tripsieve.trips import (
    EXPECTED_PERIOD,
    REPORTED_MONTH,
    TRIP_COLUMNS,
    TRIPS,
    trip_dataset,
)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven tables from landed files, and report their row counts and Gold results."""
    warehouse = Warehouse.fresh(spark)
    landing = landed_files(spark, data_dir)
    manifest = expected_files(spark, data_dir)
    refresh_from_files(warehouse, TRIPS, landing, manifest, Run.start())
    return audit.refresh_summary(warehouse, TRIPS)


def full_refresh_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh twice, and show that the inventory keeps both runs and nothing else is duplicated."""
    warehouse = Warehouse.fresh(spark)
    landing = landed_files(spark, data_dir)
    manifest = expected_files(spark, data_dir)
    refresh_from_files(warehouse, TRIPS, landing, manifest, Run.start("first"))
    reopened = Warehouse.open(spark, warehouse.namespace)
    refresh_from_files(reopened, TRIPS, landing, manifest, Run.start("second"))
    return audit.table_runs(reopened, audit.published_tables(reopened))


def refresh_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a refresh interrupted after Silver, and show that all tables reflect the same run."""
    warehouse = warehouse_over_trips(spark, data_dir)
    pre_may_dataset = trip_dataset(Period(EXPECTED_PERIOD.start, REPORTED_MONTH.start))
    refresh_from_bronze(warehouse, pre_may_dataset, Run.start("old"))
    publish_silver(warehouse, TRIPS, Run.start("new"))
    resume_refresh(Warehouse.open(spark, warehouse.namespace), TRIPS, "new")

    gold_trip_counts = (
        union_gold_tables(stored_gold(warehouse, TRIPS), "trips")
        .groupBy("table_name")
        .agg(F.sum("trips").alias("trips"))
    )
    gold_trips = F.when(
        F.col("table_name").isin(TRIPS.gold_tables), F.zeroifnull("trips")
    )
    return (
        audit.table_runs(warehouse, [SILVER, REJECTED, METRICS, *TRIPS.gold_tables])
        .join(gold_trip_counts, "table_name", "left")
        .select("table_name", "row_count", gold_trips.alias("gold_trips"), "run_ids")
    )


RESUMED_REFRESH_SQL = f"""
SELECT table_name, row_count, gold_trips::BIGINT AS gold_trips,
       if(row_count > 0 AND gold_trips IS NULL, 'new', '') AS run_ids
FROM (
    SELECT 'silver', count(*), NULL FROM trip_records WHERE {APPROVED_SQL}
    UNION ALL SELECT 'rejected', count(*), NULL FROM trip_records WHERE NOT {APPROVED_SQL}
    UNION ALL SELECT 'dq_metrics', 9, NULL
    UNION ALL SELECT 'gold_monthly_amount', count(*), coalesce(sum(total_trips), 0)
              FROM ({MONTHLY_AVERAGE_SQL})
    UNION ALL SELECT 'gold_hourly_passengers', count(*), coalesce(sum(total_trips), 0)
              FROM ({HOURLY_AVERAGE_SQL})
) AS stored(table_name, row_count, gold_trips)
"""


def orders_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trip refresh pipeline on sales orders, changing only the configuration."""
    warehouse = Warehouse.fresh(spark, "orders")
    refresh_from_table(
        warehouse, ORDERS, read_input(spark, data_dir, "orders"), Run.start()
    )
    monthly_aggregates = [
        audit.rows_per_month(warehouse.read(SILVER), ORDERS, "approved"),
        audit.rows_per_month(warehouse.read(REJECTED), ORDERS, "rejected"),
        warehouse.read(ORDERS.monthly.table),
    ]
    return (
        union_batches(monthly_aggregates, fill_missing=True)
        .groupBy("reference_month")
        .agg(
            F.zeroifnull(F.sum("approved")).alias("approved_orders"),
            F.zeroifnull(F.sum("rejected")).alias("rejected_orders"),
            F.max("avg_total_price").alias("avg_total_price"),
        )
    )


MONTHLY_ORDERS_SQL = f"""
SELECT coalesce(strftime(o_orderdate, '%Y-%m'), 'unknown') AS reference_month,
       count(approved_price) AS approved_orders,
       count(*) - count(approved_price) AS rejected_orders,
       {rounded_mean_sql("approved_price")} AS avg_total_price
FROM (SELECT *, CASE WHEN o_custkey IS NOT NULL AND o_totalprice >= 0
                      AND o_orderdate >= '1996-01-01' AND o_orderdate < '2001-01-01'
                     THEN o_totalprice END AS approved_price
      FROM orders)
GROUP BY ALL
"""


def layer_preview(spark: SparkSession, data_dir: str, num_rows: int = 10) -> DataFrame:
    """Return a few rows from each stored layer for a quick check after a run."""
    warehouse = warehouse_over_trips(spark, data_dir)
    split_bronze(warehouse, TRIPS, Run.start())
    return union_batches(
        preview(warehouse.read(layer), num_rows).select(
            F.lit(layer).alias("layer"), *TRIP_COLUMNS, "source_file"
        )
        for layer in (BRONZE, SILVER, REJECTED)
    )


def inspect_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, then report failed files with their errors and per-layer row counts and previews."""
    warehouse = Warehouse.fresh(spark)
    landing = landed_files(spark, data_dir)
    manifest = expected_files(spark, data_dir)
    refresh_from_files(warehouse, TRIPS, landing, manifest, Run.start())
    report = inspection.inspect_namespace(spark, warehouse.namespace)
    row_counts = report.sizes.filter(F.col("table_name").isin(*inspection.LAYERS))
    sections = [
        row_counts.selectExpr(
            "'size' AS section", "table_name AS subject", "row_count"
        ),
        report.failures.selectExpr(
            "'failure' AS section", "file_name AS subject", "error_message"
        ),
    ]
    for layer, preview_df in report.previews.items():
        labels = F.lit("preview").alias("section"), F.lit(layer).alias("subject")
        sections.append(preview_df.select(*labels, *TRIP_COLUMNS, "source_file"))
    return union_batches(sections, fill_missing=True)


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts across the stored layers to detect lost or duplicated trips."""
    warehouse = warehouse_over_trips(spark, data_dir)
    run = Run.start()
    split_bronze(warehouse, TRIPS, run)
    build_gold(warehouse, TRIPS, run)
    return audit.reconcile_layers(warehouse, TRIPS).withColumnsRenamed(
        {"gold_rows": "gold_trips", "hourly_rows": "hourly_trips"}
    )


RECONCILED_LAYERS_SQL = f"""
SELECT coalesce({MONTH_SQL}, 'unknown') AS reference_month, count(*) AS bronze_rows,
       count(*) FILTER ({APPROVED_SQL}) AS silver_rows, bronze_rows - silver_rows AS rejected_rows,
       silver_rows AS gold_trips,
       CASE WHEN reference_month = '2023-05' THEN silver_rows END AS hourly_trips, true AS balanced
FROM trip_records GROUP BY reference_month
"""
