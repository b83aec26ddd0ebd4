"""Setup helpers and SQL fragments shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripsieve.operators.validation import approved_rows
from tripsieve.plans.dataset import BRONZE
from tripsieve.sources.inputs import DECLARED_SCHEMAS, input_path, read_input
from tripsieve.sources.landing import TableLanding
from tripsieve.sources.manifest import source_manifest
from tripsieve.sources.warehouse import Warehouse
from tripsieve.trips import EXPECTED_PERIOD, TRIPS


def bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed trip records with their ingestion metadata, before validation."""
    return read_input(spark, data_dir, "trip_records")


def approved_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips that pass all standard quality rules."""
    return approved_rows(bronze_trips(spark, data_dir), TRIPS.rules)


def expected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of monthly files expected from each feed."""
    return source_manifest(
        read_input(spark, data_dir, "landing_feeds"), EXPECTED_PERIOD
    )


def landed_files(spark: SparkSession, data_dir: str) -> TableLanding:
    """Return a landing source backed by the ``landed_files`` table."""
    return TableLanding(read_input(spark, data_dir, "landed_files"))


def warehouse_over_trips(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a new namespace and register the input trip table as Bronze without copying it."""
    warehouse = Warehouse.fresh(spark)
    warehouse.attach(
        BRONZE, input_path(data_dir, "trip_records"), DECLARED_SCHEMAS["trip_records"]
    )
    return warehouse


TRIP_SQL = "vendor_id, pickup_ts, dropoff_ts, passenger_count, total_amount"
MONTH_SQL = "strftime(pickup_ts, '%Y-%m')"
PARTITION_SQL = (
    "year(pickup_ts)::INT AS pickup_year, month(pickup_ts)::INT AS pickup_month"
)
IN_PERIOD_SQL = "(pickup_ts >= '2023-01-01' AND pickup_ts < '2023-06-01')"
IN_MAY_SQL = "(pickup_ts >= '2023-05-01' AND pickup_ts < '2023-06-01')"
APPROVED_SQL = f"""coalesce(vendor_id IS NOT NULL AND passenger_count >= 0 AND total_amount >= 0
    AND dropoff_ts > pickup_ts AND {IN_PERIOD_SQL}, false)"""
SILVER_SQL = f"(SELECT * FROM trip_records WHERE {APPROVED_SQL})"

VIOLATIONS_SQL = {
    "vendor_id_null": "vendor_id IS NULL",
    "pickup_datetime_null": "pickup_ts IS NULL",
    "dropoff_datetime_null": "dropoff_ts IS NULL",
    "passenger_count_null": "passenger_count IS NULL",
    "passenger_count_negative": "passenger_count < 0",
    "total_amount_null": "total_amount IS NULL",
    "total_amount_negative": "total_amount < 0",
    "dropoff_before_or_equal_pickup": "dropoff_ts <= pickup_ts",
    "pickup_outside_expected_period": f"NOT {IN_PERIOD_SQL}",
}


def reason_sql(violations: dict[str, str]) -> str:
    """Build a SQL expression for the pipe-delimited names of violated rules."""
    cases = (
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in violations.items()
    )
    return f"concat_ws('|', {', '.join(cases)})"


def per_rule_sql(template: str) -> str:
    """Union one ``SELECT`` per standard rule, filling the template's ``rule`` and ``broken``."""
    selects = (
        template.format(rule=name, broken=sql) for name, sql in VIOLATIONS_SQL.items()
    )
    return "(" + " UNION ALL ".join(selects) + ")"


def rounded_mean_sql(column: str) -> str:
    """Build SQL for a mean rounded half up to two decimals, or unrounded on decimal overflow."""
    mean = f"avg({column})"
    return f"coalesce(round(try_cast({mean} AS DECIMAL(28, 10)), 2)::DOUBLE, {mean})"


REASON_SQL = reason_sql(VIOLATIONS_SQL)
