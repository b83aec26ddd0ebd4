"""Validation with rules stored in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripsieve.models.suggestions import suggest_rules
from tripsieve.operators import metrics
from tripsieve.operators.stored_rules import usable_rules
from tripsieve.plans.dataset import REJECTED
from tripsieve.plans.expectations import (
    build_silver_from_rule_table,
    check_expectations,
)
from tripsieve.queries.common import approved_trips, bronze_trips, warehouse_over_trips
from tripsieve.sources.inputs import read_input
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Run
from tripsieve.trips import TRIP_COLUMNS, TRIPS

SUITE_TARGETS = ("trip_records", "orders", "lineitem")


def rules_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate trips with the stored rules instead of the standard ones; return rejected trips."""
    warehouse = warehouse_over_trips(spark, data_dir)
    rule_table = read_input(spark, data_dir, "quality_rules")
    build_silver_from_rule_table(
        warehouse, TRIPS, rule_table, "trip_records", Run.start()
    )
    return warehouse.read(REJECTED).select(
        *TRIP_COLUMNS, "source_file", "dq_reject_reason"
    )


def expectation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every enabled stored rule against its target table, and save and return the results."""
    targets = {name: read_input(spark, data_dir, name) for name in SUITE_TARGETS}
    rule_table = read_input(spark, data_dir, "quality_rules")
    results = check_expectations(
        Warehouse.fresh(spark), rule_table, targets, Run.start()
    )
    return results.drop("problem", "quality_run_id", "quality_timestamp")


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips and files whose status would change after switching to the stored rules."""
    trips = bronze_trips(spark, data_dir)
    proposed_rules = usable_rules(
        read_input(spark, data_dir, "quality_rules"), "trip_records", trips
    )
    impact = metrics.rule_change_impact(
        trips, TRIPS.rules, proposed_rules, "source_file"
    )
    return impact.withColumnsRenamed({"records": "trips", "sources": "files"})


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer thresholds from approved trips, as disabled rule-table rows with supporting stats."""
    rule_table = read_input(spark, data_dir, "quality_rules")
    return suggest_rules(approved_trips(spark, data_dir), rule_table, "trip_records")
