"""Data quality jobs driven by a rule table. Both record any rules that could not be evaluated."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.operators.conform import add_run_metadata
from tripsieve.operators.stored_rules import run_expectations, dry_run_rules
from tripsieve.plans.dataset import BRONZE, Dataset
from tripsieve.plans.silver import QualityReport, build_silver
from tripsieve.sources.inputs import create_typed_df
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Run

SKIPPED_RULES = "skipped_rules"
EXPECTATION_OUTCOMES = "expectation_outcomes"


def build_silver_from_rule_table(
    warehouse: Warehouse,
    dataset: Dataset,
    rule_table: DataFrame,
    target_table: str,
    run: Run,
    bronze: str = BRONZE,
    *,
    history: bool = False,
) -> QualityReport:
    """Run the quality stage using only the stored rules for ``target_table``."""
    checks = dry_run_rules(rule_table, target_table, warehouse.read(bronze))
    skipped = create_typed_df(
        warehouse.spark,
        (
            (check.rule_id, check.rule.name, check.problem)
            for check in checks
            if check.problem
        ),
        "rule_id bigint, rule_name string, problem string",
    )
    warehouse.replace(
        SKIPPED_RULES, add_run_metadata(skipped.coalesce(1), run, "quality"), run=run
    )
    valid_rules = tuple(check.rule for check in checks if not check.problem)
    return build_silver(
        warehouse, replace(dataset, rules=valid_rules), run, bronze, history=history
    )


def check_expectations(
    warehouse: Warehouse,
    rule_table: DataFrame,
    targets: Mapping[str, DataFrame],
    run: Run,
) -> DataFrame:
    """Evaluate expectations, overwrite this run's history partition and return the outcomes."""
    outcomes = add_run_metadata(run_expectations(rule_table, targets), run, "quality")
    warehouse.replace_partitions(
        EXPECTATION_OUTCOMES, outcomes, ["quality_run_id"], [(run.id,)]
    )
    return warehouse.read(EXPECTATION_OUTCOMES).filter(
        F.col("quality_run_id") == run.id
    )
