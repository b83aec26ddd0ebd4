"""Data quality rules stored in a table, so data stewards can change them without a release.

The rule table is configuration: it is read in full and its conditions become part of the query
plan. Anyone with write access to it can therefore run SQL with the job's privileges.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.functions.numbers import safe_ratio
from tripsieve.runtime import run_concurrently
from tripsieve.sources.inputs import create_typed_df
from tripsieve.spec import Rule

log = logging.getLogger(__name__)

# Matches Spark errors caused by storage or cluster failures rather than by a rule.
_INFRASTRUCTURE_ERROR_PATTERN = re.compile(
    "FAILED_READ_FILE|ExecutorLostFailure|FetchFailed|OutOfMemoryError|SPARK_JOB_CANCELLED"
)


@dataclass(frozen=True)
class StoredRule:
    """An enabled rule from the rule table. ``problem`` holds the error if it is unusable."""

    rule_id: int
    target_table: str
    rule: Rule
    problem: str | None


def check_rules(
    rules_df: DataFrame, targets: Mapping[str, DataFrame]
) -> list[StoredRule]:
    """Load the enabled rules in id order and validate each against its target's schema.

    No target data is scanned. Invalid rules are logged and returned with ``problem`` set.
    """
    checked_rules = []
    for row in sorted(
        rules_df.filter("is_enabled").collect(), key=lambda row: row.rule_id
    ):
        target = targets.get(row.target_table)
        problem = (
            "unknown target table"
            if target is None
            else _find_condition_error(target, row.violation_sql)
        )
        rule = Rule(row.rule_name, row.quality_dimension, row.violation_sql)
        stored = StoredRule(row.rule_id, row.target_table, rule, None)
        checked_rules.append(_mark_skipped(stored, problem) if problem else stored)
    return checked_rules


def dry_run_rules(
    rules_df: DataFrame, target_table: str, target: DataFrame
) -> list[StoredRule]:
    """Validate a table's enabled rules and evaluate them on all rows, in one pass if none raises.

    Returns the rules in id order. A rule that raises on any row is logged and has ``problem`` set.
    """
    table_rules_df = rules_df.filter(F.col("target_table") == target_table)
    checked_rules = check_rules(table_rules_df, {target_table: target})
    valid_rules = [stored for stored in checked_rules if not stored.problem]
    evaluated = {
        stored.rule_id: stored
        for stored, _, _ in _count_violations(target, valid_rules)
    }
    return [evaluated.get(stored.rule_id, stored) for stored in checked_rules]


def usable_rules(
    rules_df: DataFrame, target_table: str, target: DataFrame
) -> tuple[Rule, ...]:
    """Return a table's enabled rules that evaluate without error, in id order."""
    evaluated = dry_run_rules(rules_df, target_table, target)
    return tuple(stored.rule for stored in evaluated if not stored.problem)


def run_expectations(
    rules_df: DataFrame, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each enabled rule's ``outcome``: ``PASSED``, ``FAILED``, or ``ERROR`` with a message.

    Each target is scanned once for all of its rules, and targets are processed concurrently.
    """
    spark = rules_df.sparkSession
    checked_rules = check_rules(rules_df, targets)
    by_table: dict[str, list[StoredRule]] = {}
    for stored in checked_rules:
        if not stored.problem:
            by_table.setdefault(stored.target_table, []).append(stored)
    tasks = (
        partial(_count_violations, targets[name], rules)
        for name, rules in by_table.items()
    )
    results = [(stored, None, None) for stored in checked_rules if stored.problem]
    results += [result for batch in run_concurrently(spark, *tasks) for result in batch]

    results_df = create_typed_df(
        spark,
        (
            (
                stored.rule_id,
                stored.target_table,
                stored.rule.name,
                invalid,
                total,
                stored.problem,
            )
            for stored, invalid, total in results
        ),
        "rule_id bigint, target_table string, rule_name string, invalid_records bigint, "
        "total_records bigint, problem string",
    )
    invalid_ratio = F.when(
        F.isnull("problem"), safe_ratio("invalid_records", "total_records")
    )
    return results_df.coalesce(1).select(
        "rule_id",
        "target_table",
        "rule_name",
        F.expr(
            "CASE WHEN problem IS NOT NULL THEN 'ERROR'"
            " WHEN invalid_records > 0 THEN 'FAILED' ELSE 'PASSED' END AS outcome"
        ),
        "invalid_records",
        "total_records",
        invalid_ratio.alias("invalid_percentage"),
        "problem",
    )


def _find_condition_error(target: DataFrame, condition: str) -> str | None:
    """Analyse a condition and return an error message unless it is a valid row-level predicate."""
    # Inside an aggregate, Spark rejects aggregates, windows, generators and random values.
    # The bare form rejects unbalanced parentheses; the parenthesised form rejects a trailing alias.
    variants = (condition, f"({condition}\n)")
    try:
        (_, dtype), _ = target.agg(
            *(F.max(F.expr(variant)) for variant in variants)
        ).dtypes
    except PySparkException as error:
        return _error_summary(error)
    return (
        None if dtype == "boolean" else f"the condition is of type {dtype}, not boolean"
    )


def _count_violations(
    target: DataFrame, rules: Sequence[StoredRule], known_readable: bool = False
) -> list[tuple[StoredRule, int | None, int | None]]:
    """Count violations per rule and total rows, bisecting the rules to isolate any that raise.

    An error is attributed to a rule only if the table is readable without it. Other failures
    propagate.
    """
    try:
        count_exprs = (f"count_if({stored.rule.broken_sql})" for stored in rules)
        total, *counts = target.selectExpr("count(*)", *count_exprs).first()
    except (PySparkException, Py4JJavaError) as error:
        if not rules or _INFRASTRUCTURE_ERROR_PATTERN.search(str(error)):
            raise
        if not known_readable:
            target.write.format("noop").mode("overwrite").save()
        if len(rules) == 1:
            return [(_mark_skipped(rules[0], _error_summary(error)), None, None)]
        halves = rules[: len(rules) // 2], rules[len(rules) // 2 :]
        return [
            result
            for half in halves
            for result in _count_violations(target, half, known_readable=True)
        ]
    return [(stored, count, total) for stored, count in zip(rules, counts, strict=True)]


def _mark_skipped(stored: StoredRule, problem: str) -> StoredRule:
    log.warning(
        "rule %s (%s) is skipped: %s", stored.rule_id, stored.rule.name, problem
    )
    return replace(stored, problem=problem)


def _error_summary(error: Exception) -> str:
    return str(error).strip().partition("\n")[0]
