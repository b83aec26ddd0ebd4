"""Rule-based row validation and routing. All operations are shuffle-free and support streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.spec import Rule

APPROVED, REJECTED = "APPROVED", "REJECTED"
REASON_SEPARATOR = "|"


def violates_any_sql(rules: Sequence[Rule]) -> str:
    """Return a SQL predicate that is true if a row violates any rule; never null."""
    return "(" + (" OR ".join(rule.broken_sql for rule in rules) or "false") + ")"


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return a boolean column that is true if a row violates any rule; never null."""
    return F.expr(violates_any_sql(rules))


def quality_status(rules: Sequence[Rule]) -> Column:
    """Return ``APPROVED`` for rows that pass every rule, otherwise ``REJECTED``."""
    return F.expr(f"if({violates_any_sql(rules)}, '{REJECTED}', '{APPROVED}')")


def reject_reason(rules: Sequence[Rule]) -> Column:
    """Concatenate the names of a row's violated rules in rule order; empty if there are none."""
    return F.array_join(_violated_rule_names(rules), REASON_SEPARATOR)


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``dq_reject_reason`` and ``dq_status`` to every row."""
    return df.withColumns(
        {"dq_reject_reason": reject_reason(rules), "dq_status": quality_status(rules)}
    )


def approved_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule, without computing reject reasons."""
    scan_filters = [f"({rule.scan_filter})" for rule in rules if rule.scan_filter]
    return df.filter(" AND ".join([*scan_filters, f"NOT {violates_any_sql(rules)}"]))


def rejected_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row that is not approved exactly once, with its reject reason and status."""
    return validate(df.filter(violates_any_sql(rules)), rules)


def rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Explode each row into one row per violated rule, named in ``quality_rule``."""
    return (
        df.filter(violates_any_sql(rules))
        .select(F.explode(_violated_rule_names(rules)).alias("quality_rule"), "*")
        .filter("quality_rule IS NOT NULL")
    )


def _violated_rule_names(rules: Sequence[Rule]) -> Column:
    """Return an array with one element per rule: its name if violated, otherwise null."""
    names = (F.when(F.expr(rule.broken_sql), rule.name) for rule in rules)
    return F.array(*names).cast("array<string>")
