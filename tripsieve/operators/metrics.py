"""Data quality metrics. Each takes one pass for any number of rules and shuffles only counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.functions.numbers import safe_ratio
from tripsieve.operators.validation import (
    APPROVED,
    REJECTED,
    violates_any,
    violates_any_sql,
    quality_status,
    reject_reason,
)
from tripsieve.sources.inputs import create_typed_df
from tripsieve.spec import Rule


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame. Reads no column data from Parquet."""
    return df.agg(F.count("*").alias("row_count"))


def violation_counts(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[Column | str] = ()
) -> DataFrame:
    """Count each group's ``total_records``, ``rejected_records`` and ``violations`` per rule.

    ``violations`` is an array of ``quality_rule`` and ``invalid_records`` structs, in rule order.
    """
    counts_sql = ", ".join(f"count_if({rule.broken_sql})" for rule in rules)
    rule_names = F.lit([rule.name for rule in rules]).cast("array<string>")
    violations = F.arrays_zip(
        rule_names, F.expr(f"CAST(array({counts_sql}) AS ARRAY<BIGINT>)")
    ).cast("array<struct<quality_rule: string, invalid_records: bigint>>")
    return df.groupBy(*by).agg(
        F.count("*").alias("total_records"),
        F.count_if(violates_any(rules)).alias("rejected_records"),
        violations.alias("violations"),
    )


def rule_metrics(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = (), *, clean_rows: int = 0
) -> DataFrame:
    """Return the violation count, total row count and violation rate (0 to 1) per group and rule.

    Rules with no violations are included. ``clean_rows`` is the number of additional rows known
    to be valid, which count towards the total without being read.
    """
    return (
        violation_counts(df, rules, by)
        .select(*by, F.inline("violations"), "total_records")
        .withColumn("total_records", F.col("total_records") + clean_rows)
        .withColumn(
            "invalid_percentage", safe_ratio("invalid_records", "total_records")
        )
    )


def rank_rules_by_violations(metrics_df: DataFrame) -> DataFrame:
    """Rank and sort one run's per-rule metrics by descending violation count, then by name."""
    window = Window.orderBy(F.desc("invalid_records"), "quality_rule")
    return metrics_df.withColumn("worst_rank", F.row_number().over(window)).orderBy(
        "worst_rank"
    )


def dimension_metrics(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute ``rule_metrics`` per quality dimension, counting a row at most once in each."""
    rules_by_dimension: dict[str, list[Rule]] = {}
    for rule in rules:
        rules_by_dimension.setdefault(rule.dimension or "unclassified", []).append(rule)
    merged_rules = [
        Rule(name, name, violates_any_sql(group))
        for name, group in rules_by_dimension.items()
    ]
    return rule_metrics(df, merged_rules).withColumnRenamed(
        "quality_rule", "quality_dimension"
    )


def status_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row with the approved and rejected counts and their shares of the total."""
    return (
        rejection_rates(df, rules, [])
        .withColumn("approved_records", F.expr("total_records - rejected_records"))
        .select(
            "total_records",
            "approved_records",
            "rejected_records",
            safe_ratio("approved_records", "total_records").alias("approved_share"),
            F.expr("rejection_rate AS rejected_share"),
        )
    )


def rejection_rates(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[Column | str]
) -> DataFrame:
    """Return the total row count, rejected row count and rejection rate per group."""
    return (
        df.groupBy(*by)
        .agg(
            F.count("*").alias("total_records"),
            F.count_if(violates_any(rules)).alias("rejected_records"),
        )
        .withColumn("rejection_rate", safe_ratio("rejected_records", "total_records"))
    )


def reason_overlap(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the count and share of rejected rows for each combination of violated rules."""
    num_violations = sum(
        (F.expr(rule.broken_sql).cast("int") for rule in rules), F.lit(0)
    )
    combinations_df = (
        df.filter(violates_any(rules))
        .groupBy(
            reject_reason(rules).alias("dq_reject_reason"),
            num_violations.alias("rules_broken"),
        )
        .agg(F.count("*").alias("rejected_records"))
    )
    # The unpartitioned window holds only one row per rule combination, regardless of data size.
    return combinations_df.selectExpr(
        "*", "rejected_records / sum(rejected_records) OVER () AS rejected_share"
    )


def scorecard(df: DataFrame, rules: Sequence[Rule], by: str) -> DataFrame:
    """Return each group's rejection rate and most violated rule, breaking ties alphabetically."""
    worst_rule_sql = (
        "array_min(transform(violations,"
        " rule -> struct(-rule.invalid_records AS negated, rule.quality_rule AS name)))"
    )
    return (
        violation_counts(df, rules, [by])
        .withColumn("worst", F.expr(worst_rule_sql))
        .select(
            by,
            "total_records",
            "rejected_records",
            safe_ratio("rejected_records", "total_records").alias("rejection_rate"),
            F.expr("if(worst.negated < 0, worst.name, NULL) AS worst_rule"),
            F.expr("coalesce(-worst.negated, 0) AS worst_rule_records"),
        )
    )


def rule_change_impact(
    df: DataFrame, old_rules: Sequence[Rule], new_rules: Sequence[Rule], source_col: str
) -> DataFrame:
    """Count ``records`` and distinct ``sources`` for all four pairs of old and new status."""
    status_cols = ["current_status", "proposed_status"]
    source_counts_df = df.groupBy(
        quality_status(old_rules).alias(status_cols[0]),
        quality_status(new_rules).alias(status_cols[1]),
        source_col,
    ).agg(F.count("*").alias("records"))
    zero_counts_df = create_typed_df(
        df.sparkSession,
        [(old, new, 0) for old in (APPROVED, REJECTED) for new in (APPROVED, REJECTED)],
        "current_status string, proposed_status string, records bigint",
    )
    return (
        source_counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy(*status_cols)
        .agg(F.sum("records").alias("records"), F.count(source_col).alias("sources"))
    )
