"""Exact per-group distribution statistics: drift and outlier bounds.

Both start by counting each distinct value. Monetary amounts have low cardinality, so this shrinks
the data by orders of magnitude, but neither algorithm depends on that.
"""

from __future__ import annotations

import itertools

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.functions.clock import month_label, month_start
from tripsieve.functions.numbers import is_finite
from tripsieve.operators.conform import union_batches
from tripsieve.operators.joins import broadcast_if_small, lookup_join, split_skewed_keys
from tripsieve.operators.ordered import OrderedGroups
from tripsieve.runtime import checkpoint

# Tolerance so that floating-point error does not remove a value exactly on the threshold.
_TIE_MARGIN = 1 + 1e-12
_LIMITS_SCHEMA = "kept bigint, outliers bigint, min_kept double, max_kept double, avg_kept double, rounds int"


def monthly_drift(
    df: DataFrame, group_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Return the month-over-month Kolmogorov-Smirnov ``distance`` for each group.

    This is the largest gap between the empirical CDFs of the two months' finite values, which
    ``records`` and ``previous_records`` count. Months with no prior-month data are omitted.
    """
    # Emit each month twice, to compare it with both the previous month and the next.
    month_pairs = F.expr(
        "inline(array(struct(month, records AS later, 0L AS earlier),"
        " struct(add_months(month, 1) AS month, 0L AS later, records AS earlier)))"
    )

    def count_values(values: DataFrame) -> DataFrame:
        counts = values.groupBy(group_col, "month", "value").agg(
            F.count("*").alias("records")
        )
        return counts.select(group_col, "value", month_pairs)

    values = df.where(
        is_finite(value_col) & F.isnotnull(group_col) & F.isnotnull(time_col)
    ).select(
        group_col, month_start(time_col).alias("month"), F.col(value_col).alias("value")
    )
    monthly_groups = OrderedGroups.of(
        values, [group_col, "month"], ["value"], count_values
    )
    cumulative = monthly_groups.running_totals(["later", "earlier"])
    return (
        cumulative.where("later_total > 0 AND earlier_total > 0")
        .groupBy(group_col, "month", "later_total", "earlier_total")
        .agg(
            F.expr(
                "max(abs(later_so_far / later_total - earlier_so_far / earlier_total))"
            )
        )
        .withColumn("month", month_label("month"))
        .toDF(group_col, "reference_month", "records", "previous_records", "distance")
    )


def outlier_limits(
    df: DataFrame,
    group_col: str,
    value_col: str,
    max_z: float = 4,
    task_values: int = 500_000,
) -> DataFrame:
    """Sigma-clip each group's finite values until no absolute z-score exceeds ``max_z``.

    Returns the ``kept`` and ``outliers`` counts, the range and mean of the retained values, and
    the number of ``rounds`` that removed values. Groups with at most ``task_values`` distinct
    values are clipped in a single task. Larger groups get the same result by iterative aggregation.
    """
    if max_z < 1:
        raise ValueError("trimming at under one deviation could remove every value")
    counts = checkpoint(
        df.where(is_finite(value_col) & F.isnotnull(group_col))
        .groupBy(F.col(group_col).alias("key"), F.col(value_col).alias("value"))
        .agg(F.count("*").alias("records"))
    )
    max_z_sq = max_z**2 * _TIE_MARGIN
    small_groups, large_groups = split_skewed_keys(counts, "key", task_values)
    bounds = _trim_in_tasks(small_groups, max_z_sq)
    if large_groups is not None:
        bounds = bounds.unionByName(_trim_by_aggregation(large_groups, max_z_sq))
    return bounds.withColumnRenamed("key", group_col)


def _trim_in_tasks(counts: DataFrame, max_z_sq: float) -> DataFrame:
    def sigma_clip(pdf):
        values = pdf["value"].to_numpy()
        weights = pdf["records"].to_numpy()
        total = weights.sum()
        for iteration in itertools.count():
            # Min-max scale so that squaring very large values does not overflow.
            low = values.min()
            value_range = values.max() - values.min()
            scaled = (values - low) / (value_range or 1.0)
            count = weights.sum()
            mean = (scaled * weights).sum() / count
            sq_deviations = (scaled - mean) ** 2
            is_inlier = (
                sq_deviations <= max_z_sq * (sq_deviations * weights).sum() / count
            )
            if is_inlier.all():
                stats = (
                    count,
                    total - count,
                    low,
                    values.max(),
                    low + mean * value_range,
                    iteration,
                )
                return pd.DataFrame([(pdf["key"].iloc[0], *stats)])
            values = values[is_inlier]
            weights = weights[is_inlier]

    key_type = counts.schema["key"].dataType.simpleString()
    return counts.groupBy("key").applyInPandas(
        sigma_clip, f"key {key_type}, {_LIMITS_SCHEMA}"
    )


def _trim_by_aggregation(counts: DataFrame, max_z_sq: float) -> DataFrame:
    scaled = "coalesce(try_divide(value - low, high - low), 0)"
    has_converged = (
        f"low = high OR pow(greatest(mean, 1 - mean), 2) <= {max_z_sq}D * variance"
    )
    remaining, results = counts, []
    for iteration in itertools.count():
        ranges = remaining.groupBy("key").agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("records").alias("kept"),
        )
        moments = checkpoint(
            lookup_join(remaining, ranges, ["key"], "inner")
            .groupBy(*ranges.columns)
            .agg(
                F.expr(f"sum(records * {scaled}) / kept AS mean"),
                F.expr(f"sum(records * pow({scaled}, 2)) / kept AS mean_square"),
            )
            .selectExpr("*", "mean_square - mean * mean AS variance")
        )
        results.append(
            moments.where(has_converged).withColumn("rounds", F.lit(iteration))
        )
        unconverged = moments.where(f"NOT ({has_converged})")
        if unconverged.isEmpty():
            break
        # Retained values form a contiguous range, so each pass can filter the checkpointed counts.
        remaining = (
            counts.join(broadcast_if_small(unconverged), "key")
            .where(
                f"value BETWEEN low AND high AND pow({scaled} - mean, 2) <= {max_z_sq}D * variance"
            )
            .select(*counts.columns)
        )
    totals = counts.groupBy("key").agg(F.sum("records").alias("total"))
    return (
        union_batches(results)
        .join(totals, "key")
        .selectExpr(
            "key",
            "kept",
            "total - kept AS outliers",
            "low AS min_kept",
            "high AS max_kept",
            "low + mean * (high - low) AS avg_kept",
            "rounds",
        )
    )
