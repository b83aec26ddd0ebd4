"""Explain a rejection rate by attributing rejections to segments of the data.

A segment fixes the values of up to three dimensions, such as one vendor on one day. Every segment
is counted, and is significant if its rate clearly exceeds both the overall rate and that of each
parent segment. Each row is then assigned to the most significant segment that contains it, and a
segment is reported if it remains significant on its assigned rows. Everything runs in Spark, so
there is no limit on the number of causes, however small their share.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.functions.names import quoted
from tripsieve.operators.joins import lookup_join
from tripsieve.operators.metrics import violation_counts
from tripsieve.operators.ordered import OrderedGroups
from tripsieve.operators.validation import violates_any
from tripsieve.runtime import checkpoint
from tripsieve.spec import Rule

# A rate must reach this multiple of the baseline rate, or the midpoint between the baseline and 1.
_MIN_LIFT = 1.5
# Approximate upper bound on the probability of reporting any segment when rejections are uniform.
_SIGNIFICANCE_LEVEL = 0.05
_COUNTS = ("total_records", "rejected_records")


def explain_rejections(
    df: DataFrame, rules: Sequence[Rule], dimensions: Sequence[str]
) -> DataFrame:
    """Rank the segments that account for the rejections. A null dimension means any value.

    ``explained_rejections`` counts a segment's rejected rows that are in no higher-ranked segment,
    and ``main_rule`` is the rule those rows violate most often. The last row, with every dimension
    null, holds any remaining rejections, so that the column sums to the total.
    """
    overall_counts = checkpoint(violation_counts(df, rules))
    total, rejected, _ = overall_counts.first()
    overall_rate = F.lit(rejected / total if total else 0.0)
    subsets = [
        subset
        for size in (1, 2, 3)
        for subset in itertools.combinations(dimensions, size)
    ]
    # Bonferroni correction: rows * subsets bounds the number of segments tested, so the threshold
    # grows with the data.
    threshold = math.log(max(total, 1) * len(subsets) / _SIGNIFICANCE_LEVEL)

    segments = _count_segments(df, rules, dimensions, subsets, overall_rate, threshold)
    significant = checkpoint(
        _prune_redundant_segments(segments, dimensions, overall_rate, threshold)
    )
    keys = F.explode(F.array(*(_key(dimensions, subset) for subset in subsets))).alias(
        "_key"
    )
    ranking = significant.select("_key", "_order")
    segment_rows = lookup_join(df.select("*", keys), ranking, ["_key"], "inner")
    candidates = checkpoint(
        violation_counts(segment_rows, rules, [*dimensions, "_key", "_order"])
    )
    confirmed = _exclusive_segment_counts(candidates, rules, dimensions).filter(
        _log_likelihood_ratio(overall_rate) >= threshold
    )
    candidates = lookup_join(
        candidates, confirmed.select("_key"), ["_key"], "left_semi"
    )
    exclusive_counts = checkpoint(
        _exclusive_segment_counts(candidates, rules, dimensions)
    )

    explained = exclusive_counts.selectExpr(
        "_key", "rejected_records AS explained_rejections", "broken"
    )
    reported_segments = significant.join(explained, "_key")
    report = reported_segments.unionByName(
        _residual_segment(overall_counts, exclusive_counts, rules),
        allowMissingColumns=True,
    )
    rule_names = F.lit([rule.name for rule in rules]).cast("array<string>")
    return (
        _with_running_totals(report)
        .select(
            F.col("segments_so_far").cast("int").alias("rank"),
            *dimensions,
            *_COUNTS,
            F.expr("rejected_records / total_records AS rejection_rate"),
            overall_rate.alias("overall_rate"),
            "explained_rejections",
            F.expr(
                "explained_rejections_so_far / explained_rejections_total AS cumulative_share"
            ),
            rule_names[
                F.expr("int(array_position(broken, array_max(broken)) - 1)")
            ].alias("main_rule"),
        )
        .orderBy("rank")
    )


def _log_likelihood_ratio(baseline: Column) -> Column:
    """Return the binomial log-likelihood ratio against a baseline rate, or 0 if lift is too low."""
    total, rejected = map(F.col, _COUNTS)
    rate = rejected / total
    has_min_lift = (rate > baseline) & (
        rate >= F.least(_MIN_LIFT * baseline, (1 + baseline) / 2)
    )
    rejected_term = rejected * F.log(F.try_divide(rate, baseline))
    approved_term = (total - rejected) * F.log(F.try_divide(1 - rate, 1 - baseline))
    return F.when(has_min_lift, rejected_term + F.zeroifnull(approved_term)).otherwise(
        0.0
    )


def _key(dimensions: Sequence[str], subset: Collection[str]) -> Column:
    """Return a row's segment key for the dimensions in ``subset``, or null if any is null."""
    has_null = F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in subset))
    return F.when(~has_null, _hash_dimensions(dimensions, subset))


def _hash_dimensions(dimensions: Sequence[str], subset: Collection[str]) -> Column:
    """Hash the dimensions in ``subset`` by position. A null dimension is treated as excluded."""
    return F.xxhash64(
        *(F.xxhash64(name if name in subset else F.lit(None)) for name in dimensions)
    )


def _count_segments(
    df: DataFrame,
    rules: Sequence[Rule],
    dimensions: Sequence[str],
    subsets: list[tuple],
    overall_rate: Column,
    threshold: float,
) -> DataFrame:
    """Count total and rejected rows per segment.

    Segments with too few rejections to reach ``threshold`` even at a 100% rate are dropped.
    """
    null_checks = (
        F.col(name).isNotNull() | (F.grouping(name) == 1) for name in dimensions
    )
    segment_counts = (
        df.select(*dimensions, violates_any(rules).alias("_rejected"))
        .groupingSets(subsets, *dimensions)
        .agg(
            F.count("*").alias("total_records"),
            F.count_if("_rejected").alias("rejected_records"),
            F.array_min(F.array(*null_checks)).alias("_named"),
        )
    )
    is_candidate = F.col("_named") & (
        -F.log(overall_rate) * F.col("rejected_records") >= threshold
    )
    key = _hash_dimensions(dimensions, dimensions).alias("_key")
    return checkpoint(
        segment_counts.filter(is_candidate).select(key, *dimensions, *_COUNTS)
    )


def _prune_redundant_segments(
    segments: DataFrame,
    dimensions: Sequence[str],
    overall_rate: Column,
    threshold: float,
) -> DataFrame:
    """Keep segments whose rate significantly exceeds every parent's; add an ``_order`` sort key."""
    significant = segments.withColumn(
        "_order", -_log_likelihood_ratio(overall_rate)
    ).filter(F.col("_order") <= -threshold)
    parent_keys = (
        F.when(
            F.col(dropped).isNotNull(),
            _hash_dimensions(dimensions, set(dimensions) - {dropped}),
        )
        for dropped in dimensions
    )
    edges = significant.select(
        "_key", F.explode(F.array_compact(F.array(*parent_keys))).alias("_wider")
    )
    rates = segments.selectExpr(
        "_key AS _wider", "rejected_records / total_records AS _rate"
    )
    max_parent_rates = (
        edges.join(rates, "_wider").groupBy("_key").agg(F.max("_rate").alias("_rate"))
    )
    joined = significant.join(max_parent_rates, "_key", "left")
    return joined.filter(
        _log_likelihood_ratio(F.greatest("_rate", overall_rate)) >= threshold
    ).drop("_rate")


def _exclusive_segment_counts(
    candidates: DataFrame, rules: Sequence[Rule], dimensions: Sequence[str]
) -> DataFrame:
    """Assign each dimension value combination to its top-ranked segment, then sum per segment."""
    best = F.min_by(
        F.struct("_key", *_COUNTS, "violations"), F.struct("_order", "_key")
    )
    assigned = candidates.groupBy(*dimensions).agg(best.alias("best")).select("best.*")
    rule_counts = (
        F.sum(F.col("violations")[i].invalid_records) for i in range(len(rules))
    )
    sums = (F.sum(name).alias(name) for name in _COUNTS)
    return assigned.groupBy("_key").agg(
        *sums, F.array(*rule_counts).cast("array<bigint>").alias("broken")
    )


def _residual_segment(
    overall_counts: DataFrame, exclusive_counts: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return a final, table-wide segment with the rejections not attributed to any other."""
    counts = [
        F.col("rejected_records"),
        *(F.col("broken")[i] for i in range(len(rules))),
    ]
    explained, *rule_counts = exclusive_counts.select(
        *(F.zeroifnull(F.sum(count)) for count in counts)
    ).first()
    remaining = (
        F.col("violations")[i].invalid_records - attributed
        for i, attributed in enumerate(rule_counts)
    )
    return overall_counts.select(
        *_COUNTS,
        F.lit(0.0).alias("_order"),
        (F.col("rejected_records") - explained).alias("explained_rejections"),
        F.array(*remaining).cast("array<bigint>").alias("broken"),
    ).filter("explained_rejections > 0")


def _with_running_totals(report: DataFrame) -> DataFrame:
    keyed_report = checkpoint(
        report.withColumns({"_report": F.lit(0), "segments": F.lit(1)})
    )
    ordered = OrderedGroups.of(
        keyed_report, ["_report"], ["_order", "_key"], lambda df: df
    )
    return ordered.running_totals(["segments", "explained_rejections"])
