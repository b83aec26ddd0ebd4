"""Candidate data quality rules inferred from approved trips, for a data steward to review."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import ROUND_CEILING, ROUND_FLOOR, Context

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.functions.clock import month_start, seconds_between_sql
from tripsieve.functions.numbers import is_finite_sql
from tripsieve.operators.rules import CONSISTENCY, VALIDITY
from tripsieve.operators.stored_rules import usable_rules
from tripsieve.operators.validation import violates_any
from tripsieve.sources.inputs import create_typed_df
from tripsieve.spec import Rule

_ID_STEP = 10
_IQR_MULTIPLIER = 3
# Thresholds with more digits than this are formatted in scientific notation.
_PLAIN_DIGITS = 12


@dataclass(frozen=True)
class Candidate:
    """A candidate rule and its human-readable rationale."""

    rule: Rule
    rationale: str


@dataclass(frozen=True)
class Measure:
    """A metric to infer thresholds for.

    ``beyond`` is the violation SQL template, formatted with a comparison operator and a threshold.
    """

    name: str
    dimension: str
    value: str
    beyond: str


_SECONDS = seconds_between_sql("pickup_ts", "dropoff_ts")

TRIP_MEASURES = (
    Measure("amount", VALIDITY, "total_amount", "total_amount {} {}"),
    Measure("passengers", VALIDITY, "passenger_count", "passenger_count {} {}"),
    Measure("seconds", CONSISTENCY, _SECONDS, _SECONDS + " {} {}"),
    Measure(
        "amount_per_minute",
        CONSISTENCY,
        f"try_divide(total_amount * 60, {_SECONDS})",
        "total_amount {} {} * (CAST(dropoff_ts - pickup_ts AS BIGINT) / 60)",
    ),
)

# Candidate properties of a numeric column, mapped to their violation SQL templates.
_PROPERTIES = {
    "finite": "isnan({0}) OR abs({0}) = CAST('Infinity' AS DOUBLE)",
    "whole": "{0} != round({0})",
    "positive": "{0} <= 0",
}


def suggest_rules(
    silver: DataFrame,
    rule_table: DataFrame,
    target_table: str,
    max_invalid_rate: float = 0.01,
) -> DataFrame:
    """Return suggested rules as disabled rule table rows, with their rejection metrics.

    One pass infers thresholds and a second evaluates every candidate. Candidates are dropped if
    they already exist or would reject more than ``max_invalid_rate`` of the approved trips.
    ``newly_invalid_records`` counts the violating trips that no enabled stored rule rejects yet,
    and ``worst_month_percentage`` is the highest monthly violation rate.
    """
    threshold_candidates = _limit_candidates(
        silver, TRIP_MEASURES, tail=max_invalid_rate / 2
    )
    candidates = [*threshold_candidates, *_property_candidates()]
    suggestions = create_typed_df(
        silver.sparkSession,
        (
            (position, c.rule.name, c.rule.dimension, c.rule.violation, c.rationale)
            for position, c in enumerate(candidates)
        ),
        "position int, rule_name string, quality_dimension string, violation_sql string, "
        "rationale string",
    )
    existing_rules = rule_table.filter(F.col("target_table") == target_table)
    max_rule_id = rule_table.agg(F.zeroifnull(F.max("rule_id"))).scalar()
    rule_id = max_rule_id + _ID_STEP * F.row_number().over(Window.orderBy("position"))
    metrics = _evaluate_candidates(
        silver, candidates, usable_rules(rule_table, target_table, silver)
    )
    return (
        suggestions.join(existing_rules, "rule_name", "left_anti")
        .join(existing_rules, "violation_sql", "left_anti")
        .join(
            metrics.filter(F.col("invalid_percentage") <= max_invalid_rate), "position"
        )
        .select(
            rule_id.alias("rule_id"),
            F.lit(target_table).alias("target_table"),
            "rule_name",
            "quality_dimension",
            "violation_sql",
            F.lit(False).alias("is_enabled"),
            "rationale",
            *metrics.columns[1:],
        )
    )


def _limit_candidates(
    silver: DataFrame, measures: Sequence[Measure], tail: float
) -> Iterator[Candidate]:
    """Yield threshold rules at Tukey's outer fences on a log scale, which are robust to outliers.

    Thresholds are never tighter than the ``tail`` quantile and are rounded outward to two
    significant digits.
    """
    values = silver.selectExpr(
        *(f"{measure.value} AS {measure.name}" for measure in measures)
    )
    quantile_row = values.selectExpr(
        *(
            f"percentile_approx({name}, array({tail}D, 0.25D, 0.75D, {1 - tail}D), 2000)"
            f" FILTER (WHERE {name} >= 0 AND {is_finite_sql(name)})"
            for name in values.columns
        )
    ).first()
    for measure, quantiles in zip(measures, quantile_row, strict=True):
        if quantiles is None:
            continue
        low_tail, q1, q3, high_tail = quantiles
        fence_factor = math.exp(
            min(_IQR_MULTIPLIER * (math.log1p(q3) - math.log1p(q1)), 700)
        )
        thresholds = (
            ("low", "<", min((q1 + 1) / fence_factor - 1, low_tail), ROUND_FLOOR),
            ("high", ">", max((q3 + 1) * fence_factor - 1, high_tail), ROUND_CEILING),
        )
        for side, operator, threshold, rounding_mode in thresholds:
            rounded = Context(2, rounding_mode).create_decimal(f"{threshold:.12g}")
            # Approved values are never negative, so a lower bound of zero or less rejects nothing.
            if math.isfinite(rounded) and (side == "high" or rounded > 0):
                use_fixed_point = abs(rounded.adjusted()) < _PLAIN_DIGITS
                literal = format(rounded, "f" if use_fixed_point else "E")
                condition = measure.beyond.format(operator, literal)
                yield Candidate(
                    Rule(
                        f"{measure.name}_implausibly_{side}",
                        measure.dimension,
                        condition,
                    ),
                    f"the middle half of trips has {measure.name} from {q1:.4g} to {q3:.4g}",
                )


def _property_candidates() -> Iterator[Candidate]:
    for column in ("passenger_count", "total_amount"):
        for name, violation_template in _PROPERTIES.items():
            rule = Rule(
                f"{column}_not_{name}", VALIDITY, violation_template.format(column)
            )
            yield Candidate(
                rule, f"{column} is {name} in all or nearly all approved trips"
            )


def _evaluate_candidates(
    silver: DataFrame, candidates: Sequence[Candidate], existing_rules: Sequence[Rule]
) -> DataFrame:
    """Count rows by violation bitmask in a single pass, then roll up the counts per candidate."""
    bit_exprs = (
        f"if({c.rule.broken_sql}, {1 << bit}L, 0L)" for bit, c in enumerate(candidates)
    )
    return (
        silver.groupBy(
            month_start("pickup_ts").alias("month"),
            violates_any(existing_rules).alias("caught"),
            F.expr(" | ".join(bit_exprs)).alias("broken"),
        )
        .agg(F.count("*").alias("records"))
        .withColumn("position", F.explode(F.lit(list(range(len(candidates))))))
        .withColumn("invalid", F.expr("records * bit_get(broken, position)"))
        .groupBy("position", "month")
        .agg(
            F.expr("sum(records) AS total"),
            F.expr("sum(invalid) AS invalid"),
            F.expr("sum(if(caught, 0, invalid)) AS newly"),
        )
        .groupBy("position")
        .agg(
            F.expr("sum(invalid) AS invalid_records"),
            F.expr("sum(newly) AS newly_invalid_records"),
            F.expr("sum(total) AS total_records"),
            F.expr("sum(invalid) / sum(total) AS invalid_percentage"),
            F.expr("max(invalid / total) AS worst_month_percentage"),
        )
    )
