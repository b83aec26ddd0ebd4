"""Numeric helpers that are safe for zero, NaN and infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripsieve.functions.names import quoted


def is_finite_sql(column: str) -> str:
    """Return a SQL predicate that excludes NaN and infinity. Null input yields null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return f"(abs({quoted(column)}) < double('infinity'))"


def is_finite(column: str) -> Column:
    """Return whether a number is neither NaN nor infinite. Null input yields null."""
    return F.expr(is_finite_sql(column))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0.0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
