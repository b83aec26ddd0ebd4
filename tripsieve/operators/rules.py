"""Factory functions for common data quality rules.

A rule is violated only when its condition is true, so nulls violate only ``not_null``.
"""

from __future__ import annotations

from tripsieve.functions.clock import in_period_sql
from tripsieve.functions.names import quoted
from tripsieve.functions.numbers import is_finite_sql
from tripsieve.spec import Period, Rule

COMPLETENESS = "completeness"
VALIDITY = "validity"
CONSISTENCY = "consistency"
TEMPORAL_CONFORMITY = "temporal_conformity"


def not_null(name: str, column: str) -> Rule:
    """Require a non-null value. NaN passes."""
    return Rule(name, COMPLETENESS, f"{quoted(column)} IS NULL")


def at_least(name: str, column: str, min_value: float) -> Rule:
    """Reject values below ``min_value``. NaN passes."""
    return Rule(name, VALIDITY, f"{quoted(column)} < {min_value}")


def finite(name: str, column: str) -> Rule:
    """Reject NaN and infinite values, since a single one makes an average non-finite."""
    return Rule(name, VALIDITY, f"NOT {is_finite_sql(column)}")


def strictly_after(name: str, later_col: str, earlier_col: str) -> Rule:
    """Require ``later_col`` to be after ``earlier_col``. Equal timestamps violate the rule."""
    return Rule(name, CONSISTENCY, f"{quoted(later_col)} <= {quoted(earlier_col)}")


def within_period(name: str, column: str, period: Period) -> Rule:
    """Require a timestamp to fall within a half-open period."""
    in_period = in_period_sql(column, period)
    return Rule(
        name,
        TEMPORAL_CONFORMITY,
        f"NOT {in_period}",
        f"{in_period} OR {quoted(column)} IS NULL",
    )
