"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` first interpret a timestamp in the
session time zone, which shifts times in a daylight-saving gap by an hour. These helpers avoid that.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripsieve.functions.names import quoted
from tripsieve.spec import Period

UNKNOWN_MONTH = "unknown"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_sql(timestamp: datetime) -> str:
    """Format a datetime as a ``TIMESTAMP_NTZ`` SQL literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal column."""
    return F.expr(timestamp_sql(timestamp))


def in_period_sql(time_col: str, period: Period) -> str:
    """Return a SQL predicate that checks whether a column is within a half-open period."""
    column = quoted(time_col)
    return f"({column} >= {timestamp_sql(period.start)} AND {column} < {timestamp_sql(period.end)})"


def to_day(time_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.expr(f"CAST({quoted(time_col)} AS DATE)")


def month_start(time_col: str) -> Column:
    """Return the first day of the month, a cheaper grouping key than the formatted label."""
    return F.trunc(to_day(time_col), "month")


def month_label(month_col: str) -> Column:
    """Format a date column as ``yyyy-MM``, using ``unknown`` for nulls."""
    return F.coalesce(F.date_format(month_col, "yyyy-MM"), F.lit(UNKNOWN_MONTH))


def hour_start(time_col: str) -> Column:
    """Truncate a timestamp column to the hour."""
    column = quoted(time_col)
    return F.expr(
        f"CAST(CAST({column} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({column}))"
    )


def is_weekend(time_col: str) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday."""
    return F.expr(f"weekday({quoted(time_col)}) >= 5")


def seconds_between_sql(start_col: str, end_col: str) -> str:
    """Return a SQL expression for ``end_col`` minus ``start_col`` in fractional seconds."""
    return f"((({quoted(end_col)} - {quoted(start_col)}) DIV {_MICROSECOND}) / 1e6)"


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col`` minus ``start_col`` in fractional seconds."""
    return F.expr(seconds_between_sql(start_col, end_col))


def epoch_micros(time_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to microseconds since 1970-01-01 00:00."""
    return F.expr(f"({quoted(time_col)} - {_EPOCH}) DIV {_MICROSECOND}")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 00:00 to ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))
