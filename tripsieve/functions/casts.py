"""Strict casts to contract types that return null for invalid input instead of raising.

A plain cast is too permissive for strings: it accepts ``NaN``, ``1d`` and ``2023`` and drops time
zone offsets. Strings are therefore validated against a strict pattern before Spark parses them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, TimestampType

from tripsieve.functions.clock import from_epoch_micros

# Accepted string format for each contract type, matched after trimming spaces.
TYPE_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]++\z",
    "double": r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
    "timestamp_ntz": (
        r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
        r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?\z"
    ),
}


def parse_text(text: Column | str, target_type: str) -> Column:
    """Parse a string column as a contract type, returning null if the format is invalid."""
    if target_type == "string":
        return F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(text)
    return F.when(
        F.rlike(trimmed, F.lit(TYPE_PATTERNS[target_type])),
        trimmed.try_cast(target_type),
    )


def cast_to_contract_type(
    value: Column, source_type: DataType, target_type: str
) -> Column:
    """Cast a column of any type to a contract type, returning null for invalid conversions.

    ``TimestampType`` values convert to ``timestamp_ntz`` in UTC, regardless of session time zone.
    """
    if source_type.simpleString() == target_type:
        return value
    if isinstance(source_type, StringType):
        return parse_text(value, target_type)
    if target_type == "timestamp_ntz" and isinstance(source_type, TimestampType):
        return from_epoch_micros(F.unix_micros(value))
    castable = {"string": DataType, "timestamp_ntz": DateType}.get(
        target_type, NumericType
    )
    return (value if isinstance(source_type, castable) else F.lit(None)).try_cast(
        target_type
    )
