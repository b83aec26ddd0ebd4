"""Joins between a large table and a lookup table that is much smaller but grows with it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tripsieve.functions.names import quoted
from tripsieve.runtime import checkpoint

# Session config key and default for the maximum broadcast size, in bytes.
BROADCAST_LIMIT = "spark.tripsieve.broadcastLimit"
_DEFAULT_LIMIT = 64 * 1024 * 1024
# Hash table overhead per row.
_ENTRY_BYTES = 24


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Check whether a table fits the broadcast limit. Return False if broadcasts are disabled.

    Estimating the size evaluates ``lookup_df`` once, so it should be materialized or cheap.
    """
    conf = lookup_df.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    row_bytes_sql = _row_bytes("", lookup_df.schema)
    (size_bytes,) = lookup_df.selectExpr(
        f"coalesce(sum({_ENTRY_BYTES} + {row_bytes_sql}), 0)"
    ).first()
    return size_bytes <= int(conf.get(BROADCAST_LIMIT, str(_DEFAULT_LIMIT)))


def _row_bytes(prefix: str, schema: StructType) -> str:
    """Build SQL estimating a row or struct's size: 8 bytes per field plus variable-length data."""
    extra_sizes = (
        _extra_bytes(prefix + quoted(field.name), field.dataType) for field in schema
    )
    return " + ".join([f"{8 * (len(schema) + 1)}L", *filter(None, extra_sizes)])


def _extra_bytes(expr: str, data_type: DataType) -> str | None:
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return _row_bytes(f"{expr}.", data_type)
    if isinstance(data_type, ArrayType):
        element_size = _extra_bytes("element", data_type.elementType) or "0"
        if "element" not in element_size:
            return f"16 + coalesce(array_size({expr}), 0) * (8L + {element_size})"
        return f"coalesce(aggregate({expr}, 16L, (size, element) -> size + 8 + {element_size}), 0)"
    return None


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's estimated size is within the limit.

    Larger tables get a sort-merge join hint so that adaptive query execution can split skewed keys.
    """
    return (
        F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df.hint("merge")
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to a lookup with unique join keys, avoiding a shuffle of ``df`` if possible.

    The lookup is checkpointed so its size can be estimated. This also puts a plain shuffle on its
    side of a sort-merge join, which adaptive query execution needs in order to split a skewed key.
    """
    return df.join(broadcast_if_small(checkpoint(lookup_df)), list(on), how)


def split_skewed_keys(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into keys with at most ``max_rows`` rows and skewed keys (``None`` if empty)."""
    skewed_keys_df = checkpoint(
        df.groupBy(key).count().filter(F.col("count") > max_rows).select(key)
    )
    if skewed_keys_df.isEmpty():
        return df, None
    skewed_keys_df = broadcast_if_small(skewed_keys_df)
    return df.join(skewed_keys_df, key, "left_anti"), df.join(
        skewed_keys_df, key, "left_semi"
    )
