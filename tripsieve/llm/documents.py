"""Document keys and helpers for joining per-document results back to the input rows.

Operators shuffle a document's key instead of its text. The key consists of ``rank``, which orders
the documents, and ``tie``, a tie-breaker for different texts that share an id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.operators.joins import broadcast_if_small
from tripsieve.runtime import checkpoint

_MAX_RANK = 2**63 - 1


def document_key() -> tuple[Column, Column]:
    """Compute ``rank`` and ``tie`` from ``doc_id`` and ``text``."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK))
    return rank.alias("rank"), F.xxhash64("text").alias("tie")


def hash128(value: Column | str) -> tuple[Column, Column]:
    """Return a 128-bit hash as ``high`` and ``low``, wide enough to make collisions negligible."""
    return F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def attach(documents: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to ``results``, which must be unique on the key (``rank``, ``tie``).

    Broadcasts ``results`` if its measured size is small enough, to avoid shuffling the texts.
    """
    key_aliases = {
        name: unique_column_name(documents, f"_{name}") for name in ("rank", "tie")
    }
    lookup = broadcast_if_small(checkpoint(results.withColumnsRenamed(key_aliases)))
    join_condition = [
        key == F.col(name) for key, name in zip(document_key(), key_aliases.values())
    ]
    return (
        documents.drop(*lookup.columns)
        .join(lookup, join_condition, how)
        .drop(*key_aliases.values())
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even in nested lambdas."""
    return F.transform(F.array(value), func)[0]
