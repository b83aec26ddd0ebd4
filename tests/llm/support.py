"""Small synthetic corpora and a reference implementation of connected components."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.runtime import session_settings
from tripsieve.sources.inputs import create_typed_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "rank",
    "tie",
    "_rank",
    "node",
    "size",
    "_row",
    "_scan",
    "_findings",
    "_host",
    "a.b",
)


def prose(seed: int, n_words: int) -> str:
    """Generate text from a 1,000-word vocabulary with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa té vo xi zu".split()
    word_ids = (f"{int(1000 ** rng.random()):03}" for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def corpus(
    spark: SparkSession, rows: Sequence[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (id, text) rows and add the conflicting columns."""
    return add_conflicting_columns(
        create_typed_df(spark, rows, "doc_id long, text string").coalesce(n_partitions)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def kept_its_columns(row) -> bool:
    return all(row[name] == "own" for name in CONFLICTING_COLUMNS)


def doc_id_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def disable_broadcast_and_coalescing(spark: SparkSession) -> AbstractContextManager:
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    return session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
        },
    )


def min_component_ids(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Return the minimum id in each node's connected component. ``has_edge`` takes two indices."""
    component_ids: dict[int, int] = {}
    for root in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[root]
                stack += [other for other in range(len(ids)) if has_edge(node, other)]
    return [component_ids[index] for index in range(len(ids))]
