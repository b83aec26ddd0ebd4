"""Local connected components within each block of a partitioned graph."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def contract_components_by_block(
    edges: DataFrame, block_cols: Sequence[Column | str]
) -> DataFrame:
    """Replace each row's ``node`` with the minimum ID of its connected component within its block.

    Every row is an edge between the non-null IDs ``node`` and ``link``; self-loops are allowed.
    A task holds one block at a time, or several small ones. Components may merge across blocks
    that are processed together, which is safe because only connected IDs are ever merged.
    """
    hashed_edges = edges.withColumn("_block", F.xxhash64(*block_cols))
    sorted_edges = hashed_edges.repartition("_block").sortWithinPartitions("_block")
    return sorted_edges.mapInArrow(_contract_batches, sorted_edges.schema).drop(
        "_block"
    )


def min_component_ids(src_ids: np.ndarray, dst_ids: np.ndarray) -> np.ndarray:
    """Return the minimum ID in each edge's component, using union-find with pointer jumping."""
    ids, endpoint_indices = np.unique(
        np.concatenate([src_ids, dst_ids]), return_inverse=True
    )
    src, dst = np.split(endpoint_indices, 2)
    root = np.arange(len(ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return ids[root[src]]


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in _rebatch_by_block(batches):
        roots = min_component_ids(edges["node"].to_numpy(), edges["link"].to_numpy())
        field_index = edges.schema.get_field_index("node")
        yield from edges.set_column(
            field_index, edges.field(field_index), [roots]
        ).to_batches()


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by block so that no block is split across output tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        block_ids = batch["_block"].to_numpy()
        last_block_start = int(np.searchsorted(block_ids, block_ids[-1]))
        if last_block_start:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_block_start)])
            buffer = []
        buffer.append(batch.slice(last_block_start))
    if buffer:
        yield pa.Table.from_batches(buffer)
