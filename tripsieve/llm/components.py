"""Distributed connected components using repeated graph contraction within partitions."""

from __future__ import annotations

from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.llm.arrays import Batches, splitmix64
from tripsieve.operators.joins import lookup_join
from tripsieve.runtime import checkpoint

EDGE_SCHEMA = "node long, link long"

# Maximum number of Arrow batches of edges that a task contracts at a time.
_MAX_BUFFERED_BATCHES = 100


class UnionFind:
    """Vectorized union-find over an array of node IDs, which may contain duplicates.

    Roots are chosen by hashing the node IDs with ``seed``, so that an adversarial node numbering
    cannot stall contraction.
    """

    def __init__(self, nodes: np.ndarray, seed: int = 0) -> None:
        hashes = splitmix64(splitmix64(nodes) + np.uint64(seed))
        _, first_rows, self._places = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        self._nodes = nodes[first_rows]
        self._roots = np.arange(len(first_rows))

    def join(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Union the nodes at each pair of row indices."""
        left = self._places[left_rows]
        right = self._places[right_rows]
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def edges(self) -> pa.RecordBatch:
        """Return one edge from each node to its root, excluding singleton components."""
        is_connected = np.bincount(self._roots)[self._roots] > 1
        roots = self._nodes[self._roots[is_connected]]
        return pa.record_batch({"node": self._nodes[is_connected], "link": roots})


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``least_id`` in each node's connected component.

    ``nodes`` should be materialized, with one row per ``node``. Each edge connects a ``node`` to a
    ``link``.
    """
    node_roots = checkpoint(
        _roots(edges).join(nodes.select("node", "least_id"), "node")
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    labels = lookup_join(node_roots, component_ids, ["root"], "inner").select(
        "node", "component_id"
    )
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "least_id"))


def _roots(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Map each non-isolated node to a ``root`` that uniquely identifies its component.

    Each task contracts its own edges. A node seen by several tasks connects their local roots,
    forming a smaller graph that is solved recursively. A node's edges need not be in the same
    partition, so adaptive query execution can split partitions skewed by high-degree nodes.
    """
    non_loop_edges = edges.filter(F.col("node") != F.col("link"))
    symmetric_edges = non_loop_edges.selectExpr(
        "stack(2, node, link, link, node) AS (node, link)"
    )
    # Sort so that a retried task produces the same rows.
    rebalanced = symmetric_edges.hint("rebalance", "node").sortWithinPartitions(
        "node", "link"
    )
    star_edges = rebalanced.mapInArrow(partial(_contract_edges, depth), EDGE_SCHEMA)
    local_roots = checkpoint(
        star_edges.groupBy("node").agg(
            F.sort_array(F.collect_set("link")).alias("roots")
        )
    )
    first_root = F.col("roots")[0]
    node_roots = local_roots.select("node", first_root.alias("root"))
    conflicts = local_roots.filter(F.size("roots") > 1)
    if conflicts.isEmpty():
        return node_roots
    root_edges = conflicts.select(
        first_root.alias("node"), F.explode("roots").alias("link")
    ).distinct()
    global_roots = _roots(root_edges, depth + 1).toDF("root", "top")
    return node_roots.join(global_roots, "root", "left").selectExpr(
        "node", "coalesce(top, root) AS root"
    )


def _contract_edges(seed: int, batches: Batches) -> Batches:
    for chunk in batched(batches, _MAX_BUFFERED_BATCHES):
        edges = pa.Table.from_batches(chunk)
        forest = UnionFind(
            np.concatenate([edges["node"].to_numpy(), edges["link"].to_numpy()]), seed
        )
        forest.join(np.arange(len(edges)), np.arange(len(edges)) + len(edges))
        yield forest.edges()
