"""Skew-tolerant self-join on index buckets.

A skewed bucket is split into blocks, and each pair of blocks forms a tile that can be processed
independently. Candidate pairs are materialized only as row indices within a task, in bounded
batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripsieve.llm.arrays import (
    Batches,
    concat_ranges,
    run_bounds,
    slices_by_weight,
    rebatch_by_group,
)
from tripsieve.operators.joins import lookup_join

TILE_COLUMNS = ("bucket", "tile", "side", "node")

_CANDIDATE_BATCH_SIZE = 1 << 19
# With at least this many pairs, a tile is cheaper to compare as a matrix than as a list of pairs.
_MIN_MATRIX_PAIRS = 1 << 10


def assign_tiles(
    entries: DataFrame, block_rows: int, clique_col: str | None = None
) -> DataFrame:
    """Add ``tile`` and ``side`` so each node pair in a ``bucket`` is compared in exactly one tile.

    ``side`` is 0 when a block is paired with itself, and otherwise -1 or 1 to identify the block.
    Nodes with the same value in ``clique_col`` are already known to be linked and need no
    comparison. The largest clique in a skewed bucket gets dedicated blocks, which are paired only
    with blocks outside that clique.
    """
    with_clique = entries.withColumn(
        "_clique", F.col(clique_col) if clique_col else F.lit(None).cast("int")
    )
    clique_sizes = (
        with_clique.dropna(subset="_clique").groupBy("bucket", "_clique").count()
    )
    largest_cliques = clique_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "_clique")).alias("largest")
    )
    skewed_buckets = (
        entries.groupBy("bucket").count().filter(F.col("count") > block_rows)
    )
    layouts = skewed_buckets.join(largest_cliques, "bucket", "left").selectExpr(
        "bucket",
        "largest._clique AS insiders",
        f"ceil(coalesce(largest.count, 0) / {block_rows}) AS inside",
        f"ceil((count - coalesce(largest.count, 0)) / {block_rows}) AS outside",
    )
    with_layout = lookup_join(with_clique, layouts, ["bucket"], "left").fillna(
        {"inside": 0, "outside": 1}
    )
    with_block = with_layout.selectExpr(
        "*",
        "if(_clique = insiders, outside + pmod(xxhash64(node), inside),"
        " pmod(xxhash64(node), outside)) AS own",
        "if(_clique = insiders, outside, outside + inside) AS partners",
    )
    other_block = F.expr("explode(sequence(0, partners - 1))")
    replicated = with_block.filter("partners > 0").withColumn("other", other_block)
    return replicated.selectExpr(
        *entries.columns,
        "greatest(own, other) * outside + least(own, other) AS tile",
        "tinyint(sign(own - other)) AS side",
    )


def map_tiles(
    tiles: DataFrame,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to Arrow tables that each contain one or more complete tiles."""

    def apply(batches: Batches) -> Batches:
        yield from map(func, rebatch_by_group(batches, "bucket", "tile"))

    partitioned = tiles.repartition("bucket", "tile").sortWithinPartitions(
        *TILE_COLUMNS
    )
    return partitioned.mapInArrow(apply, schema)


def iter_candidate_pairs(tiles: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the candidate pairs in ``tiles``, in batches.

    The two arrays in a batch broadcast against each other: flat arrays for small tiles, and a
    column vector and a row vector for a large tile. ``filter_candidate_pairs`` converts a boolean
    mask over either form into pairs.
    """
    bucket, tile, side = (tiles[name].to_numpy() for name in ("bucket", "tile", "side"))
    rows = np.arange(len(tiles))
    right_starts = np.where(side == 0, rows + 1, _run_ends(bucket, tile, side))
    counts = _run_ends(bucket, tile) - right_starts
    block_bounds = run_bounds(bucket, tile, side)
    is_large = np.diff(block_bounds) * counts[block_bounds[:-1]] >= _MIN_MATRIX_PAIRS
    for start, end in zip(block_bounds[:-1][is_large], block_bounds[1:][is_large]):
        right_rows = rows[
            None, right_starts[start] : right_starts[start] + counts[start]
        ]
        for row_slice in slices_by_weight(
            np.full(end - start, counts[start]), _CANDIDATE_BATCH_SIZE
        ):
            yield rows[start:end][row_slice, None], right_rows
        counts[start:end] = 0
    for row_slice in slices_by_weight(counts, _CANDIDATE_BATCH_SIZE):
        yield np.repeat(rows[row_slice], counts[row_slice]), concat_ranges(
            right_starts[row_slice], counts[row_slice]
        )


def filter_candidate_pairs(
    mask: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique pairs in an ``iter_candidate_pairs`` batch for which ``mask`` is true."""
    selected = mask & (left < right)
    left, right = np.broadcast_arrays(left, right)
    return left[selected], right[selected]


def _run_ends(*keys: np.ndarray) -> np.ndarray:
    bounds = run_bounds(*keys)
    return np.repeat(bounds[1:], np.diff(bounds))
