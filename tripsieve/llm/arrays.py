"""NumPy and Arrow idioms for the runs, ranges and groups inside one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Give the bounds of consecutive runs of the given lengths, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Lay the ranges ``start, ..., start + count - 1`` end to end."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Give for each element of consecutive runs the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Give the bounds of the runs of rows that agree in all ``keys``, both ends included."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into stretches that weigh at most ``limit``, or that are one heavier row."""
    bounds, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Give the least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit values one-to-one to ones that look random, by the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Zip columns of equal length into one of structs."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(
    values: np.ndarray | pa.Array, owner: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Gather values, sorted by ``owner``, into one list for each owner below ``n_lists``."""
    bounds = counts_to_offsets(np.bincount(owner, minlength=n_lists))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """View the stretches of ``data`` between consecutive byte bounds as binary values."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Turn each row of a matrix into a list."""
    bounds = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(bounds, matrix.ravel())


def lists_to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Turn lists of one length, without nulls, into the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), width)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.Table]:
    """Recut batches that are sorted by ``keys`` so that no group is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = int(run_bounds(*(batch[key].to_numpy() for key in keys))[-2])
        if last_group or (
            held and any(batch[key][0] != held[-1][key][0] for key in keys)
        ):
            yield pa.Table.from_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.Table.from_batches(held)
