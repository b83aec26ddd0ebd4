"""Find candidate spans for cross-document deduplication and assign them to shards.

A window's anchor is its minimizer: the minimum hash of its byte n-grams, each about half the window
length. Identical windows have identical anchors, so anchors partition the corpus suffixes into
independent shards, and a window whose anchor occurs in no other document needs no indexing.
Adjacent windows usually share an anchor, so one small record encodes a run of a dozen or more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.llm.arrays import (
    Batches,
    to_binary_array,
    run_bounds,
    splitmix64,
    sliding_minimum,
    rebatch_by_group,
)
from tripsieve.llm.spans import collect_spans, merge_spans
from tripsieve.llm.texts import TextBatch, limit_arrow_batch_size, text_shards
from tripsieve.runtime import checkpoint

# A run is ``windows`` consecutive windows with the same anchor. ``shared`` is set once the anchor
# has been seen in two documents.
_RUN_DTYPE = np.dtype(
    [
        ("anchor", "i8"),
        ("owner", "i8"),
        ("start", "i4"),
        ("windows", "i2"),
        ("shared", "?"),
    ]
)
_WINDOWS_PER_CHUNK = np.iinfo(_RUN_DTYPE["windows"]).max
# Hash bits kept per anchor in addition to the shard ID. Collisions only add a little extra work.
_ANCHOR_BITS = 26
_SHARDS_PER_BUCKET = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each row is either a shared run in document ``rank`` or a partial ``windows`` count of a ``shard``.
_CANDIDATE_SCHEMA = "rank long, start int, end int, shard long, windows long"


@dataclass(frozen=True)
class WindowPartitioner:
    """Partitions a corpus's windows into shards of ``shard_windows`` windows on average."""

    window: int
    shard_windows: int
    n_buckets: int

    @classmethod
    def of(cls, texts: DataFrame, window: int, shard_windows: int) -> WindowPartitioner:
        """Create a partitioner with a shard count based on the corpus size in bytes."""
        (size,) = texts.select(F.sum(F.octet_length("text"))).first()
        return cls(
            window,
            shard_windows,
            (size or 0) // (shard_windows * _SHARDS_PER_BUCKET) + 1,
        )

    def runs(self, texts: TextBatch) -> np.ndarray:
        """Group a batch's windows into anchor runs, with ``owner`` set to the text's index."""
        runs = np.concatenate(
            [np.empty(0, _RUN_DTYPE), *_iter_anchor_runs(texts, self.window)]
        )
        n_anchors = self.n_buckets * _SHARDS_PER_BUCKET << _ANCHOR_BITS
        runs["anchor"] = splitmix64(runs["anchor"]) % n_anchors
        return runs


def get_shard_ids(runs: np.ndarray) -> np.ndarray:
    """Return the shard ID of each run."""
    return runs["anchor"] >> _ANCHOR_BITS


def find_candidate_spans(
    texts: DataFrame, partitioner: WindowPartitioner
) -> tuple[DataFrame, DataFrame]:
    """For each document ``rank``, find the ``spans`` whose anchors occur in another document.

    Also return each ``shard`` skewed by those spans (e.g. by a very common phrase) and the number
    of ``parts`` to split it into. Both results are backed by a checkpoint.
    """
    limit_arrow_batch_size(texts.sparkSession)
    partition_fn = partial(_partition_runs, partitioner)
    packed_runs = texts.select("rank", "text").mapInArrow(
        partition_fn, "bucket long, runs binary"
    )
    buckets = packed_runs.repartition("bucket").sortWithinPartitions("bucket")
    candidates = buckets.mapInArrow(
        partial(_filter_shared_runs, partitioner.window), _CANDIDATE_SCHEMA
    )
    grouped = candidates.groupBy("rank", "shard").agg(
        collect_spans("start", "end").alias("spans"), F.sum("windows").alias("windows")
    )
    merged = checkpoint(
        grouped.withColumn("spans", merge_spans("spans")), release_shuffles=True
    )
    load_factor = F.col("windows") / partitioner.shard_windows
    # Split shards use one row per window, so size each part to match a normal shard's run count.
    n_parts = F.ceil(load_factor * partitioner.window / 4).alias("parts")
    candidate_spans = merged.filter("rank IS NOT NULL").select("rank", "spans")
    return candidate_spans, merged.filter(load_factor > 2).select("shard", n_parts)


def hash_strings(data: bytes, start: int, count: int, length: int) -> np.ndarray:
    """Hash the substrings of ``length`` bytes (at least 8) at ``count`` offsets from ``start``."""
    hashes = np.full(count, _HASH_MULTIPLIER)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes ^= np.ndarray(count, np.uint64, data, start + offset, strides=(1,))
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _iter_anchor_runs(texts: TextBatch, window: int) -> Iterator[np.ndarray]:
    """Yield anchor runs one chunk at a time, skipping windows that cross a text boundary."""
    ngram_bytes = window // 16 * 8
    stops = texts.offsets[1:] - window + 1
    text_bounds = np.sort(np.concatenate([texts.offsets, stops]))
    for offset in range(0, stops[-1], _WINDOWS_PER_CHUNK):
        count = min(_WINDOWS_PER_CHUNK, stops[-1] - offset)
        hashes = hash_strings(
            texts.data, offset, count + window - ngram_bytes, ngram_bytes
        )
        anchors = sliding_minimum(hashes, window - ngram_bytes + 1)
        is_boundary = np.ones(count + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[
            text_bounds[slice(*np.searchsorted(text_bounds, [offset, offset + count]))]
            - offset
        ] = True
        bounds = np.flatnonzero(is_boundary) + offset
        starts = bounds[:-1]
        text_ids = np.searchsorted(texts.offsets, starts, "right") - 1
        runs = np.zeros(len(starts), _RUN_DTYPE)
        runs["anchor"], runs["owner"] = (
            anchors[starts - offset].view(np.int64),
            text_ids,
        )
        runs["start"], runs["windows"] = starts - texts.offsets[text_ids], np.diff(
            bounds
        )
        yield runs.compress(starts < stops[text_ids])


def _mark_shared_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs sorted by anchor with shared ones flagged, and each anchor's start index."""
    runs = runs.take(np.argsort(runs["anchor"], stable=True))
    bounds = run_bounds(runs["anchor"])
    starts, sizes = bounds[:-1], np.diff(bounds)
    is_shared = runs["shared"] | (
        runs["owner"] != np.repeat(runs["owner"][starts], sizes)
    )
    runs["shared"] = np.repeat(np.logical_or.reduceat(is_shared, starts), sizes)
    return runs, starts


def _partition_runs(partitioner: WindowPartitioner, batches: Batches) -> Batches:
    for batch in batches:
        for rows, texts in text_shards(
            batch["text"], partitioner.shard_windows * _SHARDS_PER_BUCKET
        ):
            if not len(runs := partitioner.runs(texts)):
                continue
            runs["owner"] = batch["rank"][rows].to_numpy()[runs["owner"]]
            runs, anchor_starts = _mark_shared_runs(runs)
            # An anchor's bucket needs only one run to know the anchor is shared. The rest can go
            # to any bucket, so distribute them by document to avoid skew from common passages.
            redistribute = runs["shared"].copy()
            redistribute[anchor_starts] = False
            buckets = get_shard_ids(runs) // _SHARDS_PER_BUCKET
            buckets[redistribute] = (
                splitmix64(runs["owner"][redistribute]) % partitioner.n_buckets
            )
            order = np.argsort(buckets, stable=True)
            bounds = run_bounds(buckets[order])
            packed_runs = to_binary_array(
                runs.take(order).view(np.uint8), bounds * _RUN_DTYPE.itemsize
            )
            yield pa.record_batch(
                {"bucket": buckets[order[bounds[:-1]]], "runs": packed_runs}
            )


def _filter_shared_runs(window: int, batches: Batches) -> Batches:
    for packed_runs in rebatch_by_group(batches, "bucket"):
        for start, stop in pairwise(run_bounds(packed_runs["bucket"].to_numpy())):
            buffer = b"".join(packed_runs["runs"][start:stop].to_pylist())
            runs, _ = _mark_shared_runs(np.frombuffer(buffer, _RUN_DTYPE))
            runs = runs.compress(runs["shared"])
            ends = runs["start"] + runs["windows"] + (window - 1)
            spans = {
                "rank": runs["owner"].copy(),
                "start": runs["start"].copy(),
                "end": ends,
            }
            shard_starts = run_bounds(get_shard_ids(runs))[:-1]
            window_counts = np.add.reduceat(
                runs["windows"], shard_starts, dtype=np.int64
            )
            shard_sizes = {
                "shard": get_shard_ids(runs)[shard_starts],
                "windows": window_counts,
            }
            table = pa.concat_tables(
                map(pa.table, (spans, shard_sizes)), promote_options="default"
            )
            yield from table.to_batches()
