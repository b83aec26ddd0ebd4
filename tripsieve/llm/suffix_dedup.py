"""Exact cross-document deduplication of long substrings using suffix arrays.

Candidate suffixes are partitioned by anchor into shards of bounded size. Each shard's text is added
in batches, in document order, to a tiered suffix index that maps each suffix to the earliest
document containing its prefix. Matches are verified by comparing bytes, never hashes.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.llm import arrays
from tripsieve.llm.anchors import (
    WindowPartitioner,
    find_candidate_spans,
    hash_strings,
    get_shard_ids,
)
from tripsieve.llm.arrays import Batches
from tripsieve.llm.documents import attach, document_key, evaluate_once
from tripsieve.llm.spans import collect_spans, merge_spans, remove_spans
from tripsieve.llm.suffix_levels import TieredSuffixIndex
from tripsieve.llm.texts import TextBatch, text_shards
from tripsieve.operators.joins import broadcast_if_small

_SPAN_COLUMNS = ["rank", "tie", "start", "end"]
_SPAN_SCHEMA = "rank long, tie long, start int, end int"
_CHUNK_SCHEMA = f"{_SPAN_SCHEMA}, shard long, piece binary"
_TEXT_BYTES_HELD, _WINDOWS_HELD = 1 << 20, 1 << 16
_BATCHES_PER_SHARD = 16


def dedup_substrings(
    documents: DataFrame, *, window: int = 50, shard_windows: int = 1 << 20
) -> DataFrame:
    """Remove every ``window``-byte substring also found in a document with a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes. Matches may overlap, never cross document boundaries, and
    are computed on the original input. ``removed_spans`` lists the merged removed spans
    (``start``, ``end``), and ``kept_bytes`` holds the remaining bytes. ``text`` is replaced with
    those bytes, using U+FFFD for partially removed characters. Each shard's index holds at most
    about twice ``shard_windows`` suffixes.

    Null text stays null and has empty ``kept_bytes``. Texts shorter than the window are unchanged,
    and long texts are indexed without truncation. All rows and other columns are preserved. Rows
    with the same id are not deduplicated against each other, and null ids sort last.
    """
    if window < 16:
        raise ValueError("window must be at least 16 bytes")
    texts = documents.select(*document_key(), F.col("text").cast("string"))
    chunks = _pieces(texts, WindowPartitioner.of(texts, window, shard_windows))
    shards = chunks.repartition("shard").sortWithinPartitions("shard", "rank")
    batch_windows = max(shard_windows // _BATCHES_PER_SHARD, 1)
    duplicate_spans = shards.mapInArrow(
        partial(_index_shards, window, batch_windows), _SPAN_SCHEMA
    )

    packed_spans = collect_spans("start", "end").alias("removed_spans")
    doc_spans = duplicate_spans.groupBy("rank", "tie").agg(packed_spans)
    joined = attach(
        documents, doc_spans.withColumn("removed_spans", merge_spans("removed_spans"))
    )
    spans = F.coalesce("removed_spans", F.array())
    cleaned = joined.withColumns(
        {"text": remove_spans(F.col("text"), spans), "removed_spans": spans}
    )
    kept_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return cleaned.withColumns(
        {"kept_bytes": kept_bytes, "text": F.make_valid_utf8("text")}
    )


def _pieces(texts: DataFrame, partitioner: WindowPartitioner) -> DataFrame:
    """Split candidate duplicate spans into chunks whose windows all belong to one shard."""
    candidate_spans, skewed_shards = find_candidate_spans(texts, partitioner)

    def extract_spans(content: Column) -> Column:
        def add_span_bytes(span: Column) -> Column:
            return span.withField(
                "piece", content.substr(span.start + 1, span.end - span.start)
            )

        return F.transform("spans", add_span_bytes)

    exploded_spans = F.inline(
        evaluate_once(F.col("text").cast("binary"), extract_spans)
    )
    candidates = texts.join(broadcast_if_small(candidate_spans), "rank").select(
        "rank", "tie", exploded_spans
    )
    # Sort so that shard assignment is deterministic across task retries.
    chunks = candidates.sortWithinPartitions("rank").mapInArrow(
        partial(_split_by_anchor_runs, partitioner), _CHUNK_SCHEMA
    )
    if skewed_shards.isEmpty():
        return chunks
    joined = chunks.join(broadcast_if_small(skewed_shards), "shard", "left")
    return joined.mapInArrow(
        partial(_split_skewed_shards, partitioner.window), _CHUNK_SCHEMA
    )


def _split_by_anchor_runs(partitioner: WindowPartitioner, batches: Batches) -> Batches:
    for batch in batches:
        for rows, texts in text_shards(batch["piece"], _TEXT_BYTES_HELD):
            runs = partitioner.runs(texts)
            lengths = runs["windows"].astype(int) + partitioner.window - 1
            yield _slice_chunks(
                batch[rows], runs["owner"], runs["start"], lengths, get_shard_ids(runs)
            )


def _split_skewed_shards(window: int, batches: Batches) -> Batches:
    """Split chunks in skewed shards into windows and reshard each by a hash of all its bytes."""
    for batch in batches:
        is_skewed = pc.and_(batch["parts"].is_valid(), batch["piece"].is_valid())
        yield batch.filter(pc.invert(is_skewed)).select(
            [*_SPAN_COLUMNS, "shard", "piece"]
        )
        batch = batch.filter(is_skewed)
        for rows, texts in text_shards(batch["piece"], _WINDOWS_HELD):
            window_counts = np.diff(texts.offsets) - window + 1
            row_ids, positions = arrays.counts_to_run_ids(
                window_counts
            ), arrays.concat_ranges(texts.offsets[:-1], window_counts)
            hashes = hash_strings(texts.data, 0, len(texts.data) - window + 1, window)[
                positions
            ]
            shard, n_parts = (
                batch[name][rows].to_numpy()[row_ids] for name in ("shard", "parts")
            )
            shard += hashes.view(np.int64) % n_parts << 32
            lengths = np.full(len(row_ids), window)
            yield _slice_chunks(
                batch[rows], row_ids, positions - texts.offsets[row_ids], lengths, shard
            )


def _slice_chunks(
    batch: pa.RecordBatch,
    row_ids: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    shard_ids: np.ndarray,
) -> pa.RecordBatch:
    """Slice the chunks in ``batch`` into smaller chunks assigned to the given shards.

    A chunk identical to one from an earlier document in the batch is a known duplicate. It is
    emitted with a null payload to an arbitrary shard, so that copies of a common passage do not
    cause skew.
    """
    texts = TextBatch.of(batch["piece"])
    positions = arrays.concat_ranges(texts.offsets[row_ids] + offsets, lengths)
    content = np.frombuffer(texts.data, np.uint8)[positions]
    chunks = arrays.to_binary_array(content, arrays.counts_to_offsets(lengths))
    rank, tie, start = (
        batch[name].to_numpy()[row_ids] for name in ("rank", "tie", "start")
    )
    content_ids = chunks.dictionary_encode().indices.to_numpy()
    first_rank = np.full(len(rank), np.iinfo(np.int64).max)
    np.minimum.at(first_rank, content_ids, rank)
    is_duplicate = first_rank[content_ids] < rank
    return pa.record_batch(
        {
            "rank": rank,
            "tie": tie,
            "start": (start + offsets).astype(np.int32),
            "end": (start + offsets + lengths).astype(np.int32),
            "shard": np.where(is_duplicate, ~rank, shard_ids),
            "piece": pc.if_else(is_duplicate, None, chunks),
        }
    )


def _index_shards(window: int, batch_windows: int, batches: Batches) -> Batches:
    """Build a suffix index over each shard's chunks and yield the duplicate spans."""
    current_shard, index = None, None
    for batch in batches:
        yield batch.filter(batch["piece"].is_null()).select(_SPAN_COLUMNS)
        chunks = batch.drop_null()
        shard_ids = chunks["shard"].to_numpy()
        window_counts = pc.binary_length(chunks["piece"]).to_numpy() - window + 1
        for start, end in pairwise(arrays.run_bounds(shard_ids)):
            if shard_ids[start] != current_shard:
                current_shard = shard_ids[start]
                index = TieredSuffixIndex(window)
            for rows in arrays.slices_by_weight(
                window_counts[start:end], batch_windows
            ):
                yield _index_batch(index, chunks[start:end][rows])


def _index_batch(index: TieredSuffixIndex, chunks: pa.RecordBatch) -> pa.RecordBatch:
    texts = TextBatch.of(chunks["piece"])
    rank, tie, start = (chunks[name].to_numpy() for name in ("rank", "tie", "start"))
    window_counts = np.diff(texts.offsets) - index.depth + 1
    positions = arrays.concat_ranges(texts.offsets[:-1], window_counts)
    ranks = np.repeat(rank, window_counts)
    duplicate_positions = positions[index.add(texts.data, positions, ranks) < ranks]

    bounds = arrays.run_bounds(
        duplicate_positions - np.arange(len(duplicate_positions))
    )
    run_starts = duplicate_positions[bounds[:-1]]
    chunk_idx = np.searchsorted(texts.offsets, run_starts, "right") - 1
    starts = (start[chunk_idx] + run_starts - texts.offsets[chunk_idx]).astype(np.int32)
    ends = (starts + np.diff(bounds) + index.depth - 1).astype(np.int32)
    schema = chunks.select(_SPAN_COLUMNS).schema
    return pa.record_batch(
        [rank[chunk_idx], tie[chunk_idx], starts, ends], schema=schema
    )
