"""Near-duplicate document detection using SimHash fingerprints bucketed by Golay-code keys."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripsieve.llm import golay
from tripsieve.llm.arrays import (
    Batches,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
)
from tripsieve.llm.components import EDGE_SCHEMA, UnionFind, label_components
from tripsieve.llm.documents import attach, document_key
from tripsieve.llm.texts import TextBatch, build_byte_classes, map_texts
from tripsieve.llm.tiles import (
    iter_candidate_pairs,
    assign_tiles,
    map_tiles,
    filter_candidate_pairs,
)
from tripsieve.operators.joins import lookup_join
from tripsieve.runtime import checkpoint

_NOT_SPACE = build_byte_classes(rb"[^\x20\x09-\x0D]")
_SEED = 42
_SHARD_BYTES = 1 << 20


def cluster_by_simhash(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A fingerprint bit is set if it is
    set in more than half of the text's XXH64 shingle hashes; a text shorter than a shingle counts
    as a single shingle. Fingerprints within Hamming distance ``max_distance`` are linked, with no
    false negatives. Each connected component is labeled with its minimum id, or null if all of
    its ids are null.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved, and other columns are ignored. Identical fingerprints share one graph node, and
    buckets with more than ``block_rows`` near duplicates are split across tasks.
    """
    components = _assign_components(documents, shingle_words, max_distance, block_rows)
    return components.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 1024,
) -> DataFrame:
    """Keep rows whose id equals their ``cluster_by_simhash`` component id, with all columns."""
    components = _assign_components(documents, shingle_words, max_distance, block_rows)
    duplicates = components.filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    return attach(documents, duplicates.select("rank", "tie"), "left_anti")


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> DataFrame:
    fingerprint = map_texts(
        partial(_compute_fingerprints, shingle_words), "long", _SHARD_BYTES
    )
    fingerprinted = checkpoint(
        documents.select("doc_id", *document_key(), fingerprint.alias("node"))
    )
    nodes = checkpoint(
        fingerprinted.groupBy("node").agg(F.min("doc_id").alias("least_id"))
    )
    labels = label_components(nodes, link_fingerprints(nodes, max_distance, block_rows))
    return lookup_join(
        fingerprinted, labels.select("node", "component_id"), ["node"], "inner"
    )


def link_fingerprints(
    nodes: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Build a sparse edge list over distinct fingerprints (``node``).

    It has the same connected components as the full similarity graph, with far fewer edges.
    """
    if not 0 <= max_distance <= golay.GUARANTEED_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {golay.GUARANTEED_DISTANCE}")
    entries = nodes.select("node").mapInArrow(
        _build_index_entries, "bucket int, node long"
    )
    return map_tiles(
        assign_tiles(entries, block_rows),
        partial(_verify_candidates, max_distance),
        EDGE_SCHEMA,
    )


def _compute_fingerprints(shingle_words: int, texts: TextBatch) -> pa.Array:
    hashes, counts = _hash_shingles(shingle_words, texts)
    # A histogram per byte needs one eighth as many passes as counting each bit separately.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = counts_to_run_ids(counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return pa.array(np.packbits(majority, axis=1).view(np.int64).ravel())


def _hash_shingles(
    shingle_words: int, texts: TextBatch
) -> tuple[np.ndarray, np.ndarray]:
    words = texts.lower().words(_NOT_SPACE)
    lengths = words.ends - words.starts
    word_bytes = np.frombuffer(words.spellings.buffers()[2], np.uint8)
    normalized = np.insert(word_bytes, np.cumsum(lengths), ord(" ")).tobytes()
    word_starts = counts_to_offsets(lengths + 1)

    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(counts_to_offsets(words.counts)[:-1], counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(widths, counts)] - 1
    hashes = (
        xxh64_intdigest(normalized[a:b], _SEED) for a, b in zip(starts.data, ends.data)
    )
    return np.fromiter(hashes, np.uint64, len(starts)), counts


def _build_index_entries(batches: Batches) -> Batches:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        keys, rows = golay.fuzzy_keys(nodes)
        yield pa.record_batch({"bucket": keys.astype(np.int32), "node": nodes[rows]})


def _verify_candidates(max_distance: int, tiles: pa.Table) -> pa.RecordBatch:
    nodes = tiles["node"].to_numpy()
    bits = nodes.view(np.uint64)
    union_find = UnionFind(nodes)
    for left, right in iter_candidate_pairs(tiles):
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        union_find.join(*filter_candidate_pairs(is_match, left, right))
    return union_find.edges()
