"""Tests for Golay keys, tiling, connected components and SimHash clustering."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    disable_broadcast_and_coalescing,
    corpus,
    kept_its_columns,
    min_component_ids,
    prose,
)
from tests.support import assert_same_rows, read_rows
from tripsieve.llm import golay, queries
from tripsieve.llm.components import EDGE_SCHEMA, label_components
from tripsieve.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    cluster_by_simhash,
)
from tripsieve.llm.tiles import (
    TILE_COLUMNS,
    iter_candidate_pairs,
    assign_tiles,
    filter_candidate_pairs,
)
from tripsieve.sources.inputs import create_typed_df

NODES_SCHEMA = "node long, least_id long"


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(ids: list[int], fingerprints: list[int]) -> list[int]:
    return min_component_ids(
        ids, lambda a, b: ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 4
    )


def test_fingerprints_within_hamming_distance_four_share_a_key():
    bit_positions = (
        bits for weight in range(5) for bits in combinations(range(64), weight)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    ).view(np.int64)
    for batch in np.array_split(masks, 20):
        originals = np.random.default_rng(len(batch)).integers(
            -(2**63), 2**63, len(batch)
        )
        keys_and_rows = map(golay.fuzzy_keys, (originals, originals ^ batch))
        packed_keys = [rows << 32 | keys for keys, rows in keys_and_rows]
        matched_rows = np.intersect1d(*packed_keys, assume_unique=True) >> 32
        assert np.bincount(matched_rows, minlength=len(batch)).all()
        assert len(packed_keys[0]) <= 36 * len(batch)


def count_candidate_pairs(tiles_df) -> Counter:
    table = tiles_df.orderBy(*TILE_COLUMNS).toArrow()
    assert max(Counter(table["tile"].to_pylist()).values()) < 45
    nodes = table["node"].to_numpy()
    pair_indices = (
        filter_candidate_pairs(True, *batch) for batch in iter_candidate_pairs(table)
    )
    pair_batches = (zip(nodes[left], nodes[right]) for left, right in pair_indices)
    return Counter(frozenset(pair) for batch in pair_batches for pair in batch)


def test_tiles_have_bounded_size_and_cover_each_bucket_pair_once(spark):
    rows = [(0, node) for node in range(90)] + [(1, 5), (1, 6), (2, 7)]
    tiles_df = assign_tiles(create_typed_df(spark, rows, "bucket long, node long"), 10)
    assert count_candidate_pairs(tiles_df) == Counter(
        map(frozenset, [*combinations(range(90), 2), (5, 6)])
    )


def test_tiling_skips_intra_clique_pairs_and_replication(spark):
    rows = [(0, node, 7 if node > 2 else None) for node in range(300)]
    rows += [(1, node, 7) for node in range(3, 300)]
    buckets_df = create_typed_df(spark, rows, "bucket long, node long, clique int")
    tiles_df = assign_tiles(buckets_df, 10, "clique")
    expected = (pair for pair in combinations(range(300), 2) if pair[0] <= 2)
    assert count_candidate_pairs(tiles_df) == Counter(map(frozenset, expected))
    assert tiles_df.filter("clique = 7").count() == 297


def test_labels_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(150)] + [(299, n) for n in range(200, 299)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    ids = rng.sample(range(400), 400)
    with disable_broadcast_and_coalescing(spark):
        nodes_df = create_typed_df(spark, enumerate(ids), NODES_SCHEMA)
        labels_df = label_components(
            nodes_df, create_typed_df(spark, edges, EDGE_SCHEMA)
        )
        actual = labels_df.select("node", "component_id").collect()
    adjacency = {*edges, *(edge[::-1] for edge in edges)}
    assert_same_rows(
        actual, enumerate(min_component_ids(ids, lambda a, b: (a, b) in adjacency))
    )


def test_linking_densely_clustered_fingerprints_preserves_connectivity(spark):
    rng, base = random.Random(2), -(2**62) + 12345
    bit_flips = (rng.sample(range(63), rng.randrange(8)) for _ in range(150))
    fingerprints = list({base ^ sum(1 << bit for bit in bits) for bits in bit_flips})
    nodes_df = create_typed_df(
        spark, zip(fingerprints, range(len(fingerprints))), NODES_SCHEMA
    )
    labels_df = label_components(nodes_df, link_fingerprints(nodes_df, 4, block_rows=8))
    expected = reference_components(list(range(len(fingerprints))), fingerprints)
    assert 1 < len(set(expected)) < len(fingerprints)
    assert_same_rows(labels_df.select("least_id", "component_id"), enumerate(expected))


def test_clusters_match_brute_force_on_input_documents(spark, given_data):
    ids, texts, *_ = zip(*read_rows(given_data, "documents"))
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_components(ids, fingerprints),
    )
    assert_same_rows(queries.near_duplicate_documents(spark, given_data), expected)


def test_handles_edge_case_rows(spark):
    long = prose(1, 200_000)
    short = "Ünï TWO\x0bthree"
    rows = [
        (9, long),
        (3, long + " more"),
        (4, None),
        (2, " \t"),
        (5, ""),
        (6, short),
        (6, short),
    ]
    rows += [(None, "Ünï two three"), (None, "alone"), (6, "other words")]
    component_ids = [3, 3, 2, 2, 2, 6, 6, 6, None, 6]
    signed_fingerprints = [
        (reference_fingerprint(text) + 2**63) % 2**64 - 2**63 for _, text in rows
    ]
    expected = zip((doc_id for doc_id, _ in rows), signed_fingerprints, component_ids)
    assert_same_rows(cluster_by_simhash(corpus(spark, rows)), expected)
    deduplicated = drop_near_duplicates(corpus(spark, rows)).collect()
    assert Counter(row.doc_id for row in deduplicated) == {3: 1, 2: 1, 6: 3, None: 1}
    assert all(map(kept_its_columns, deduplicated))


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert cluster_by_simhash(corpus(spark, [])).count() == 0
    with pytest.raises(ValueError):
        cluster_by_simhash(corpus(spark, []), max_distance=5)
