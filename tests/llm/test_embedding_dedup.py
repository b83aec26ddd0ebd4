"""Tests for binary quantisation and embedding clustering against all-pairs cosine similarity."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import (
    disable_broadcast_and_coalescing,
    min_component_ids,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows
from tripsieve.llm import queries
from tripsieve.llm.embedding_dedup import cluster_embeddings
from tripsieve.llm.link_recall import compute_link_recall
from tripsieve.llm.quantiser import Cliques, Quantiser, learn_rotation, normalise_rows
from tripsieve.sources.inputs import create_typed_df


def embeddings(spark, rows):
    return add_conflicting_columns(
        create_typed_df(spark, rows, "vec_id long, embedding array<double>")
    )


def rotate_to_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalise_rows(
        noise - unit_vectors * np.sum(unit_vectors * noise, axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_groups(ids, vectors):
    adjacency = (normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.9).tolist()
    min_ids = min_component_ids(ids, lambda a, b: adjacency[a][b])
    return [
        (vec_id, sum(row) - 1, min_id, vec_id == min_id)
        for vec_id, row, min_id in zip(ids, adjacency, min_ids)
    ]


def test_learned_rotation_reduces_quantisation_error_and_keeps_bits_balanced():
    data = np.random.default_rng(0).normal(size=(2000, 64)) * np.linspace(0.1, 2, 64)
    initial, learned = (
        learn_rotation(data, steps, np.random.default_rng(1)) for steps in (0, 20)
    )
    assert np.allclose(learned.T @ learned, np.eye(64))
    assert np.abs(data @ learned).sum() > np.abs(data @ initial).sum()
    assert np.abs((data @ learned > 0).mean(axis=0) - 0.5).max() < 0.06


@pytest.mark.parametrize("width, offset", [(2, 0), (64, 0), (64, 1), (200, 0.5)])
def test_unseen_pairs_at_threshold_become_candidates(width, offset):
    rng = np.random.default_rng(width)
    x_train, x_test = (
        normalise_rows(rng.normal(size=(500, width)) + offset) for _ in range(2)
    )
    quantiser = Quantiser.fit(x_train, 20_000, 0.9, 0.99)
    codes = quantiser.encode(np.vstack([x_test, rotate_to_cosine(x_test, 0.9, rng)]))
    keys = quantiser.keys(codes)
    indices = np.arange(500)
    is_candidate = (keys[:, :500] == keys[:, 500:]).any(axis=0) & quantiser.close(
        codes, indices, indices + 500
    )
    assert is_candidate.mean() >= 0.95


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(3)
    unit_vectors = normalise_rows(rng.normal(size=(1000, 64)))
    above = rotate_to_cosine(unit_vectors[:500], 0.9001, rng)
    below = rotate_to_cosine(unit_vectors[500:], 0.8999, rng)
    vectors = np.vstack([unit_vectors, above, below])
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    clusters_df = cluster_embeddings(embeddings_df)
    actual = np.array([row.n_links for row in clusters_df.orderBy("vec_id").collect()])
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum()
    recall = compute_link_recall(
        embeddings_df, clusters_df, query_every=2, block_rows=600
    )
    assert recall == actual[::2].sum() / expected[::2].sum()


@pytest.mark.parametrize("sample_rows", [10, 1000], ids=["unnoticed", "as a clique"])
def test_link_counts_are_exact_with_skewed_cluster_sizes(spark, sample_rows):
    rng = np.random.default_rng(4)
    cluster = normalise_rows(rng.normal(size=16) + 0.02 * rng.normal(size=(80, 16)))
    border_points = rotate_to_cosine(cluster[:6], 0.9001, rng)
    vectors = np.vstack(
        [rng.normal(size=(200, 16)), cluster, cluster[:10], cluster[:10], border_points]
    )
    ids = rng.permutation(len(vectors)).tolist()
    with disable_broadcast_and_coalescing(spark):
        embeddings_df = embeddings(spark, zip(ids, vectors.tolist()))
        clusters_df = cluster_embeddings(
            embeddings_df, recall=0.9999, sample_rows=sample_rows, block_rows=20
        )
        actual = clusters_df.collect()
    assert_same_rows(actual, reference_groups(ids, vectors))


def test_loose_cluster_links_are_not_double_counted_in_large_tiles(spark):
    rng = np.random.default_rng(5)
    cluster = rotate_to_cosine(normalise_rows(np.ones((300, 16))), 0.95, rng)
    vectors = np.vstack([rng.normal(size=(200, 16)), cluster, cluster[:10]])
    clusters_df = cluster_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), recall=0.9999, block_rows=64
    )
    actual = np.array([row.n_links for row in clusters_df.orderBy("vec_id").collect()])
    expected = np.array(
        [row[1] for row in reference_groups(range(len(vectors)), vectors)]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum()


def test_clique_is_centred_on_cluster_and_all_pairs_exceed_threshold():
    rng = np.random.default_rng(6)
    cluster = rotate_to_cosine(normalise_rows(np.ones((200, 64))), 0.98, rng)
    unit_vectors = np.vstack([cluster, normalise_rows(rng.normal(size=(400, 64)))])
    assert (
        Cliques.fit(unit_vectors, 0.9).assign(unit_vectors).tolist()
        == [0] * 200 + [None] * 400
    )
    assert 0.9 < (cluster @ cluster.T).min() < np.median(cluster @ cluster.T) < 0.97


def test_sample_data_matches_brute_force(spark, given_data):
    ids, vectors, _ = zip(*read_rows(given_data, "embeddings"))
    actual_df = queries.near_duplicate_embeddings(spark, given_data)
    assert_same_rows(actual_df, reference_groups(ids, np.array(vectors)))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (None, [1.0, 1.1])]
    rows += [(22, [1.0, -1.0]), (22, [1.0, -1.0]), (23, [1.0, 1.0, 0.0])]
    expected = (
        [(n, 0, n, True) for n in range(12)]
        + [(22, 1, 22, True)] * 2
        + [(23, 0, 23, True)]
    )
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    assert_same_rows(cluster_embeddings(embeddings(spark, rows)), expected)
    assert cluster_embeddings(embeddings(spark, [])).count() == 0
