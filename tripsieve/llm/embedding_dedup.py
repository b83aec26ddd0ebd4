"""Near-duplicate embedding detection using multi-index Hamming tables over learnt binary codes.

The tables store only short sketches. Full vectors are fetched for entries with a close sketch in
the same bucket, and candidates are verified by cosine similarity. Tasks emit counts and spanning
edges rather than all pairs. A large, tight cluster of near-duplicates is a clique by the triangle
inequality, so its members are simply counted and are compared only with vectors outside it.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.llm.arrays import (
    Batches,
    lists_to_matrix,
    matrix_to_lists,
    slices_by_weight,
    to_struct_array,
)
from tripsieve.llm.components import EDGE_SCHEMA, UnionFind, label_components
from tripsieve.llm.documents import hash128
from tripsieve.llm.quantiser import SKETCH_WORDS, Cliques, Quantiser, normalise_rows
from tripsieve.llm.shipping import broadcast_value
from tripsieve.llm.tiles import (
    TILE_COLUMNS,
    iter_candidate_pairs,
    assign_tiles,
    map_tiles,
    filter_candidate_pairs,
)
from tripsieve.operators.joins import lookup_join
from tripsieve.runtime import checkpoint

_INDEX_ENTRY_SCHEMA = "bucket long, node long, clique long, sketch array<long>"
_LINK_SCHEMA = f"{EDGE_SCHEMA}, links long"
_MAX_BUFFERED_ELEMENTS = 1 << 20


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_rows: int = 8000,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows by linking pairs with cosine >= ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether it has that
    id). There are no false positive links. The index is sized to achieve ``recall`` for pairs at
    the threshold, with higher recall for more similar pairs. It is fitted on at most
    ``sample_rows`` vectors but indexes all of them. Buckets larger than ``block_rows`` are split
    across tasks.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked.
    The rest are compared with vectors of the same dimension, and exact duplicates always link.
    Duplicate rows are counted individually. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    hashed = embeddings.select("vec_id", valid_vector()).select("*", *hash128("vector"))
    by_vector = hashed.filter("vector IS NOT NULL").groupBy("high", "low", "vector")
    distinct_vectors = by_vector.agg(
        F.min("vec_id").alias("least_id"), F.count("*").alias("copies")
    )
    nodes = checkpoint(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )

    link_dfs = [embeddings.sparkSession.createDataFrame([], _LINK_SCHEMA).limit(0)]
    for dim, n_vectors in (
        nodes.groupBy(F.size("vector")).count().filter("count > 1").collect()
    ):
        same_dim_nodes = nodes.filter(F.size("vector") == dim)
        sample = (
            same_dim_nodes.orderBy("high")
            .limit(sample_rows)
            .select("vector")
            .toArrow()["vector"]
        )
        sample = lists_to_matrix(sample, dim)
        quantiser_bc = broadcast_value(
            nodes.sparkSession, Quantiser.fit(sample, n_vectors, threshold, recall)
        )
        encoded = _encode_nodes(
            same_dim_nodes, quantiser_bc, Cliques.fit(sample, threshold)
        )
        link_dfs += [
            _build_clique_links(encoded),
            _search_links(encoded, quantiser_bc, threshold, block_rows),
        ]
    links = checkpoint(reduce(DataFrame.union, link_dfs))

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = label_components(nodes.drop("vector"), links.select("node", "link"))
    assignments = labelled.join(degrees, "node", "left").selectExpr(
        "high", "low", "component_id", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    return lookup_join(
        hashed.drop("vector"), assignments, ["high", "low"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )


def valid_vector() -> Column:
    """Cast ``embedding`` to a ``vector`` of doubles; null unless it is finite and non-zero."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), vector).alias(
        "vector"
    )


def _encode_nodes(
    nodes: DataFrame, quantiser_bc: Broadcast[Quantiser], cliques: Cliques
) -> DataFrame:
    """Add each node's binary ``code`` and its ``clique``, if any, and checkpoint the result."""

    @F.arrow_udf("code array<long>, clique long")
    def encode(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalise_rows(
            lists_to_matrix(vectors, len(quantiser_bc.value.centre))
        )
        codes = matrix_to_lists(quantiser_bc.value.encode(unit_vectors))
        return to_struct_array(
            code=codes, clique=pa.array(cliques.assign(unit_vectors))
        )

    encoded = nodes.withColumn("index", encode("vector"))
    return checkpoint(encoded.select("node", "copies", "vector", "index.*"))


def _build_clique_links(encoded: DataFrame) -> DataFrame:
    """Link each clique member to the clique's minimum node and count the other members' rows."""
    members = encoded.select("node", "copies", "clique").dropna()
    totals = members.groupBy("clique").agg(
        F.expr("min(node) link"), F.expr("sum(copies) rows")
    )
    joined = lookup_join(members, totals, ["clique"], "inner")
    return joined.selectExpr("node", "link", "rows - copies AS links")


def _search_links(
    encoded: DataFrame,
    quantiser_bc: Broadcast[Quantiser],
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Return spanning edges for non-clique links, plus partial counts of linked rows per node."""
    codes = encoded.select("node", "clique", "code")
    entries = codes.mapInArrow(
        partial(_build_index_entries, quantiser_bc), _INDEX_ENTRY_SCHEMA
    )
    tiles = assign_tiles(entries, block_rows, "clique")
    candidates = map_tiles(
        tiles,
        partial(_retrieve_candidates, quantiser_bc),
        tiles.select(*TILE_COLUMNS).schema,
    )
    return map_tiles(
        candidates.join(encoded, "node"),
        partial(_rerank, quantiser_bc, threshold),
        _LINK_SCHEMA,
    )


def _get_clique_ids(tiles: pa.Table) -> np.ndarray:
    """Return each row's clique id, or a unique negative id if it is not in a clique."""
    clique_ids = tiles["clique"].fill_null(-1).to_numpy()
    return np.where(clique_ids < 0, ~np.arange(len(tiles)), clique_ids)


def _build_index_entries(
    quantiser_bc: Broadcast[Quantiser], batches: Batches
) -> Batches:
    for batch in filter(len, batches):
        codes = lists_to_matrix(batch["code"], quantiser_bc.value.code_words)
        sketches = matrix_to_lists(codes[:, :SKETCH_WORDS])
        entry_columns = {
            "node": batch["node"],
            "clique": batch["clique"],
            "sketch": sketches,
        }
        for table_id, keys in enumerate(quantiser_bc.value.keys(codes)):
            yield pa.record_batch({"bucket": table_id << 32 | keys} | entry_columns)


def _retrieve_candidates(
    quantiser_bc: Broadcast[Quantiser], tiles: pa.Table
) -> pa.RecordBatch:
    """Keep entries whose sketch is within the Hamming radius of one outside their clique."""
    sketches = lists_to_matrix(tiles["sketch"], SKETCH_WORDS)
    clique_ids = _get_clique_ids(tiles)
    is_candidate = np.zeros(len(tiles), bool)
    for left, right in iter_candidate_pairs(tiles):
        if not (is_candidate[left].all() and is_candidate[right].all()):
            is_close = (
                clique_ids[left] != clique_ids[right]
            ) & quantiser_bc.value.close(sketches, left, right)
            is_candidate[
                np.concatenate(filter_candidate_pairs(is_close, left, right))
            ] = True
    return pa.record_batch(
        {name: tiles[name].to_numpy()[is_candidate] for name in TILE_COLUMNS}
    )


def _rerank(
    quantiser_bc: Broadcast[Quantiser], threshold: float, tiles: pa.Table
) -> pa.RecordBatch:
    quantiser = quantiser_bc.value
    nodes = tiles["node"].to_numpy()
    row_counts = tiles["copies"].to_numpy()
    codes = lists_to_matrix(tiles["code"], quantiser.code_words)
    unit_vectors = normalise_rows(
        lists_to_matrix(tiles["vector"], len(quantiser.centre))
    )
    clique_ids = _get_clique_ids(tiles)
    table_ids = tiles["bucket"].to_numpy() >> 32
    # To avoid double counting, handle each pair only in the first table where it collides. A row's
    # keys for its own and later tables are replaced by its row index, which matches no other row.
    keys = quantiser.keys(codes).astype(np.uint32)
    is_earlier_table = np.arange(len(keys))[:, None] < table_ids
    earlier_keys = np.where(
        is_earlier_table, keys, np.arange(len(tiles), dtype=np.uint32)
    )

    union_find = UnionFind(nodes)
    link_counts = np.zeros(len(tiles), np.int64)
    for left, right in iter_candidate_pairs(tiles):
        is_new = clique_ids[left] != clique_ids[right]
        for key in earlier_keys[: table_ids[left].max(initial=0)]:
            is_new &= key[left] != key[right]
        left, right = filter_candidate_pairs(
            is_new & (_compute_cosines(unit_vectors, left, right, is_new) >= threshold),
            left,
            right,
        )
        left, right = filter_candidate_pairs(
            quantiser.close(codes, left, right), left, right
        )
        union_find.join(left, right)
        np.add.at(link_counts, left, row_counts[right])
        np.add.at(link_counts, right, row_counts[left])

    edges = union_find.edges()
    has_links = link_counts > 0
    count_columns = {
        "node": nodes[has_links],
        "link": nodes[has_links],
        "links": link_counts[has_links],
    }
    zero_counts = pa.array(np.zeros(len(edges), np.int64))
    return pa.concat_batches(
        [edges.append_column("links", zero_counts), pa.record_batch(count_columns)]
    )


def _compute_cosines(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute cosine similarities for a batch of pairs; those outside ``mask`` may be left at 0."""
    if mask.ndim == 2:
        return unit_vectors[left.ravel()] @ unit_vectors[right.ravel()].T
    cosines = np.zeros(len(left))
    pair_indices = np.flatnonzero(mask)
    for chunk in slices_by_weight(
        np.full(len(pair_indices), unit_vectors.shape[1]), _MAX_BUFFERED_ELEMENTS
    ):
        indices = pair_indices[chunk]
        cosines[indices] = np.einsum(
            "ij,ij->i", unit_vectors[left[indices]], unit_vectors[right[indices]]
        )
    return cosines
