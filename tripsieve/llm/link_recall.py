"""Link recall of an embedding index, measured against brute-force search on a query sample."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.llm.arrays import Batches, lists_to_matrix, slices_by_weight
from tripsieve.llm.embedding_dedup import valid_vector
from tripsieve.llm.quantiser import normalise_rows

_MAX_BUFFERED_COSINES = 1 << 22


def compute_link_recall(
    embeddings: DataFrame,
    clusters: DataFrame,
    *,
    threshold: float = 0.9,
    query_every: int = 50,
    block_rows: int = 4096,
) -> float:
    """Return the fraction of the query rows' true links that ``cluster_embeddings`` found.

    Queries are the rows whose ``vec_id`` is divisible by ``query_every``. They are compared with
    all rows in blocks of about ``block_rows``. The recall is 1 if there are no true links.
    """
    is_query = F.col("vec_id") % query_every == 0
    vector_size = F.size("vector")
    vectors = embeddings.select("vec_id", valid_vector()).filter("vector IS NOT NULL")
    true_links = 0
    for dim, n_queries in (
        vectors.filter(is_query).groupBy(vector_size).count().collect()
    ):
        same_dim_df = vectors.filter(vector_size == dim)
        n_blocks = math.ceil(n_queries / block_rows)
        for block in range(n_blocks):
            block_df = same_dim_df.filter(
                is_query & (F.pmod(F.xxhash64("vec_id"), n_blocks) == block)
            )
            unit_vectors = normalise_rows(
                lists_to_matrix(block_df.toArrow()["vector"], dim)
            )
            queries = embeddings.sparkSession.sparkContext.broadcast(unit_vectors)
            counts = same_dim_df.mapInArrow(
                partial(_count_neighbours, queries, threshold), "pairs long"
            )
            true_links += counts.agg(F.sum("pairs")).first()[0] - len(unit_vectors)
            queries.unpersist()
    (found_links,) = clusters.filter(is_query).agg(F.sum("n_links")).first()
    return found_links / true_links if true_links else 1.0


def _count_neighbours(
    queries: Broadcast[np.ndarray], threshold: float, batches: Batches
) -> Batches:
    for batch in batches:
        unit_vectors = normalise_rows(
            lists_to_matrix(batch["vector"], queries.value.shape[1])
        )
        for rows in slices_by_weight(
            np.full(len(unit_vectors), len(queries.value)), _MAX_BUFFERED_COSINES
        ):
            yield pa.record_batch(
                {"pairs": [np.sum(unit_vectors[rows] @ queries.value.T >= threshold)]}
            )
