"""Learn word vectors by random indexing and pool them into one vector per text.

Each token has a fixed, sparse, random index vector. Its context vector is the sum of the index
vectors of its neighbours across the corpus, so tasks can compute partial sums independently. Tokens
are hashed into a fixed number of slots, so the vectors take 16 MB regardless of vocabulary size.
"""

from __future__ import annotations

from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.llm.arrays import (
    Batches,
    lists_to_matrix,
    counts_to_offsets,
    matrix_to_lists,
    splitmix64,
)
from tripsieve.llm.texts import (
    TextBatch,
    build_byte_classes,
    limit_arrow_batch_size,
    text_shards,
)

DIMENSIONS = 64
# Scale the pooled features so that a whole vector has the same weight as one scalar feature.
POOLED_FEATURE_WEIGHTS = np.concatenate(
    [np.full(2 * DIMENSIONS, DIMENSIONS**-0.5), np.ones(4)]
)

# Tokens are words, runs of punctuation and line breaks. Case is preserved.
_TOKENS = build_byte_classes(rb"[0-9A-Za-z\x80-\xff]", rb"\S", rb"\n")
_SHAPES, _SLOTS_PER_SHAPE = 16, 4096
_SLOTS = _SHAPES * _SLOTS_PER_SHAPE
_NONZEROS = 4
_TOKEN_BATCH_SIZE = 1 << 15


def learn_word_vectors(documents: DataFrame) -> np.ndarray:
    """Learn a unit vector for each hash slot from the neighbours of its tokens in all documents.

    The index vectors of the slot and of its word shape are added to distinguish words with the
    same contexts and to provide a fallback for out-of-vocabulary words.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(F.col("text").cast("string"))
    partial_sums = texts.mapInArrow(_sum_contexts, "slot long, context array<long>")
    vector_sum = F.expr(
        f"array({', '.join(f'sum(context[{axis}])' for axis in range(DIMENSIONS))})"
    )
    sums = (
        partial_sums.groupBy("slot")
        .agg(vector_sum.cast("array<float>").alias("context"))
        .toArrow()
    )
    slots = np.arange(_SLOTS)
    vectors = _index_vectors(slots)
    vectors += _index_vectors(_SLOTS + slots // _SLOTS_PER_SHAPE)
    for batch in sums.to_batches():
        vectors[batch["slot"].to_numpy()] += _normalise_rows(
            lists_to_matrix(batch["context"], DIMENSIONS).copy()
        )
    return _normalise_rows(vectors)


def pool_word_vectors(vectors: np.ndarray, texts: TextBatch) -> np.ndarray:
    """Pool all token vectors of each text into one feature vector, all zeros if it has no tokens.

    The features are the vectors' mean and standard deviation, the norm of the mean, the mean cosine
    similarity at lags 1 and 2, and the log token count. Repetitive text has a larger norm and
    higher similarities.
    """
    tokens = texts.words(_TOKENS)
    slots = tokens.map(_hash_token_to_slot)
    sums, sum_squares = np.zeros((2, len(texts), DIMENSIONS))
    cosines = np.zeros((len(texts), 2))
    for text_idx, (text_start, text_end) in enumerate(
        pairwise(counts_to_offsets(tokens.counts).tolist())
    ):
        for start in range(text_start, text_end, _TOKEN_BATCH_SIZE):
            window = vectors.take(
                slots[start : min(start + _TOKEN_BATCH_SIZE + 2, text_end)], axis=0
            )
            batch = window[:_TOKEN_BATCH_SIZE]
            sums[text_idx] += np.einsum("ij->j", batch)
            sum_squares[text_idx] += np.einsum("ij,ij->j", batch, batch)
            for lag in (1, 2):
                shifted = window[lag : lag + _TOKEN_BATCH_SIZE]
                cosines[text_idx, lag - 1] += np.vdot(shifted, window[: len(shifted)])
    counts = np.maximum(tokens.counts, 1)[:, None]
    means = sums / counts
    stddevs = np.sqrt(np.maximum(sum_squares / counts - means**2, 0))
    norms = np.linalg.norm(means, axis=1)
    return np.column_stack(
        [means, stddevs, norms, cosines / counts, np.log1p(tokens.counts)]
    )


def _hash_token_to_slot(token: bytes) -> int:
    """Hash a token into the slot range for its word shape (letter case and length bucket)."""
    case = (
        0 if token.islower() else 1 if token.istitle() else 2 if token.isupper() else 3
    )
    return (4 * case + min(len(token) // 3, 3)) * _SLOTS_PER_SHAPE + crc32(
        token
    ) % _SLOTS_PER_SHAPE


def _index_entries(slots: np.ndarray) -> np.ndarray:
    """Generate nonzero index vector entries: ``axis`` encodes 1 and ``DIMENSIONS + axis`` -1."""
    hashes = splitmix64(slots * _NONZEROS + np.arange(1, _NONZEROS + 1)[:, None])
    return (hashes % (2 * DIMENSIONS)).astype(np.uint8)


def _index_vectors(slots: np.ndarray) -> np.ndarray:
    vectors = np.zeros((len(slots), DIMENSIONS), np.float32)
    for entries in _index_entries(slots):
        vectors[np.arange(len(slots)), entries % DIMENSIONS] = np.where(
            entries < DIMENSIONS, 1, -1
        )
    return _normalise_rows(vectors)


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the rows in place."""
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[
        :, None
    ]
    return vectors


def _sum_contexts(batches: Batches) -> Batches:
    entries = _index_entries(np.arange(_SLOTS))
    signs = np.where(entries < DIMENSIONS, 1, -1)
    contexts = np.zeros(_SLOTS * DIMENSIONS, np.int64)
    for batch in batches:
        for _, texts in text_shards(batch["text"]):
            tokens = texts.words(_TOKENS)
            slots = tokens.map(_hash_token_to_slot)
            same_text = np.diff(tokens.owner) == 0
            bigrams, counts = np.unique_counts(
                (slots[:-1] * _SLOTS + slots[1:])[same_text]
            )
            left, right = np.divmod(bigrams, _SLOTS)
            # Rotate the left neighbour's vector by one axis to encode word order.
            for target, neighbour, shift in ((left, right, 0), (right, left, 1)):
                for axes, sign in zip((entries + shift) % DIMENSIONS, signs):
                    np.add.at(
                        contexts,
                        target * DIMENSIONS + axes[neighbour],
                        sign[neighbour] * counts,
                    )
    contexts = contexts.reshape(_SLOTS, DIMENSIONS)
    nonzero_slots = np.flatnonzero(contexts.any(axis=1))
    for slot_chunk in np.array_split(nonzero_slots, _SHAPES):
        yield pa.record_batch(
            {"slot": slot_chunk, "context": matrix_to_lists(contexts[slot_chunk])}
        )
