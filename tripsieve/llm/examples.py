"""Sampling of labelled examples for classifier training."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.llm.arrays import splitmix64
from tripsieve.llm.texts import TextBatch, build_byte_classes, map_texts
from tripsieve.operators.joins import lookup_join
from tripsieve.runtime import checkpoint

_NOT_SPACE = build_byte_classes(rb"\S")
_FAMILY_WORDS = 3


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return a deterministic, checkpointed sample with ``family``, ``label`` and ``text`` columns.

    Samples at most ``max_examples`` ids. Labels other than 0 and 1 are ignored, as are ids with
    conflicting labels. ``family`` is a MinHash shared by exact duplicates and most near-duplicates.
    Texts are deduplicated by family and label so that heavily duplicated documents are not
    overweighted. Splitting by family prevents leakage between training and evaluation data.
    """
    int_labels = labels.select(
        "doc_id", F.col(label_col).try_cast("int").alias("label")
    )
    by_id = int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        "doc_id"
    )
    label_ranges = by_id.agg(F.min("label").alias("label"), F.max("label").alias("top"))
    sampled_labels = (
        label_ranges.filter("label = top")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = documents.selectExpr("doc_id", "string(text) AS text")
    sample = lookup_join(
        texts, sampled_labels.select("doc_id", "label"), ["doc_id"], "inner"
    )
    grouped = sample.withColumn(
        "family", map_texts(_compute_minhashes, "long")
    ).groupBy("family", "label")
    return checkpoint(grouped.agg(F.min("text").alias("text")))


def _compute_minhashes(texts: TextBatch) -> pa.Array:
    """Compute one MinHash per text over its word shingles."""
    words = texts.words(_NOT_SPACE)
    word_to_text = words.owner
    word_hashes = words.map(crc32).astype(np.uint64)
    shingle_hashes = word_hashes.copy()
    for _ in range(_FAMILY_WORDS - 1):
        shingle_hashes[1:] = word_hashes[1:] + splitmix64(shingle_hashes[:-1]) * (
            word_to_text[1:] == word_to_text[:-1]
        )
    minhashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(minhashes, word_to_text, splitmix64(shingle_hashes).view(np.int64))
    return pa.array(minhashes)
