"""A quality classifier that feeds pooled random-indexing word vectors to a calibrated network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tripsieve.llm.arrays import lists_to_matrix, matrix_to_lists
from tripsieve.llm.examples import sample_labelled_examples
from tripsieve.llm.network import MLPClassifier
from tripsieve.llm.texts import TextBatch, map_texts
from tripsieve.llm.word_vectors import (
    POOLED_FEATURE_WEIGHTS,
    learn_word_vectors,
    pool_word_vectors,
)

# One in this many example families is held out from training to calibrate the temperature.
_CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network trained on them. Both have a fixed size and can be pickled."""

    word_vectors: np.ndarray
    network: MLPClassifier

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1 predicted from the full text alone.

        Null, empty and blank texts all get the same score as a text with no tokens. Ids may be null
        or duplicated, and other columns are preserved.
        """
        return documents.withColumn("score", self._probability(documents.sparkSession))

    def keep(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, leaving their columns unchanged."""
        return documents.filter(self._probability(documents.sparkSession) >= threshold)

    def _probability(self, spark: SparkSession) -> Column:
        vectors_bc = spark.sparkContext.broadcast(self.word_vectors)
        network = self.network

        def score_batch(texts: TextBatch) -> pa.Array:
            # Round away floating-point noise, which varies with the batch shape.
            return pa.array(
                network.probabilities(pool_word_vectors(vectors_bc.value, texts)).round(
                    9
                )
            )

        return map_texts(score_batch, "double")


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    column: str = "quality",
    max_examples: int = 20_000,
    hidden_units: int = 32,
) -> QualityModel:
    """Learn word vectors from all ``documents`` and train the network on the labelled ones.

    ``labels`` has ``doc_id`` and a 0/1 ``column``; null and conflicting labels are ignored. The
    network is fitted on a sample of at most ``max_examples`` examples, each taking about 2 kB of
    driver memory. If there are no labels, every score is 0.5.
    """
    word_vectors = learn_word_vectors(documents)
    vectors_bc = documents.sparkSession.sparkContext.broadcast(word_vectors)

    def extract_features(texts: TextBatch) -> pa.Array:
        return matrix_to_lists(
            pool_word_vectors(vectors_bc.value, texts).astype(np.float32)
        )

    examples = sample_labelled_examples(documents, labels, column, max_examples)
    features_df = examples.select(
        "family", "label", map_texts(extract_features, "array<float>").alias("pooled")
    )
    sample = features_df.toArrow().sort_by(
        [("family", "ascending"), ("label", "ascending")]
    )
    vectors_bc.unpersist()

    features = lists_to_matrix(sample["pooled"], len(POOLED_FEATURE_WEIGHTS)).astype(
        float
    )
    targets = sample["label"].to_numpy()
    is_holdout = sample["family"].to_numpy() % _CALIBRATION_SHARE == 0
    is_holdout &= set(targets[~is_holdout]) == set(targets)
    network = MLPClassifier.fit(
        features[~is_holdout],
        targets[~is_holdout],
        POOLED_FEATURE_WEIGHTS,
        hidden_units,
    )
    return QualityModel(
        word_vectors, network.calibrated(features[is_holdout], targets[is_holdout])
    )
