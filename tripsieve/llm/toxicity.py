"""Detect toxic passages as maximum-scoring segments of word log-odds.

Averaging over a long text dilutes a single toxic paragraph, while the maximum segment score grows
with text length. Instead, every maximal segment is found and tested against the score distribution
of clean text of the same length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.llm.arrays import Batches, to_list_array, to_struct_array
from tripsieve.llm.calibration import fit_logistic
from tripsieve.llm.documents import unique_column_name
from tripsieve.llm.examples import sample_labelled_examples
from tripsieve.llm.lexicon import N_FOLDS, LOG_ODDS_SCALE, Lexicon, learn_lexicons
from tripsieve.llm.segments import find_maximal_segments
from tripsieve.llm.shipping import broadcast_value
from tripsieve.llm.texts import ALPHANUMERIC, TextBatch, map_texts, text_shards
from tripsieve.runtime import checkpoint

# Per-word penalty, so that non-toxic text lowers the running score and ends a segment.
_WORD_COST = 0.02
# The extreme-value distribution models the segments that score above this threshold.
_TAIL_LEVEL = 0.25
_SCAN = "struct<words: long, peaks: array<struct<start: long, end: long, log_odds: double>>>"


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of segment scores in clean text (Karlin and Altschul, 1990).

    Segments exceed the tail threshold ``rate`` times per word, and the excess is exponential with
    mean ``mean_excess``. A text's maximum segment score then follows a Gumbel distribution.
    """

    rate: float
    mean_excess: float

    @classmethod
    def fit(cls, clean_scans: DataFrame) -> ExtremeValueLaw:
        """Fit by maximum likelihood, with a pseudocount of one in case there are no segments."""
        excess = _total(
            F.transform("scan.peaks", lambda peak: peak.log_odds - _TAIL_LEVEL)
        )
        sums = clean_scans.select(
            F.sum("scan.words"), F.sum(F.size("scan.peaks")), F.sum(excess)
        )
        n_words, n_peaks, excess = (round(total or 0, 6) + 1 for total in sums.first())
        return cls(n_peaks / n_words, excess / n_peaks)

    def passages(self, scan: Column) -> Column:
        """Add a ``p_value`` to each peak.

        This is the probability that a clean text of the same length has a peak at least as high.
        """

        def with_p_value(peak: Column) -> Column:
            tail_probability = F.exp((_TAIL_LEVEL - peak.log_odds) / self.mean_excess)
            p_value = -F.expm1(-self.rate * scan.words * tail_probability)
            return peak.withField("p_value", F.greatest(p_value, F.lit(1e-300)))

        return F.transform(scan.peaks, with_p_value)

    def evidence(self, scan: Column) -> Column:
        """Return ``log1p`` of the summed negative log p-values of a text's passages."""
        return F.log1p(
            _total(F.transform(self.passages(scan), lambda peak: -F.log(peak.p_value)))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a null distribution of segment scores, and logistic calibration coefficients."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float

    def score(self, documents: DataFrame, significance: float = 0.01) -> DataFrame:
        """Add ``score``, the probability of label 1, and the significant ``passages``.

        Each passage has ``start`` and ``end`` offsets in UTF-8 bytes, ``log_odds`` and a
        ``p_value``. Scoring uses the full text and no other column. Null and empty texts get no
        passages and the zero-evidence score. Ids may be null or duplicated, and other columns are
        preserved.
        """
        lexicon = broadcast_value(documents.sparkSession, self.lexicon)
        scan_col = unique_column_name(documents, "_scan")
        scanned = documents.withColumn(
            scan_col, map_texts(lambda t: _scan(lexicon.value, t), _SCAN)
        )
        logit = self.intercept + self.slope * self.law.evidence(F.col(scan_col))
        passages = F.filter(
            self.law.passages(F.col(scan_col)),
            lambda peak: peak.p_value <= significance,
        )
        output_columns = {"score": 1 / (1 + F.exp(-logit)), "passages": passages}
        return scanned.withColumns(output_columns).drop(scan_col)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    column: str = "toxic",
    max_examples: int = 50_000,
    max_terms: int = 100_000,
    prior: float = 2.0,
    caution: float = 3.0,
) -> ToxicityModel:
    """Fit a toxicity model on a sample of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 ``column``; null and conflicting labels are ignored. See
    ``learn_lexicons`` for the other parameters. For calibration, each example is scanned with an
    out-of-fold lexicon. If there are no labels, every score is 0.5.
    """
    examples = sample_labelled_examples(documents, labels, column, max_examples)
    lexicon, fold_lexicons = learn_lexicons(examples, prior, caution, max_terms)
    broadcast_lexicons = broadcast_value(documents.sparkSession, fold_lexicons)
    scan_folds = partial(_scan_folds, broadcast_lexicons)
    scans = checkpoint(examples.mapInArrow(scan_folds, f"label int, scan {_SCAN}"))
    null_distribution = ExtremeValueLaw.fit(scans.filter("label = 0"))

    sample = scans.select(
        null_distribution.evidence(F.col("scan")).alias("evidence"), "label"
    ).toArrow()
    sample = sample.sort_by([("evidence", "ascending"), ("label", "ascending")])
    features = np.column_stack([np.ones(len(sample)), sample["evidence"].to_numpy()])
    intercept, slope = fit_logistic(features, sample["label"].to_numpy()).tolist()
    return ToxicityModel(lexicon, null_distribution, intercept, max(slope, 0.0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _scan(lexicon: Lexicon, texts: TextBatch) -> pa.Array:
    words = texts.words(ALPHANUMERIC)
    segments = find_maximal_segments(
        lexicon.weigh(words) - round(_WORD_COST * LOG_ODDS_SCALE), words.owner
    )
    text_idx, start, end, score = (
        field[segments.score > _TAIL_LEVEL * LOG_ODDS_SCALE] for field in segments
    )
    text_start = texts.offsets[text_idx]
    start = words.starts[start] - text_start
    end = words.ends[end - 1] - text_start
    peaks = to_struct_array(start=start, end=end, log_odds=score / LOG_ODDS_SCALE)
    return to_struct_array(
        words=words.counts, peaks=to_list_array(peaks, text_idx, len(texts))
    )


def _scan_folds(lexicons: Broadcast[list[Lexicon]], batches: Batches) -> Batches:
    for batch in batches:
        for fold, lexicon in enumerate(lexicons.value):
            holdout = batch.filter(batch["family"].to_numpy() % N_FOLDS == fold)
            for rows, texts in text_shards(holdout["text"]):
                yield pa.record_batch(
                    {"label": holdout["label"][rows], "scan": _scan(lexicon, texts)}
                )
