"""Term weights for binary classification, estimated as log-odds under a Dirichlet prior."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.llm.arrays import Batches, run_bounds
from tripsieve.llm.texts import ALPHANUMERIC, WordBatch, text_shards
from tripsieve.runtime import checkpoint

# Log-odds are stored as integer thousandths so that sums are exact and order-independent.
LOG_ODDS_SCALE = 1000
# Number of cross-validation folds. Examples are assigned to folds by ``family``.
N_FOLDS = 5

_STEM_CHARS = 5
# A second occurrence of a term adds evidence, but a higher cap would let a single text dominate.
_MAX_TERM_COUNT_PER_TEXT = 2


@dataclass(frozen=True)
class Lexicon:
    """Log-odds weights for discriminative words and prefix stems (``stem*``)."""

    log_odds: dict[str, int]

    def weigh(self, words: WordBatch) -> np.ndarray:
        """Score each word as its log-odds plus its stem's, so that rare forms are covered too."""

        def score_token(token: bytes) -> int:
            word = _fold_case(token)
            return self.log_odds.get(word, 0) + self.log_odds.get(_stem(word), 0)

        return words.map(score_token)


def learn_lexicons(
    examples: DataFrame, prior: float, shrinkage: float, max_terms: int
) -> tuple[Lexicon, list[Lexicon]]:
    """Fit one lexicon on all examples, and one per fold with that fold held out.

    Each term is counted at most twice per text. The prior adds ``prior`` pseudocounts, split
    between the labels in proportion to their total term counts. The log-odds are then shrunk
    towards 0 by ``shrinkage`` standard errors. Each lexicon is limited to the top ``max_terms``
    terms, ranked by absolute log-odds times frequency.
    """
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, cell long, times long"
    )
    cell_sums = (
        F.expr(f"sum(if(cell = {cell}, times, 0))") for cell in range(2 * N_FOLDS)
    )
    term_counts = checkpoint(
        partial_counts.groupBy("term").agg(F.array(*cell_sums).alias("seen"))
    )
    cell_counts = [F.col("seen")[cell] for cell in range(2 * N_FOLDS)]
    cell_totals = term_counts.select(
        *(F.coalesce(F.sum(cell), F.lit(0)) for cell in cell_counts)
    ).first()

    def estimate_log_odds(held_out_fold: int | None) -> Column:
        train_cells = [
            [label * N_FOLDS + n for n in range(N_FOLDS) if n != held_out_fold]
            for label in (0, 1)
        ]
        label_counts = [
            sum(cell_counts[cell] for cell in cells) for cells in train_cells
        ]
        label_totals = [
            sum(cell_totals[cell] for cell in cells) + 1 for cells in train_cells
        ]
        return _shrunk_log_odds(
            label_counts,
            [total / sum(label_totals) for total in label_totals],
            prior,
            shrinkage,
        )

    estimates = [estimate_log_odds(fold) for fold in (None, *range(N_FOLDS))]
    max_abs_log_odds = F.array_max(F.transform("log_odds", lambda x: F.abs(x)))
    terms = term_counts.select(
        "term", sum(cell_counts).alias("times"), F.array(*estimates).alias("log_odds")
    )
    ranked_terms = terms.filter(max_abs_log_odds > 0).orderBy(
        F.desc(max_abs_log_odds * F.col("times")), "term"
    )
    rows = ranked_terms.limit(max_terms).collect()
    full_lexicon, *fold_lexicons = (
        Lexicon({row.term: row.log_odds[n] for row in rows if row.log_odds[n]})
        for n in range(len(estimates))
    )
    return full_lexicon, fold_lexicons


def _shrunk_log_odds(
    label_counts: list[Column],
    label_shares: list[float],
    prior: float,
    shrinkage: float,
) -> Column:
    neg_count, pos_count = (
        count + prior * share for count, share in zip(label_counts, label_shares)
    )
    log_odds = F.log(pos_count / label_shares[1]) - F.log(neg_count / label_shares[0])
    magnitude = F.greatest(
        F.abs(log_odds) - shrinkage * F.sqrt(1 / pos_count + 1 / neg_count), F.lit(0.0)
    )
    return F.round(F.signum(log_odds) * magnitude * LOG_ODDS_SCALE).cast("int")


def _fold_case(token: bytes) -> str:
    return token.decode(errors="replace").lower()


def _stem(word: str) -> str:
    return word[:_STEM_CHARS] + "*"


def _count_terms(batches: Batches) -> Batches:
    """Count word and stem occurrences, capped per text, in each (label, fold) cell."""
    for batch in batches:
        cells = (
            batch["label"].to_numpy() * N_FOLDS + batch["family"].to_numpy() % N_FOLDS
        )
        for rows, texts in text_shards(batch["text"]):
            words = texts.words(ALPHANUMERIC)
            tokens = words.spellings.dictionary_encode()
            lowercased = [_fold_case(token) for token in tokens.dictionary.to_pylist()]
            for term_strings in (lowercased, [_stem(word) for word in lowercased]):
                terms = pa.array(term_strings, pa.string()).dictionary_encode()
                term_ids = (
                    terms.indices.take(tokens.indices).to_numpy().astype(np.int64)
                )
                term_text_keys = np.sort(term_ids * len(texts) + words.owner)
                bounds = run_bounds(term_text_keys)
                capped_idx = np.repeat(
                    bounds[:-1], np.minimum(np.diff(bounds), _MAX_TERM_COUNT_PER_TEXT)
                )
                term_idx, text_idx = np.divmod(term_text_keys[capped_idx], len(texts))
                counts = np.bincount(term_idx * 2 * N_FOLDS + cells[rows][text_idx])
                term_idx, cell_idx = np.divmod(np.flatnonzero(counts), 2 * N_FOLDS)
                key_columns = {
                    "term": terms.dictionary.take(term_idx),
                    "cell": cell_idx,
                }
                yield pa.record_batch(key_columns | {"times": counts[counts > 0]})
