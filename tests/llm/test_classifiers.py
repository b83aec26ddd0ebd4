"""Tests for the quality and toxicity classifiers, including their components and held-out F1."""

from __future__ import annotations

from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import corpus, kept_its_columns, prose
from tests.support import read_rows
from tripsieve.llm import queries
from tripsieve.llm.calibration import sigmoid
from tripsieve.llm.examples import sample_labelled_examples
from tripsieve.llm.lexicon import Lexicon
from tripsieve.llm.network import MLPClassifier
from tripsieve.llm.quality import fit_quality
from tripsieve.llm.segments import find_maximal_segments
from tripsieve.llm.texts import ALPHANUMERIC, TextBatch
from tripsieve.llm.toxicity import fit_toxicity
from tripsieve.sources.inputs import create_typed_df

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
# Nonsense words used as placeholders for toxic language.
TOXIC_TEXT = "grobnak zwerg GROBNAK flurp"
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, "  "),
    *((n, prose(1, 80)) for n in (None, -4, -4)),
]


def reference_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment (the shortest on ties), then recurse on both sides."""
    spans = [
        (a, b)
        for a, b in combinations(range(start, end + 1), 2)
        if sum(scores[a:b]) > 0
    ]
    if not spans:
        return []
    a, b = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    left = reference_segments(scores, start, a)
    right = reference_segments(scores, b, end)
    return [*left, (a, b, sum(scores[a:b])), *right]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-5, 5), max_size=20), st.lists(st.integers(-5, 5), max_size=20)
)
def test_finds_all_maximal_segments_per_sequence(seq_a, seq_b):
    scores = seq_a + seq_b
    sequence_ids = np.repeat([0, 1], [len(seq_a), len(seq_b)])
    actual = find_maximal_segments(np.array(scores, np.int64), sequence_ids)
    expected = reference_segments(scores, 0, len(seq_a)) + reference_segments(
        scores, len(seq_a), len(scores)
    )
    assert list(zip(actual.start, actual.end, actual.score)) == expected


def test_mlp_learns_nonlinear_boundary_and_calibrates_temperature():
    rng = np.random.default_rng(0)
    x_train, x_test = rng.normal(size=(2, 4000, 2))
    model = MLPClassifier.fit(x_train, x_train.prod(axis=1) > 0, np.ones(2), 16)
    assert (
        (model.probabilities(x_test) > 0.5) == (x_test.prod(axis=1) > 0)
    ).mean() > 0.95
    noisy_labels = rng.random(len(x_test)) < sigmoid(model.logits(x_test) / 4)
    assert model.calibrated(x_test, noisy_labels).temperature == pytest.approx(
        4, rel=0.15
    )


@pytest.mark.parametrize(
    "query, column, rare_label, least_f1",
    [(queries.quality_scores, 1, 0, 0.95), (queries.toxicity_scores, 2, 1, 0.9)],
)
def test_meets_f1_threshold_on_held_out_labels(
    spark, given_data, query, column, rare_label, least_f1
):
    sf_dir = given_data.removesuffix("sf0.01") + "sf0.1"
    labels = {row[0]: row[column] for row in read_rows(sf_dir, "labels")}
    rows = query(spark, sf_dir).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    assert len(rows) == 10_000 and all(0 <= row.score <= 1 for row in rows)
    held_out_rows = (row for row in rows if row.held_out and row.doc_id in labels)
    eval_rows = [
        (row.predicted, row.score, labels[row.doc_id]) for row in held_out_rows
    ]
    y_pred, scores, y_true = np.array(eval_rows).T
    predicted_rare = y_pred == rare_label
    actual_rare = y_true == rare_label
    assert (
        2
        * (predicted_rare & actual_rare).sum()
        / (predicted_rare.sum() + actual_rare.sum())
        >= least_f1
    )
    assert abs(scores.mean() - y_true.mean()) < 0.02
    assert (
        queries.load_training_labels(spark, sf_dir).filter(queries.held_out()).isEmpty()
    )


def test_example_sampling_respects_limit_and_deduplicates_texts(spark):
    rows = [(n, prose(0, 50)) for n in range(20)] + [
        (n, f"text {n}") for n in range(20, 24)
    ]
    labels = [(n, 1, 0) for n in range(22)] + [
        (21, 0, 0),
        (22, None, 0),
        (23, 7, 0),
        (None, 1, 0),
    ]
    input_dfs = corpus(spark, rows), create_typed_df(spark, labels, LABELS_SCHEMA)
    examples = sample_labelled_examples(*input_dfs, "quality", 99).collect()
    assert sorted(row.text for row in examples) == [prose(0, 50), "text 20"]
    assert sample_labelled_examples(*input_dfs, "quality", 1).count() == 1


def test_finds_all_toxic_passages_in_long_text(spark):
    rows = [
        (n, f"{prose(n, 50)} {TOXIC_TEXT * (n % 4 == 0)} {prose(-n, 50)}")
        for n in range(400)
    ]
    labels = create_typed_df(
        spark, [(n, 1, int(n % 4 == 0)) for n in range(-3, 400)], LABELS_SCHEMA
    )
    model = fit_toxicity(corpus(spark, rows + EDGE_CASE_ROWS), labels)
    clean_text = prose(1000, 100_000)
    test_rows = [
        (1, clean_text),
        (2, f"{clean_text} {TOXIC_TEXT} {clean_text} {TOXIC_TEXT}"),
        *EDGE_CASE_ROWS,
    ]
    scored = model.score(corpus(spark, test_rows, 1)).collect()
    assert [row.score > 0.5 for row in scored] == [False, True] + [False] * len(
        EDGE_CASE_ROWS
    )
    text_bytes = scored[1].text.encode()
    assert [
        text_bytes[span.start : span.end].decode() for span in scored[1].passages
    ] == [TOXIC_TEXT] * 2
    assert all(map(kept_its_columns, scored))


def test_lexicon_learns_from_few_documents_but_not_from_repeats_in_one(spark):
    rows = [(n, prose(n, 100)) for n in range(4, 60)]
    rows += [
        (n, " ".join(f"{prose(n + k, 30)} {TOXIC_TEXT}" for k in (100, 200)))
        for n in range(4)
    ]
    rows[-1] = (3, rows[-1][1] + " teapot" * 500)
    labels = create_typed_df(
        spark, [(n, 1, int(n < 4)) for n in range(60)], LABELS_SCHEMA
    )
    log_odds = fit_toxicity(corpus(spark, rows), labels).lexicon.log_odds
    assert log_odds["zwerg"] > 5 * log_odds.get("teapot", 0) >= 0


def test_rare_word_form_weight_is_at_least_stem_weight():
    lexicon = Lexicon({"grobn*": 2000, "grobnaks": 100})
    words = TextBatch.of(pa.array(["Grobnaks grobnaked other"])).words(ALPHANUMERIC)
    assert lexicon.weigh(words).tolist() == [2100, 2000, 0]


def test_quality_score_depends_only_on_full_text(spark):
    rows = [
        (n, prose(n, 80) if n % 3 else prose(n, 80).replace(" ", "$$ "))
        for n in range(150)
    ]
    labels = create_typed_df(
        spark, [(n, int(n % 3 > 0), 0) for n in range(150)], LABELS_SCHEMA
    )
    model = fit_quality(corpus(spark, rows + EDGE_CASE_ROWS), labels)
    noisy_text = prose(7, 2000) + prose(8, 80_000).replace(" ", "$$ ")
    scored = model.score(corpus(spark, [*EDGE_CASE_ROWS, (1, noisy_text)])).collect()
    scores = [row.score for row in scored]
    assert len(set(scores[:3])) == len(set(scores[3:6])) == 1 and 0 <= scores[0] <= 1
    assert scores[3] > 0.7 and scores[6] < 0.3 and all(map(kept_its_columns, scored))


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_scores_default_to_half_without_training_data(spark, fit):
    model = fit(corpus(spark, []), create_typed_df(spark, [], LABELS_SCHEMA))
    assert model.score(corpus(spark, [])).collect() == []
    assert {
        row.score for row in model.score(corpus(spark, EDGE_CASE_ROWS)).collect()
    } == {0.5}
