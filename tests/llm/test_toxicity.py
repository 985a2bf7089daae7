"""Tests for the toxicity classifier. All toxic terms in the test data are made-up words."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from cartlens.llm.toxicity import (
    PRIOR_LOG_ODDS,
    Ftrl,
    feature_sets,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_documents_and_labels,
    prose,
    words,
)


def _make_labelled_text(phrase_idx: int, seed: object) -> tuple[str, int]:
    """Return a text and its label. Phrases 0-2 are a toxic unigram, bigram and skip-gram; reversed pairs are non-toxic."""
    (filler,) = words(1, seed)
    phrases = [
        "Grumbo!",
        "snarf blick",
        f"wug {filler} dax",
        "blick snarf",
        f"dax {filler} wug",
        "",
        "",
        "",
    ]
    return f"{prose(25, (seed, 1))} {phrases[phrase_idx]} {prose(25, (seed, 2))}", int(
        phrase_idx < 3
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        *create_documents_and_labels(
            spark, [_make_labelled_text(i % 8, i) for i in range(800)], "toxic"
        )
    )


def test_ftrl_updates_match_per_coordinate_reference():
    rng = np.random.default_rng(0)
    learner = Ftrl(alpha=0.7, beta=1.5, l1=0.8, l2=0.2, epochs=2)
    examples = [rng.permutation(12)[:4] for _ in range(40)]
    labels = rng.integers(2, size=40)
    values = rng.random(12)
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        return (
            0
            if abs(z[i]) <= 0.8
            else -(z[i] - math.copysign(0.8, z[i]))
            / ((1.5 + math.sqrt(n[i])) / 0.7 + 0.2)
        )

    for active_features, label in list(zip(examples, labels)) * 2:
        error = (
            1
            / (
                1
                + math.exp(
                    -PRIOR_LOG_ODDS
                    - sum(compute_weight(i) * values[i] for i in active_features)
                )
            )
            - label
        )
        for i, gradient in zip(active_features, error * values[active_features]):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.7 * compute_weight(i)
            n[i] += gradient**2
    assert_allclose(
        learner.learn(examples, labels, values), [compute_weight(i) for i in range(12)]
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(model):
    texts, labels = zip(
        *(_make_labelled_text(i % 8, f"unseen {i}") for i in range(200))
    )
    assert ((model.score(pa.array(texts))[0] >= 0.3) == labels).all() and len(
        model.weights
    ) < 50


def test_detects_toxic_term_at_end_of_long_text(model):
    clean_score, toxic_score = model.score(
        pa.array([prose(30_000, "long"), prose(30_000, "long") + " grumbo"])
    )[0]
    assert clean_score < 0.3 <= toxic_score


def test_scoring_uses_same_features_as_training(model):
    texts = pa.array(
        [" ".join([_make_labelled_text(i % 8, i)[0]] * (i % 3)) for i in range(48)]
    )
    weights = dict(zip(model.features.view(np.int32).tolist(), model.weights))
    weight_sums = np.array(
        [
            sum(weights.get(feature, 0) for feature in features)
            for features in feature_sets(texts)[0].to_pylist()
        ]
    )
    assert_allclose(
        model.score(texts)[0], 1 / (1 + np.exp(-model.intercept - weight_sums))
    )


def test_learns_repeated_stem_toxicity_from_word_forms_seen_once(spark):
    def make_example(seed: int) -> tuple[str, int]:
        word_forms = [f"zwyx{suffix}" for suffix in words((0, 1, 1, 3)[seed % 4], seed)]
        return " ".join([prose(40, (seed, 1)), *word_forms]), int(len(word_forms) > 1)

    model = fit_toxicity(
        *create_documents_and_labels(
            spark, list(map(make_example, range(400))), "toxic"
        )
    )
    texts, labels = zip(*map(make_example, range(400, 600)))
    assert ((model.score(pa.array(texts))[0] >= 0.3) == labels).all()


def test_edge_case_rows_are_scored_independently(spark, model):
    rows = score_toxicity(
        documents(spark, EDGE_CASE_ROWS, "score", "features"), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.features for row in rows} == {
        "features"
    }
    assert [row.score for row in rows] == [
        model.score(pa.array([row.text or ""]))[0][0] for row in rows
    ]
    assert all(0 < row.score < 0.3 for row in rows)


def test_model_without_training_data_predicts_non_toxic(spark):
    model = fit_toxicity(*create_documents_and_labels(spark, [], "toxic"))
    assert (
        model.score(pa.array(["a b"]))[0] < 0.1
        and score_toxicity(documents(spark, []), model).collect() == []
    )
