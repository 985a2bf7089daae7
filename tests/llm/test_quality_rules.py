import random
from collections import Counter

import numpy as np
from numpy.testing import assert_allclose

from cartlens.llm.boosting import GradientBoostingTrainer
from cartlens.llm.quality_rules import COUNT_COLUMNS, apply_rules, fit_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    create_documents_and_labels,
    prose,
    split_words,
    words,
)
from tests.support import assert_rows


def reference_quality_counts(text: str | None) -> tuple:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        tokens
    ) < 10 or 5 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    forest = fit_rules(*create_documents_and_labels(spark, [], "quality"))
    # Exactly 20% of the first text is repeated, which passes; the second is one word shorter and fails.
    boundary_texts = [
        " ".join(words(5, 0) * 2 + words(n_filler_words, 1))
        for n_filler_words in (40, 39)
    ]
    random_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "\n", "é|"], k=rng.randrange(90)))
        for _ in range(300)
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(boundary_texts + random_texts, 100))
    result_df = apply_rules(documents(spark, rows, "n_words", "kept", "score"), forest)
    expected = [
        (
            doc_id,
            *reference_quality_counts(text),
            not reference_quality_counts(text)[-1],
        )
        for doc_id, text in rows
    ]
    assert_rows(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept"), expected
    )
    assert [reference_quality_counts(text)[-1] for text in boundary_texts] == [
        False,
        True,
    ]
    assert apply_rules(documents(spark, []), forest).collect() == []


def test_model_rejects_low_quality_text_that_passes_base_rules(spark):
    examples = [
        (prose(30 + i, i), 1) if i % 3 else (junk(30 + i, i), 0) for i in range(90)
    ]
    docs_df = documents(
        spark, enumerate([prose(70, "a"), junk(70, "b"), prose(9, "c")])
    )
    result_df = apply_rules(
        docs_df, fit_rules(*create_documents_and_labels(spark, examples, "quality"))
    )
    assert_rows(
        result_df.select("doc_id", "base_failed", "kept"),
        [(0, False, True), (1, False, False), (2, True, False)],
    )


def test_monotonicity_is_enforced_only_for_constrained_features():
    rng = np.random.default_rng(0)
    train_rows = rng.random((3000, 3))
    test_rows = rng.random((50, 3))
    labels = (
        np.sin(9 * train_rows).sum(1)
        + train_rows[:, 0]
        - train_rows[:, 1]
        + rng.normal(0, 0.3, 3000)
        > 0
    )

    def compute_prediction_deltas(constraints, feature):
        forest = GradientBoostingTrainer(depth=4).fit(
            train_rows, labels, np.array(constraints)
        )
        return np.diff(
            [
                forest.chance(np.where(np.arange(3) == feature, x, test_rows))
                for x in np.linspace(0, 1)
            ],
            axis=0,
        )

    increasing, decreasing, unconstrained = (
        compute_prediction_deltas([1, -1, 0], feature) for feature in range(3)
    )
    assert (
        increasing.min() >= -1e-12
        and increasing.max() > 0
        and decreasing.max() <= 1e-12
        and decreasing.min() < 0
    )
    assert (
        unconstrained.min() < 0 < unconstrained.max()
        and compute_prediction_deltas([0, 0, 0], 0).min() < 0
    )


def test_vectorized_scoring_matches_tree_traversal():
    rows = np.random.default_rng(1).random((600, 2))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)
    forest = GradientBoostingTrainer().fit(rows[:500], labels[:500], np.zeros(2, int))

    def traverse_tree(row, node):
        while forest.left[node] != node:
            node = (
                forest.right[node]
                if row[forest.feature[node]] > forest.threshold[node]
                else forest.left[node]
            )
        return forest.value[node]

    log_odds = np.array(
        [sum(traverse_tree(row, root) for root in forest.roots) for row in rows[500:]]
    )
    assert_allclose(forest.chance(rows[500:]), 1 / (1 + np.exp(-log_odds)))
    assert ((log_odds > 0) == labels[500:]).mean() >= 0.95
