from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from cartlens.llm.line_quality import (
    LineSequences,
    filter_by_quality,
    fit_line_model,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    create_documents_and_labels,
    prose,
    split_words,
)


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (prose(30 + i, i), 1) if i % 3 else (junk(30 + i, i), 0) for i in range(200)
    ]
    return fit_line_model(*create_documents_and_labels(spark, examples, "quality"))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    doc_indices = np.array([0, 0, 0, 0, 0, 2, 3, 3, 3])
    sequences = LineSequences(rng.normal(size=(9, 2)), doc_indices)
    weights = rng.normal(size=7)
    same_doc, (current_scores, prev_scores, next_scores) = (
        doc_indices[1:] == doc_indices[:-1],
        weights[:-1].reshape(3, 2) @ sequences.features.T,
    )
    emissions = (
        current_scores
        + np.append(0, prev_scores[:-1] * same_doc)
        + np.append(next_scores[1:] * same_doc, 0)
    )
    labellings = np.array(list(product((0, 1), repeat=9)))
    same_label = labellings[:, 1:] == labellings[:, :-1]
    potentials = np.exp(
        labellings @ emissions + weights[-1] * (same_label & same_doc).sum(1)
    )
    marginals, same_label_probs, log_partition = sequences.forward_backward(weights)
    assert_allclose(marginals, potentials @ labellings / potentials.sum())
    assert_allclose(same_label_probs, potentials @ same_label / potentials.sum())
    assert_allclose(log_partition, np.log(potentials.sum()))

    labels, steps = labellings[300], np.eye(7) / 1e6
    central_diffs = [
        sequences.loss(weights + step, labels)[0]
        - sequences.loss(weights - step, labels)[0]
        for step in steps
    ]
    assert_allclose(
        sequences.loss(weights, labels)[1], np.array(central_diffs) * 5e5, atol=1e-6
    )


def test_classifies_mixed_lines_and_scores_by_length_weighted_mean(model):
    lines = [
        prose(25, 1),
        prose(25, 2),
        "",
        junk(25, 3),
        junk(25, 4),
        prose(25, 5),
        prose(20, 6),
    ]
    (score,), (line_probs,) = model.judge(pa.array(["\n".join(lines)]))
    line_probs = line_probs.as_py()
    assert model.settled and [prob and prob > 0.5 for prob in line_probs] == [
        1,
        1,
        None,
        0,
        0,
        1,
        1,
    ]
    assert_allclose(
        score,
        np.average([prob or 0 for prob in line_probs], weights=list(map(len, lines))),
    )


def test_edge_case_rows_are_scored_independently(spark, model):
    rows = score_quality(
        documents(spark, EDGE_CASE_ROWS, "SCORE", "line_scores", "a.b"), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and len(rows[0]) == 5
    for row in rows:
        assert_allclose(row.score, model.judge(pa.array([row.text or ""]))[0][0])
        assert (
            0 <= row.score <= 1
            and (row.score > 0) == bool(split_words(row.text))
            and row["a.b"] == "a.b"
        )


def test_quality_filter_preserves_input_columns(spark, model):
    filtered_df = filter_by_quality(
        documents(spark, enumerate([prose(50, "a"), junk(50, "b"), None]), "score"),
        model,
    )
    assert filtered_df.collect() == [(0, prose(50, "a"), "score")]


def test_empty_training_set_yields_neutral_score(spark):
    model = fit_line_model(*create_documents_and_labels(spark, [], "quality"))
    assert (
        model.judge(pa.array(["a\nb"]))[0] == [0.5]
        and score_quality(documents(spark, []), model).collect() == []
    )
