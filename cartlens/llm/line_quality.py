"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad.

The score of a label sequence is a weighted sum of the features of each good line and its adjacent lines, plus a
transition weight for each adjacent pair with the same label. Forward-backward gives each line's marginal probability
of being good, and document quality is the mean of these probabilities, weighted by line length.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartlens.llm.tables import sample_labelled_texts
from cartlens.llm.text import (
    Parts,
    sizes_to_offsets,
    count_characters,
    make_temp_column_name,
    with_text_columns,
)

N_FEATURES = 20
_PROSE_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = "".join(
    char for char in string.punctuation if char not in _PROSE_PUNCTUATION
)
_MAX_LOG_ODDS = 100.0


def extract_line_features(lines: Parts) -> np.ndarray:
    """Return ``N_FEATURES`` features per line. They are structural rather than lexical, so they are language-agnostic."""
    words = Parts.words(lines.distinct)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    n_words = np.maximum(words.count(), 1)
    n_chars = np.maximum(words.total(lengths), 1)
    symbol_counts = count_characters(words.distinct, _SYMBOLS)
    is_consecutive_repeat = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    ratios = [
        words.total(symbol_counts) / n_chars,
        words.total(symbol_counts > 0) / n_words,
        words.total(np.asarray(pc.utf8_is_upper(words.distinct)) & (lengths > 2))
        / n_words,
        words.count(words.repeats()) / n_words,
        words.count(is_consecutive_repeat) / n_words,
        words.total(lengths <= 3) / n_words,
        words.total(count_characters(words.distinct, _PROSE_PUNCTUATION) > 0) / n_words,
    ]
    log_length = np.log(np.minimum(n_words, 200)) / 4
    other_features = [
        log_length,
        np.minimum(n_chars / n_words, 20) / 10,
        words.total(count_characters(words.distinct, string.digits)) / n_chars,
        np.asarray(pc.match_substring_regex(lines.distinct, r"[.?!][\"')]?\s*$")),
        np.ones(words.n_texts),
    ]
    # Add length interaction terms, since a ratio is stronger evidence in a longer line.
    distinct_line_features = np.column_stack(
        [*ratios, *(ratio * log_length for ratio in ratios), *other_features]
    ).astype(np.float32)
    return np.column_stack([distinct_line_features[lines.ids], lines.repeats()])


def _compute_forward_messages(
    odds: np.ndarray, transitions: np.ndarray, max_length: int
) -> np.ndarray:
    """Compute the forward messages: the odds that each line is good, given only the preceding lines.

    Each recursion step is a 2 x 2 matrix, so a parallel prefix product yields all messages at once. A transition
    potential of 1 propagates no information, which keeps documents independent.
    """
    step_matrices = np.array(
        [[transitions * odds[:-1], np.ones_like(transitions)], [odds[:-1], transitions]]
    )
    stride = 1
    while stride < max_length:
        later = step_matrices[:, :, stride:]
        earlier = step_matrices[:, :, :-stride]
        product = later[:, :1] * earlier[0] + later[:, 1:] * earlier[1]
        step_matrices[:, :, stride:] = product / product.sum((0, 1))
        stride *= 2
    return np.concatenate(
        [np.ones(min(len(odds), 1)), step_matrices[0].sum(0) / step_matrices[1].sum(0)]
    )


@dataclass(frozen=True)
class LineSequences:
    """Ordered line features, with the index of the sequence each line belongs to."""

    features: np.ndarray
    owners: np.ndarray

    @property
    def linked(self) -> np.ndarray:
        """Boolean mask of the adjacent line pairs that belong to the same sequence."""
        return self.owners[1:] == self.owners[:-1]

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Compute each line's emission score for the good label from its own and its neighbours' features."""
        emissions, previous_scores, next_scores = (
            weights[:-1].reshape(3, -1) @ self.features.T
        )
        emissions[1:] += previous_scores[:-1] * self.linked
        emissions[:-1] += next_scores[1:] * self.linked
        return np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)

    def forward_backward(
        self, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return P(good) per line, P(same label) per adjacent pair, and the log partition function."""
        odds = np.exp(self.evidence(weights))
        transitions = np.exp(np.clip(weights[-1], -30, 30) * self.linked)
        max_length = np.bincount(self.owners).max(initial=0)
        forward = odds * _compute_forward_messages(odds, transitions, max_length)
        backward = (
            odds
            * _compute_forward_messages(odds[::-1], transitions[::-1], max_length)[::-1]
        )
        marginal_odds = forward * backward / odds
        same_label_mass = transitions * (forward[:-1] * backward[1:] + 1)
        log_partition = (
            np.log(forward[:-1] + transitions).sum() + np.log1p(forward[-1:]).sum()
        )
        return (
            marginal_odds / (1 + marginal_odds),
            same_label_mass / (same_label_mass + forward[:-1] + backward[1:]),
            log_partition,
        )

    def loss(self, weights: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of the line labels and its gradient."""
        good_probs, same_label_probs, log_partition = self.forward_backward(weights)
        errors = good_probs - labels
        same_sequence = self.linked
        same_label = labels[1:] == labels[:-1]
        gradients = [
            errors @ self.features,
            (errors[1:] * same_sequence) @ self.features[:-1],
            (errors[:-1] * same_sequence) @ self.features[1:],
            [(same_label_probs - same_label) @ same_sequence],
        ]
        score = (
            self.evidence(weights) @ labels
            + weights[-1] * (same_label & same_sequence).sum()
        )
        return log_partition - score, np.concatenate(gradients)


def _minimise_bfgs(
    loss_fn: Callable, n_weights: int, ridge: float, max_steps: int
) -> tuple[np.ndarray, bool]:
    """Minimise an L2-regularised loss with BFGS. Return the weights and whether the optimiser converged."""

    def regularised_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_fn(weights)
        return loss + ridge * weights @ weights / 2, gradient + ridge * weights

    weights, inverse_hessian = np.zeros(n_weights), np.eye(n_weights) / 10
    loss, gradient = regularised_loss(weights)
    for _ in range(max_steps):
        step = -inverse_hessian @ gradient
        if -gradient @ step <= 1e-5 * (1 + loss):
            return weights, True
        step /= max(1, np.abs(step).max())
        while (trial := regularised_loss(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 4
        gradient_delta = trial[1] - gradient
        update_matrix = np.eye(n_weights) - np.outer(step, gradient_delta) / (
            step @ gradient_delta
        )
        inverse_hessian = update_matrix @ inverse_hessian @ update_matrix.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
        weights, (loss, gradient) = weights + step, trial
    return weights, False


@dataclass(frozen=True)
class LineModel:
    """A fitted line-quality CRF.

    ``weights`` holds the feature weights for the current, previous and next line, followed by the transition weight.
    ``settled`` is true if training converged.
    """

    weights: np.ndarray
    settled: bool = True

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the quality score and per-line probabilities of each text."""
        all_lines, has_words = Parts.lines(texts)
        lines = all_lines.where(has_words)
        good_probs = LineSequences(
            extract_line_features(lines), lines.owners
        ).forward_backward(self.weights)[0]
        lengths = pc.utf8_length(lines.distinct).to_numpy()[lines.ids]
        quality = np.bincount(
            lines.owners, good_probs * lengths, len(texts)
        ) / np.maximum(lines.count(lengths), 1)
        line_scores = np.zeros(len(has_words))
        line_scores[has_words] = good_probs
        offsets = sizes_to_offsets(all_lines.count()).astype(np.int32)
        return np.minimum(quality, 1), pa.ListArray.from_arrays(
            offsets, pa.array(line_scores, mask=~has_words)
        )


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 6000,
    max_bytes: int = 16 << 20,
    ridge: float = 1.0,
    max_steps: int = 300,
    seed: int = 42,
) -> LineModel:
    """Fit the CRF by conditional likelihood on a labelled sample capped at ``max_rows`` texts and ``max_bytes`` total.

    Lines inherit their document's label. Every fourth document is appended to the previous sequence so that the
    training data includes label transitions. With no training examples, every line gets probability 0.5.
    """

    def serialise_features(texts: pa.Array) -> list[list[bytes]]:
        lines = Parts.where(*Parts.lines(texts))
        return [
            [
                rows.tobytes()
                for rows in np.split(
                    extract_line_features(lines), np.cumsum(lines.count())[:-1]
                )
            ]
        ]

    sample = sample_labelled_texts(documents, labels, label, max_rows, max_bytes, seed)
    examples = sorted(
        with_text_columns(sample, serialise_features, "features binary")
        .drop("text")
        .collect()
    )
    features = np.frombuffer(
        b"".join(row.features for row in examples), np.float32
    ).reshape(-1, N_FEATURES)
    n_lines = np.array([len(row.features) // (4 * N_FEATURES) for row in examples], int)
    sequences = LineSequences(
        features.astype(np.float64),
        np.repeat(np.cumsum(np.arange(len(examples)) % 4 > 0), n_lines),
    )
    line_labels = np.repeat([row.label for row in examples], n_lines)
    return LineModel(
        *_minimise_bfgs(
            partial(sequences.loss, labels=line_labels),
            3 * N_FEATURES + 1,
            ridge,
            max_steps,
        )
    )


def score_quality(documents: DataFrame, model: LineModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``line_scores``, the probability that each line of ``text`` is good.

    Texts are never truncated and rows are scored independently, so duplicate rows get the same score. A line with no
    words has a null probability and zero weight; a text that is null or has no words scores 0. Other columns are
    preserved unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    return with_text_columns(
        documents, model.judge, "score double, line_scores array<double>"
    )


def filter_by_quality(
    documents: DataFrame, model: LineModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``min_score``, with all columns unchanged."""
    score_col = make_temp_column_name()
    scored = with_text_columns(
        documents, lambda texts: model.judge(texts)[:1], f"{score_col} double"
    )
    return scored.where(scored[score_col] >= min_score).drop(score_col)
