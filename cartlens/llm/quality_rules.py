"""Document quality filtering with two fixed rules and monotonic gradient-boosted trees over text statistics."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.boosting import GradientBoostingTrainer, Forest
from cartlens.llm.tables import sample_labelled_texts
from cartlens.llm.text import Parts, count_characters, hash_integers, with_text_columns
from cartlens.models.tasks import as_lists

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Model features and their constraints on the score: -1 is non-increasing, 1 is non-decreasing, 0 is unconstrained.
MONOTONE_CONSTRAINTS = {
    "n_words": 1,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "capital_word_share": -1,
    "exclamation_share": -1,
    "digit_share": -1,
    "distinct_word_share": 1,
    "short_word_share": 0,
    "mean_word_length": 0,
    "words_per_line": 0,
}


def _in_repeated_window(words: Parts) -> np.ndarray:
    """Return a mask of words covered by an n-gram repeated in the same text. N-grams are compared by 64-bit hash."""
    hashes, is_full_window = words.windows(
        hash_integers(np.arange(len(words.distinct))), WINDOW_WORDS
    )
    codes = (
        pa.array((hashes ^ hash_integers(~words.owners))[is_full_window])
        .dictionary_encode()
        .indices.to_numpy()
    )
    starts = np.flatnonzero(is_full_window)[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(len(is_full_window), bool)
    for offset in range(WINDOW_WORDS):
        is_covered[starts + offset] = True
    return is_covered


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` and the features listed in ``MONOTONE_CONSTRAINTS`` for each text."""
    words = Parts.words(texts)
    lines = Parts.where(*Parts.lines(texts))
    lengths = pc.utf8_length(words.distinct).to_numpy()
    counts = {
        "n_words": words.count(),
        "word_chars": words.total(lengths),
        "n_symbols": words.total(count_characters(words.distinct, SYMBOLS)),
        "n_dup_lines": lines.count(lines.repeats()),
        "n_repeat_words": words.count(_in_repeated_window(words)),
    }
    n_words, n_chars, n_lines = np.maximum(
        [counts["n_words"], counts["word_chars"], lines.count()], 1
    )
    return counts | {
        "symbol_share": counts["n_symbols"] / n_chars,
        "dup_line_share": counts["n_dup_lines"] / n_lines,
        "repeat_word_share": counts["n_repeat_words"] / n_words,
        "capital_word_share": words.total(pc.utf8_is_upper(words.distinct)) / n_words,
        "exclamation_share": words.total(count_characters(words.distinct, "!"))
        / n_chars,
        "digit_share": words.total(count_characters(words.distinct, string.digits))
        / n_chars,
        "distinct_word_share": words.count(~words.repeats()) / n_words,
        "short_word_share": words.total(lengths <= 3) / n_words,
        "mean_word_length": counts["word_chars"] / n_words,
        "words_per_line": counts["n_words"] / n_lines,
    }


def _build_feature_matrix(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([stats[name] for name in MONOTONE_CONSTRAINTS])


def fit_rules(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    trends: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    boosting: GradientBoostingTrainer = GradientBoostingTrainer(),
    max_rows: int = 10_000,
    max_bytes: int = 64 << 20,
    seed: int = 42,
) -> Forest:
    """Fit the quality model on a sample of labelled texts, limited to ``max_rows`` rows and ``max_bytes`` in total.

    ``trends`` maps features to monotone constraints; omitted features are unconstrained. With no training examples,
    every score is 0.5.
    """
    sample_df = sample_labelled_texts(
        documents, labels, label, max_rows, max_bytes, seed
    )
    features_df = with_text_columns(
        sample_df,
        lambda texts: [as_lists(_build_feature_matrix(compute_text_statistics(texts)))],
        "cells array<double>",
    )
    examples = sorted(features_df.drop("text").collect())
    feature_matrix = np.reshape(
        [row.cells for row in examples], (-1, len(MONOTONE_CONSTRAINTS))
    )
    constraints = np.array([trends.get(name, 0) for name in MONOTONE_CONSTRAINTS])
    return boosting.fit(
        feature_matrix, np.array([row.label for row in examples]), constraints
    )


def apply_rules(
    documents: DataFrame,
    forest: Forest,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, the model ``score``, ``base_failed`` (too short or too repetitive) and ``kept``.

    ``word_chars`` counts code points in words, ``n_symbols`` counts those in ``SYMBOLS``, ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated 5-gram.
    Rows are processed independently and without truncation, so duplicates get identical results. Null or empty text
    has no words and fails; ``min_score`` is inclusive. Existing columns are preserved unless an output column has
    the same name. Empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        stats = compute_text_statistics(texts)
        return [
            *(stats[name] for name in COUNT_COLUMNS),
            forest.chance(_build_feature_matrix(stats)),
        ]

    scored_df = with_text_columns(
        documents,
        score_batch,
        ", ".join([*(f"{name} bigint" for name in COUNT_COLUMNS), "score double"]),
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return scored_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= min_score),
        }
    )
