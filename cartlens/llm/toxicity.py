"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

See McMahan et al., "Ad click prediction: a view from the trenches" (2013). Each feature has its own learning rate,
and the L1 penalty keeps uninformative weights at exactly zero. Only non-zero weights are broadcast to the executors,
so the hash space can be large enough that even very long texts rarely collide with a weighted feature.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartlens.llm.tables import sample_labelled_texts
from cartlens.llm.text import (
    GOLDEN,
    Parts,
    sizes_to_offsets,
    hash_strings,
    hash_integers,
    with_text_columns,
)

# Prefix lengths used as stems. A word gets one stem for each length up to its own.
STEM_LETTERS = (4, 6, 8)
# The distance between the two words of a pair: 1 for a bigram, more for a skip-gram.
PAIR_DISTANCES = (1, 2)
# Initial log-odds for training: a base rate of about 5%.
PRIOR_LOG_ODDS = -3.0


def _to_even_hashes(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32) & ~np.uint32(1)


def hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and even 32-bit hashes for words, their stems, and word pairs at each distance.

    Words are lowercased and stripped of surrounding punctuation. Stems let inflected forms share a weight.
    """
    words = Parts.words(texts)
    cleaned = pc.utf8_trim(pc.utf8_lower(words.distinct), string.punctuation)
    hashes = hash_strings(cleaned)[words.ids]
    lengths = pc.utf8_length(cleaned).to_numpy()[words.ids]
    yield words.owners, _to_even_hashes(hashes)
    for n_letters in STEM_LETTERS:
        stems = pc.utf8_slice_codeunits(cleaned, 0, n_letters).dictionary_encode()
        has_stem = lengths >= n_letters
        stem_hashes = _to_even_hashes(hash_integers(hash_strings(stems.dictionary)))[
            stems.indices.to_numpy()
        ]
        yield words.owners[has_stem], stem_hashes[words.ids[has_stem]]
    for distance in PAIR_DISTANCES:
        is_same_text = words.owners[distance:] == words.owners[:-distance]
        pair_hashes = hash_integers(
            hashes[:-distance] * GOLDEN + hashes[distance:] + np.uint64(distance)
        )
        yield words.owners[distance:][is_same_text], _to_even_hashes(
            pair_hashes[is_same_text]
        )


def _features(
    ngrams: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted text indices and features: each distinct n-gram hash, plus ``hash + 1`` if the text repeats it."""
    keys = np.sort(
        np.concatenate([text_indices << 32 | hashes for text_indices, hashes in ngrams])
    )
    keys[1:] |= keys[1:] == keys[:-1]
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> 32, keys.astype(np.uint32)


def feature_sets(texts: pa.Array) -> list[pa.Array]:
    """Return the distinct features of each text."""
    text_indices, features = _features(hash_ngrams(texts))
    offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return [pa.ListArray.from_arrays(offsets.astype(np.int32), features.view(np.int32))]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer. The per-feature learning rate is ``alpha / (beta + norm of past gradients)``."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0
    epochs: int = 6

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Return the closed-form weights, which are zero until the adjusted gradient sum ``|z|`` exceeds ``l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )

    def learn(
        self, examples: Sequence[np.ndarray], labels: Sequence[int], values: np.ndarray
    ) -> np.ndarray:
        """Fit the weights with one update per example per epoch. Feature ``i`` has value ``values[i]`` when present."""
        z, sqrt_n = np.zeros((2, len(values)))
        for _ in range(self.epochs):
            for indices, label in zip(examples, labels):
                x = values[indices]
                old_z = z[indices]
                old_sqrt_n = sqrt_n[indices]
                weights = self.weights(old_z, old_sqrt_n)
                gradient = (_sigmoid(PRIOR_LOG_ODDS + weights @ x) - label) * x
                sqrt_n[indices] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
                z[indices] = (
                    old_z + gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
                )
        return self.weights(z, sqrt_n)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: the features with non-zero weight, their log-odds weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the probability that each text is toxic. N-gram counts are capped at two."""
        model_hashes = pa.array(_to_even_hashes(self.features))
        matches = []
        for text_indices, hashes in hash_ngrams(texts):
            match_indices = np.flatnonzero(pc.is_in(pa.array(hashes), model_hashes))
            matches.append((text_indices[match_indices], hashes[match_indices]))
        text_indices, features = _features(matches)
        weights = np.append(self.weights, 0)[
            pd.Index(self.features).get_indexer(features)
        ]
        return [
            _sigmoid(self.intercept + np.bincount(text_indices, weights, len(texts)))
        ]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    learner: Ftrl = Ftrl(),
    max_rows: int = 8000,
    max_bytes: int = 24 << 20,
    seed: int = 42,
) -> ToxicityModel:
    """Train on labelled texts, up to ``max_rows`` and ``max_bytes`` in total. With none, the model predicts the prior.

    A feature's value is its inverse document frequency, so common words need more evidence to get a weight.
    Features that occur in only one example are dropped, since they could only overfit it.
    """
    sample_df = sample_labelled_texts(
        documents, labels, label, max_rows, max_bytes, seed
    )
    table = (
        with_text_columns(sample_df, feature_sets, "features array<int>")
        .drop("text")
        .toArrow()
    )
    order = np.argsort(table["draw"].to_numpy())
    row_features = [
        table["features"][row].values.to_numpy().view(np.uint32) for row in order
    ]
    occurrences = np.concatenate([np.empty(0, np.uint32), *row_features])
    occurrences.sort()
    features, n_repeats = np.unique(
        occurrences[1:][occurrences[1:] == occurrences[:-1]], return_counts=True
    )
    idf = 1 - np.log1p(n_repeats) / np.log(len(row_features) + 2)

    # The intercept takes the index after the last feature and is present in every example.
    index = pd.Index(features)
    examples = [
        np.append(ids[ids >= 0], len(index)).astype(np.int32)
        for ids in map(index.get_indexer, row_features)
    ]
    weights = learner.learn(
        examples, table["label"].to_numpy()[order], np.append(idf, 1)
    )
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero], weights[nonzero] * idf[nonzero], PRIOR_LOG_ODDS + weights[-1]
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic. The capped training sample bounds the broadcast size.

    Texts are never truncated and rows are scored independently, so duplicates get the same score. A null or empty
    text is scored on the intercept alone. Other columns pass through, but an existing ``score`` is overwritten.
    Empty input produces empty output.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(vars(model))
    return with_text_columns(
        documents,
        lambda texts: ToxicityModel(**broadcast.value).score(texts),
        "score double",
    )
