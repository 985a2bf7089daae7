"""SetSketch with one-byte registers that merge by maximum and match at a rate close to the Jaccard similarity.

See Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog" (2021). Each element samples an exponential
value per register. A register stores the minimum of these values as a truncated logarithm in base ``BASE``.
"""

import numpy as np

from cartlens.llm.text import GOLDEN, hash_integers

# With these parameters, the 256 register values cover cardinalities from one to about a billion.
BASE, RATE = 1.125, 20.0
_POINTS_PER_STEP = 1 << 15


def sketch(
    elements: np.ndarray, set_ids: np.ndarray, n_sets: int, n_registers: int
) -> np.ndarray:
    """Build one row of registers per set from 64-bit elements and the index of the set each belongs to.

    Each element generates ascending values with exponential spacing and assigns each to a random register. It stops
    early once its values exceed every register minimum of its set, which takes one or two values in a large set.
    """
    minima = np.full((n_sets, n_registers), np.inf)
    seeds = hash_integers(elements)
    last_values = np.zeros(len(elements))
    while len(seeds):
        active_sets = np.flatnonzero(np.bincount(set_ids))
        n_points = -(
            -max(_POINTS_PER_STEP, len(active_sets) * n_registers // 2) // len(seeds)
        )
        n_points = min(n_points, 4 * n_registers)
        batch_size = max(1, _POINTS_PER_STEP // n_points)
        for start in range(0, len(seeds), batch_size):
            batch = slice(start, start + batch_size)
            bits = hash_integers(
                seeds[batch, None] + GOLDEN * np.arange(n_points, dtype=np.uint64)
            ).view("<u4")
            values = np.log((bits[:, 0::2] + 0.5) / 2**32) / -(RATE * n_registers)
            values[:, 0] += last_values[batch]
            last_values[batch] = values.cumsum(1, out=values)[:, -1]
            flat_indices = set_ids[batch, None] * n_registers + (
                bits[:, 1::2] * np.int64(n_registers) >> 32
            )
            np.minimum.at(minima.reshape(-1), flat_indices.ravel(), values.ravel())
        upper_bounds = np.zeros(n_sets)
        upper_bounds[active_sets] = minima[active_sets].max(1)
        active = np.flatnonzero(last_values < upper_bounds[set_ids])
        seeds = seeds[active] + GOLDEN * np.uint64([n_points])
        last_values = last_values[active]
        set_ids = set_ids[active]
    return np.clip(1 - np.log(minima) / np.log(BASE), 0, 255).astype(np.uint8)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def compute_outcome_probabilities(
    similarity: np.ndarray, left_fraction: np.ndarray
) -> np.ndarray:
    """Return the probabilities that a register is larger in the left sketch, larger in the right, or equal.

    ``left_fraction`` is the size of the left set divided by the sum of both set sizes.
    """
    right_fraction = 1 - left_fraction
    exclusive_fractions = np.array(
        [
            left_fraction - right_fraction * similarity,
            right_fraction - left_fraction * similarity,
        ]
    )
    p_larger = -np.log1p(-exclusive_fractions * (BASE - 1) / BASE) / np.log(BASE)
    return np.maximum([*p_larger, 1 - p_larger.sum(0)], 1e-300)


def compare_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the registers that are larger on the left, larger on the right, and equal for each pair of sketches."""
    n_left = (left > right).sum(1)
    n_right = (left < right).sum(1)
    return np.array([n_left, n_right, left.shape[1] - n_left - n_right])


def log_likelihood(
    similarity: np.ndarray, outcomes: np.ndarray, left_fraction: np.ndarray
) -> np.ndarray:
    """Compute the (concave) log-likelihood of a Jaccard similarity given the counts from ``compare_sketches``."""
    return (
        outcomes * np.log(compute_outcome_probabilities(similarity, left_fraction))
    ).sum(0)


def estimate_jaccard(
    outcomes: np.ndarray, left_fraction: np.ndarray, n_iterations: int = 10
) -> np.ndarray:
    """Find the maximum-likelihood Jaccard similarity by bisection, bounded above by the ratio of the set sizes."""
    step = (
        np.minimum(left_fraction, 1 - left_fraction)
        / np.maximum(left_fraction, 1 - left_fraction)
        / 2
    )
    similarity = step.copy()
    for _ in range(n_iterations):
        step /= 2
        current_ll, shifted_ll = (
            log_likelihood(similarity + delta, outcomes, left_fraction)
            for delta in (0, step / 64)
        )
        similarity += np.where(shifted_ll > current_ll, step, -step)
    return similarity
