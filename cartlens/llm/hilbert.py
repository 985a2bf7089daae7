"""Shifted Hilbert curves over random projections, which map vectors with a large inner product to nearby keys."""

from dataclasses import dataclass

import numpy as np

N_AXES, N_BITS = 10, 6


def hilbert_keys(cells: np.ndarray, n_bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell, given one row of ``n_bits``-bit coordinates per axis.

    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.copy()
    for level in range(n_bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # If this level's bit is set, invert the first axis's low bits; otherwise swap them with this axis's.
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axis ^= swap_mask
            axes[0] ^= swap_mask | invert_mask
    keys = np.zeros(cells.shape[1:], np.int64)
    parity = np.zeros_like(axes[0])
    for level in range(n_bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys


def lift_to_unit_sphere(
    vectors: np.ndarray, max_norm: float, is_query: np.ndarray
) -> np.ndarray:
    """Map vectors to a unit sphere with one extra dimension, so that closer to a query means a larger inner product."""
    scaled = (
        vectors / np.where(is_query, np.linalg.norm(vectors, axis=1), max_norm)[:, None]
    )
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))])


@dataclass(frozen=True)
class Curves:
    """Unit-variance projection directions and offsets that centre and shift the grid, for each axis and curve."""

    directions: np.ndarray
    offsets: np.ndarray
    max_norm: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, n_curves: int, seed: int
    ) -> "Curves":
        """Generate random orthogonal directions for each curve, biased towards the sample's principal components."""
        rng = np.random.default_rng(seed)
        points = lift_to_unit_sphere(sample, max_norm, np.zeros(len(sample), bool))
        centred = points - points.mean(0)
        n_dims = points.shape[1]
        eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred)
        scaled_components = eigenvectors * np.sqrt(np.maximum(eigenvalues, 1e-12))
        bases = np.linalg.qr(
            scaled_components @ rng.normal(size=(n_curves, n_dims, min(N_AXES, n_dims)))
        )[0]
        bases = (
            bases
            @ np.linalg.qr(rng.normal(size=(n_curves, bases.shape[2], bases.shape[2])))[
                0
            ]
        )
        std_devs = np.maximum((centred @ bases).std((1, 2), keepdims=True), 1e-9)
        directions = (bases / std_devs).transpose(2, 1, 0)
        centres = points.mean(0) @ directions
        return cls(
            directions, rng.uniform(-0.25, 0.25, centres.shape) - centres, max_norm
        )

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return a row of Hilbert keys for each vector, one per curve. The grid is finest where vectors are densest."""
        projected = (
            lift_to_unit_sphere(vectors, self.max_norm, is_query) @ self.directions
            + self.offsets[:, None]
        )
        cells = np.minimum(
            (np.tanh(0.85 * projected) + 1) * (1 << N_BITS - 1), (1 << N_BITS) - 1
        )
        return hilbert_keys(cells.astype(np.uint8), N_BITS)
