"""Shifted Hilbert curves over random projections of vectors.

Vectors with high cosine similarity tend to be close on such a curve, unless a grid boundary separates
them. Each curve has its own projection axes and grid shift, so the boundaries differ between curves.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ambulytics.llm.sharding import hilbert_index

_N_AXES = 10
_BITS_PER_AXIS = 6
# With this slope the logistic function approximates the normal CDF, so grid cells fill evenly.
_SLOPE = 1.7


@dataclass(frozen=True)
class Curves:
    """The matrix that projects unit vectors onto the axes of all curves, and each axis's midpoint."""

    projection: np.ndarray
    middle: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> "Curves":
        """Draw random axes, orthogonal as far as the dimension allows, and scale them to a sample."""
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        n_axes = n_curves * _N_AXES
        shape = width, min(width, n_axes)
        bases = [
            np.linalg.qr(rng.normal(size=shape)).Q
            for _ in range(math.ceil(n_axes / width))
        ]
        axes = np.hstack(bases)[:, :n_axes]
        projected = _normalize_vectors(sample) @ axes
        scale = _SLOPE / np.maximum(projected.std(axis=0), 1e-9)
        return cls(
            axes * scale,
            projected.mean(axis=0) * scale + rng.uniform(-0.5, 0.5, n_axes),
        )

    @property
    def width(self) -> int:
        """The dimension of the input vectors."""
        return len(self.projection)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert indices, with one row per vector and one column per curve."""
        quantiles = (
            1
            + np.tanh((_normalize_vectors(vectors) @ self.projection - self.middle) / 2)
        ) / 2
        cells = np.minimum(
            quantiles * 2**_BITS_PER_AXIS, 2**_BITS_PER_AXIS - 1
        ).astype(np.int64)
        return hilbert_index(cells.reshape(-1, _N_AXES), _BITS_PER_AXIS).reshape(
            len(vectors), -1
        )


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix, zero-padding each row to ``width``."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
