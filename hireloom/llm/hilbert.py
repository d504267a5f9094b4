"""Map vectors to positions on shifted Hilbert curves using random projections."""

from typing import NamedTuple

import numpy as np

AXES = 12
AXIS_BITS = 5

# Maximum shift of a curve's grid along an axis, as a fraction of the data range.
_MAX_SHIFT = 0.25


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell. Coordinates run along the first dimension of ``cells``.

    Uses the algorithm from Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = cells.astype(np.uint8)
    for bit in range(bits - 1, 0, -1):
        low_bits_mask = np.uint8(2**bit - 1)
        for axis in axes:
            reflect_mask = (axis >> bit & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & low_bits_mask & ~reflect_mask
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1:], np.int64)
    parity = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> bit & 1
            keys = keys << 1 | parity
    return keys


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Rows must be non-zero."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Curves(NamedTuple):
    """A family of Hilbert curves, each with its own random projection and shift derived from the seed."""

    count: int
    seed: int
    # Mean unit vector keyed by vector dimension, used to centre the grids.
    centres: dict[int, np.ndarray]

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of every unit vector, with one row per curve."""
        dimensions = unit_vectors.shape[1]
        rng = np.random.default_rng([self.seed % 2**64, dimensions])
        centre = self.centres.get(dimensions, np.zeros(dimensions))
        standardized = (unit_vectors - centre).T / np.sqrt(
            max(1 - centre @ centre, 1e-12) / dimensions
        )
        keys = []
        for _ in range(self.count):
            projection = np.linalg.qr(
                rng.normal(size=(dimensions, min(AXES, dimensions)))
            ).Q.T
            shift = rng.uniform(0, _MAX_SHIFT, (len(projection), 1))
            # Projected values are approximately normal, so tanh maps them roughly uniformly onto the grid.
            uniform_coords = (1 + np.tanh(0.85 * projection @ standardized)) / 2
            cells = np.minimum(
                (uniform_coords + shift) / (1 + _MAX_SHIFT) * 2**AXIS_BITS,
                2**AXIS_BITS - 1,
            )
            keys.append(compute_hilbert_keys(cells, AXIS_BITS))
        return np.array(keys)
