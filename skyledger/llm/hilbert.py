"""Sort keys that order vectors along several shifted Hilbert curves, each using a different projection."""

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 128
_RETAINED_VARIANCE = 0.95


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates, as big-endian bytes.

    Uses the transposition method from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = np.array(cells.T, np.uint32, order="C")
    for level in range(bits - 1, 0, -1):
        lower_bits = np.uint32((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * lower_bits
            swap_mask = (axes[0] ^ axis) & (lower_bits ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=0).T, axis=1)


@dataclass(frozen=True)
class Curves:
    """Per-curve projections into the unit cube, with grid shifts so that cell boundaries differ between curves."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, count: int, dimensions: int, seed: int
    ) -> "Curves":
        """Fit ``count`` projections, each a random rotation within the principal components explaining most variance."""
        centre = sample.mean(axis=0)
        rng = np.random.default_rng(seed)
        _, singular_values, components = np.linalg.svd(
            sample - centre, full_matrices=False
        )
        rank = (
            np.searchsorted(
                np.cumsum(singular_values**2),
                _RETAINED_VARIANCE * np.sum(singular_values**2),
            )
            + 1
        )
        basis = components[:rank].T
        dimensions = min(dimensions, rank)
        projections = basis @ np.linalg.qr(rng.normal(size=(count, rank, dimensions))).Q
        radius = np.quantile(np.abs((sample - centre) @ projections), 0.999) or 1.0
        return cls(
            centre,
            projections / (4 * radius),
            rng.uniform(0.25, 0.75, (count, 1, dimensions)),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return key bytes indexed by curve and vector. Vectors outside a grid are clipped to the nearest cell."""
        count, _, dimensions = self.projections.shape
        bits = min(max(_KEY_BITS // dimensions, 1), 31)
        cells = np.clip(
            ((vectors - self.centre) @ self.projections + self.shifts) * 2**bits,
            0,
            2**bits - 1,
        )
        return hilbert_keys(cells.reshape(-1, dimensions), bits).reshape(
            count, len(vectors), -1
        )
