"""Shifted Hilbert curves over random projections of a vector space."""

from dataclasses import dataclass

import numpy as np

NUM_DIMENSIONS = 16
BITS_PER_DIMENSION = 12
MAX_SHIFT = 0.25


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves, each giving a locality-preserving ordering of vectors.

    A single curve separates neighbours that straddle the boundary of a large cell. Each curve
    therefore uses its own projection and shift, so the boundaries differ between curves.
    """

    centre: np.ndarray  # shape: (components,)
    projections: np.ndarray  # shape: (curves, axes, components)
    shifts: np.ndarray  # shape: (curves, axes)

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> "Curves":
        """Generate random curves, centred on the sample and scaled to its spread."""
        rng = np.random.default_rng(seed)
        dimension = sample.shape[1]
        centre = np.median(sample, axis=0)
        bases = np.linalg.qr(
            rng.normal(size=(num_curves, dimension, min(NUM_DIMENSIONS, dimension)))
        )[0]
        scale = np.median(np.abs((sample - centre) @ bases)) or 1.0
        projections = bases.transpose(0, 2, 1) / scale
        return cls(
            centre, projections, rng.uniform(0, MAX_SHIFT, projections.shape[:2])
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each vector on each curve, as bytes."""
        # Unlike matmul, einsum gives the same floating-point rounding for any batch size.
        projected = np.einsum("vd,cad->vca", vectors - self.centre, self.projections)
        # arctan maps even extreme outliers into the unit cube while preserving their order.
        normalized = np.arctan(np.nan_to_num(projected)) / np.pi + 0.5
        shifted = (normalized + self.shifts) / (1 + MAX_SHIFT)
        cells = np.minimum(
            shifted * 2**BITS_PER_DIMENSION, 2**BITS_PER_DIMENSION - 1
        ).astype(np.uint16)
        return hilbert_keys(
            cells.reshape(-1, cells.shape[2]), BITS_PER_DIMENSION
        ).reshape(*cells.shape[:2], -1)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each row's Hilbert index as right-padded big-endian bytes.

    Implements the transform from Skilling (2004), vectorized over all rows.
    """
    axes = cells.T.copy()
    levels = range(bits - 1, 0, -1)
    for level in levels:
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask ^ swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros_like(axes[-1])
    for level in levels:
        flip_mask ^= (axes[-1] >> level & 1) * ((1 << level) - 1)
    axes ^= flip_mask
    interleaved_bits = np.concatenate(
        [axes >> level & 1 for level in reversed(range(bits))]
    )
    return np.ascontiguousarray(
        np.packbits(interleaved_bits.astype(np.uint8), axis=0).T
    )
