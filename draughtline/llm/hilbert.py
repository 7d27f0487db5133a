"""Hilbert curve indexing in any number of dimensions (Skilling, 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coordinates: np.ndarray, num_bits: int) -> np.ndarray:
    """Return a byte key that sorts in Hilbert curve order for each row of coordinates below ``2 ** num_bits``."""
    axes = np.array(coordinates.T, np.uint32, order="C")
    # Starting from the coarsest level, undo the reflections and axis swaps that each level applies to the finer ones.
    for level in range(num_bits - 1, 0, -1):
        low_bits_mask = np.uint32((1 << level) - 1)
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_bits)
            axis ^= swap_bits

    # Interleaving the bits level by level now gives the Gray code of the Hilbert index.
    gray_code = np.concatenate(
        [axes >> level & 1 for level in range(num_bits - 1, -1, -1)]
    ).astype(np.uint8)
    return np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
    )
