"""Order documents along a space-filling curve so that similar documents sort close together."""

import numpy as np

from quartermill.llm.arrays import mix64, odd_constants, segment_ids

BUCKETS = 512
DIMENSIONS = 4
BITS = 15


class HilbertKeyEncoder:
    """Maps token ids to a sort key via feature hashing, a fixed random projection and a Hilbert curve."""

    def __init__(self, vocab_size: int):
        tokens = np.arange(1, vocab_size + 1, dtype=np.uint64)
        self._bucket = (mix64(tokens) % BUCKETS).astype(np.int16)
        self._signs = np.where(odd_constants(8, BUCKETS, DIMENSIONS) >> 63, 1.0, -1.0)

    def __call__(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sort key of each document. `offsets` marks the document boundaries in `ids`."""
        flat_indices = segment_ids(offsets) * BUCKETS + self._bucket[ids]
        counts = np.bincount(
            flat_indices, minlength=(len(offsets) - 1) * BUCKETS
        ).reshape(-1, BUCKETS)
        # Square roots keep frequent tokens from dominating. Rounding to integers keeps sums exact.
        weights = np.rint(16 * np.sqrt(counts))
        norms = np.maximum(np.sqrt((weights * weights).sum(axis=1, keepdims=True)), 1)
        # Projections of unit vectors are roughly normal, so this sigmoid makes them roughly uniform.
        uniform = 1 / (1 + np.exp(-1.7 * (weights @ self._signs) / norms))
        return hilbert_index((uniform * (2**BITS - 1)).astype(np.int64), BITS)


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of `points`. Coordinates must be below `2**bits`.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the rotations and reflections from
    the coarsest level down, interleave the bits, and decode them as a Gray code.
    """
    axes = points.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis >> level ^ index) & 1
    return index
