"""Shared array kernels for hashing, ragged ranges and integer compression."""

import math

import numpy as np
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Minimum size at which a byte plane benefits from its own entropy table.
_PLANE_BYTES = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def odd_constants(seed: int, *shape: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are reproducible across machines."""
    counter = np.arange(1, math.prod(shape) + 1, dtype=np.uint64) + np.uint64(
        seed << 32
    )
    return (mix64(counter * GOLDEN_RATIO_64) | 1).reshape(shape)


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of `width` hashes. Each seed gives an independent hash function."""
    num_windows = max(len(hashes) - width + 1, 0)
    total = np.zeros(num_windows, np.uint64)
    for shift, factor in enumerate(odd_constants(seed, width)):
        total += hashes[shift : shift + num_windows] * factor
    return mix64(total)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def run_positions(is_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given a mask of run starts."""
    indices = np.arange(len(is_start))
    return indices - np.maximum.accumulate(indices * is_start)


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a length-`size` mask of the positions covered by windows of `width` at `starts`."""
    mask = np.zeros(size, bool)
    for shift in range(width):
        mask[starts + shift] = True
    return mask


def find_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys found in a sorted array, and their indices in that array."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return found, indices[found]


def pack(values: np.ndarray) -> bytes:
    """Compress integers row by row, grouping bytes of equal significance (byte shuffling)."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(values.nbytes)
    parts = []
    for row in np.atleast_2d(np.ascontiguousarray(values)):
        for plane in row.view(np.uint8).reshape(-1, row.itemsize).T:
            parts.append(compressor.compress(plane.tobytes()))
            if len(plane) >= _PLANE_BYTES:
                parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unpack(packed: bytes, dtype: type, rows: int = 1) -> np.ndarray:
    """Decompress packed integers into a matrix with the given number of rows."""
    itemsize = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        rows, itemsize, -1
    )
    values = np.empty((rows, planes.shape[2], itemsize), np.uint8)
    for byte_index in range(itemsize):
        values[:, :, byte_index] = planes[:, byte_index]
    return values.view(dtype)[:, :, 0]
