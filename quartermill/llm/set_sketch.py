"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each element draws an exponentially distributed value per register. A register stores the minimum
draw, quantized to powers of BASE. The sketch of a union is the element-wise maximum of the
sketches, and two sets collide in a register with probability at least their Jaccard similarity.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quartermill.llm.arrays import (
    odd_constants,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    segment_sums,
    window_hashes,
)
from quartermill.llm.words import Words

# Quantization base and exponential rate, chosen for 16-bit registers.
BASE = 1.001
RATE = 20.0
# Search grid for the maximum-likelihood estimate, as fractions of the maximum possible similarity.
_SIMILARITY_GRID = np.linspace(0, 1, 101)


class Banding(NamedTuple):
    """LSH banding parameters: a sketch is split into `bands` bands of `rows` registers each."""

    bands: int
    rows: int

    @property
    def registers(self) -> int:
        return self.bands * self.rows


def choose_banding(similarity: float, miss_rate: float) -> Banding:
    """Choose an LSH banding whose false negative rate at `similarity` is at most `miss_rate`.

    Uses the most rows per band (1 to 6) that keep the band collision probability at least 0.3.
    """
    rows = max(rows for rows in range(1, 7) if rows == 1 or similarity**rows >= 0.3)
    collision_prob = min(similarity**rows, 0.5)
    return Banding(math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), rows)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets.

    ASCII letters are lowercased. A text under `width` words yields one shingle, or none if empty.
    """
    words = Words(pc.ascii_lower(texts))
    padded_offsets = lengths_to_offsets(np.maximum(words.counts, width))
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.window_counts(width), words.counts > 0)
    shingles = window_hashes(hashes, width)[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for segment in np.split(shingles, offsets[1:-1]):
        segment.sort()
    is_run_start = run_starts(shingles)
    is_run_start[offsets[:-1][counts > 0]] = True
    return shingles[is_run_start], lengths_to_offsets(
        segment_sums(is_run_start, offsets)
    )


def sketch(elements: np.ndarray, offsets: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute one row of registers per set of hashes. An empty set yields all zeros."""
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    seeds = elements.astype(np.uint32) | 1
    draws = np.empty_like(seeds)
    min_draws = np.empty((n_registers, len(starts)), np.uint32)
    for register, factor in zip(
        min_draws, odd_constants(5, n_registers).astype(np.uint32)
    ):
        np.minimum.reduceat(np.multiply(seeds, factor, out=draws), starts, out=register)
    exponential = -np.log1p(min_draws.T / -(2.0**32)) / RATE
    sketches = np.zeros((len(is_nonempty), n_registers), np.uint16)
    sketches[is_nonempty] = np.clip(
        np.floor(1 - np.log(exponential) / math.log(BASE)), 0, 2**16 - 1
    )
    return sketches


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate one set's Jaccard similarity to each other set by joint maximum likelihood.

    The likelihood models the counts of greater, smaller and equal registers, given the set sizes.
    """
    size_frac = (size / (size + other_sizes))[:, None]
    similarity = (
        np.minimum(size_frac / (1 - size_frac), (1 - size_frac) / size_frac)
        * _SIMILARITY_GRID
    )
    left_only = size_frac - (1 - size_frac) * similarity
    right_only = 1 - size_frac - size_frac * similarity
    p_greater, p_smaller = (
        np.maximum(-np.log1p(-diff_frac * (BASE - 1) / BASE) / math.log(BASE), 1e-12)
        for diff_frac in (left_only, right_only)
    )
    log_likelihood = sum(
        outcome.sum(axis=1, keepdims=True) * np.log(prob)
        for outcome, prob in (
            (registers > other_registers, p_greater),
            (registers < other_registers, p_smaller),
            (
                registers == other_registers,
                np.maximum(1 - p_greater - p_smaller, 1e-12),
            ),
        )
    )
    return similarity[np.arange(len(other_registers)), log_likelihood.argmax(axis=1)]
