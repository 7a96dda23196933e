"""Locally consistent parsing by recompression (Jez, "Recompression", J. ACM 2016).

Each round compresses every run of equal symbols, then partitions the alphabet into left and right
symbols and compresses every left-right pair. A symbol's id is a hash of its contents, and one bit
of the id determines its side, so all tasks in a job agree on both without a shared dictionary.

Two occurrences of a window are parsed identically except at their ends, where symbols may merge
with the surrounding context. The part between those ends is the window's *interior*.
"""

from typing import NamedTuple

import numpy as np

from quartermill.llm.arrays import GOLDEN_RATIO_64, mix64, odd_constants, run_starts

_LEFT, _RIGHT = odd_constants(1, 2)


class Level(NamedTuple):
    """The symbol sequence at one compression level, and the non-empty window interiors."""

    names: np.ndarray
    # Start offset of each symbol plus the end offset of the last, counted in word bytes.
    bounds: np.ndarray
    windows: np.ndarray
    first: np.ndarray
    last: np.ndarray


def compute_anchors(
    symbols: np.ndarray, bounds: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the longest symbol in the highest non-empty interior of each `width`-word window.

    The anchor depends only on the window's words, so equal windows have equal anchors.
    """
    anchors = np.zeros(len(starts), np.uint64)
    level = Level(symbols, bounds, np.arange(len(starts)), starts, starts + width - 1)
    height = 0
    while len(level.windows):
        next_level = compress_pairs(compress_runs(level), height)
        is_active = np.zeros(len(starts), bool)
        is_active[next_level.windows] = True
        finished = np.flatnonzero(~is_active[level.windows])
        anchors[level.windows[finished]] = _find_longest_symbols(
            level, level.first[finished], level.last[finished]
        )
        level, height = next_level, height + 1
    return anchors


def compress_runs(level: Level) -> Level:
    """Compress each run to one symbol. Interiors drop their end runs, which may extend outside."""
    is_head = run_starts(level.names)
    heads = np.flatnonzero(is_head)
    parent = np.cumsum(is_head) - 1
    symbols = level.names[heads]
    lengths = np.diff(heads, append=len(is_head))
    runs = np.flatnonzero(lengths > 1)
    symbols[runs] = mix64(
        symbols[runs] + lengths[runs].astype(np.uint64) * GOLDEN_RATIO_64
    )
    return _build_next_level(
        level, symbols, heads, parent[level.first] + 1, parent[level.last] - 1
    )


def compress_pairs(level: Level, height: int) -> Level:
    """Compress left-right pairs. Interiors drop end symbols that may pair with an outside one."""
    is_right = (level.names >> (height % 64) & 1).astype(bool)
    is_head = np.ones(len(is_right), bool)
    is_head[1:] = is_right[:-1] | ~is_right[1:]
    heads = np.flatnonzero(is_head)
    tails = np.flatnonzero(~is_head)
    symbols = level.names[heads]
    parent = np.cumsum(is_head) - 1
    symbols[parent[tails]] = mix64(
        level.names[tails - 1] * _LEFT + level.names[tails] * _RIGHT
    )
    first = (parent + is_right)[level.first]
    last = (parent - ~is_right)[level.last]
    return _build_next_level(level, symbols, heads, first, last)


def _build_next_level(
    level: Level,
    symbols: np.ndarray,
    heads: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> Level:
    nonempty = np.flatnonzero(first <= last)
    bounds = np.append(level.bounds[heads], level.bounds[-1])
    return Level(
        symbols, bounds, level.windows[nonempty], first[nonempty], last[nonempty]
    )


def _find_longest_symbols(
    level: Level, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return each range's longest symbol, packed as a length byte and the top 56 bits of its id."""
    sort_keys = (
        np.minimum(np.diff(level.bounds), 255).astype(np.uint64) << 56
        | level.names >> 8
    )
    max_keys = sort_keys[first]
    for shift in range(1, (last - first).max(initial=0) + 1):
        np.maximum(max_keys, sort_keys[np.minimum(first + shift, last)], out=max_keys)
    return max_keys
