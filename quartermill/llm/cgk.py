"""Search texts for items within a small word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence: each
step emits the current word, and a hash bit of the step and the word decides whether to advance. Two
walks misaligned by an edit tend to resynchronize, so a small edit distance gives a small Hamming
distance. Hashing the words at sampled steps is therefore locality-sensitive (LSH). Hash tables are
added until they reach the target recall on randomly edited copies of the items.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quartermill.llm.arrays import (
    odd_constants,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    window_hashes,
)

# Items share a window size if the longest has at most this many times the words of the shortest.
LENGTH_RATIO = 1.25
TABLES_PER_WALK = 4
SAMPLED_STEPS = 4
MAX_WALKS = 256
CALIBRATION_COPIES = 1000

_WINDOWS_PER_STEP = 16_384
_CELLS_PER_STEP = 1 << 18


class HashFilter:
    """A single-hash Bloom filter: no false negatives, and about 1 in 64 false positives."""

    def __init__(self, keys: np.ndarray):
        bits = min(max(len(keys).bit_length() + 6, 10), 24)
        self._shift = 64 - bits
        self._marks = np.zeros(1 << bits, bool)
        self._marks[keys >> self._shift] = True

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is False only for keys that are definitely absent."""
        return self._marks.take((keys >> self._shift).view(np.int64))


class Matches(NamedTuple):
    """Parallel arrays with the item index, edit distance and word span of each match."""

    items: np.ndarray
    distances: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def embed(
    words: np.ndarray, starts: np.ndarray, num_steps: int, walk_id: int
) -> np.ndarray:
    """Compute the given walk's CGK embedding from each start position, with one row per step."""
    embedding = np.empty((num_steps, len(starts)), np.uint64)
    positions = starts.copy()
    for row, multiplier in zip(embedding, odd_constants(1000 + walk_id, num_steps)):
        words.take(positions, out=row, mode="clip")
        positions += (row * multiplier).view(np.int64) < 0
    return embedding


def edit_distances(
    patterns: np.ndarray, texts: np.ndarray, text_lengths: np.ndarray
) -> tuple:
    """Compute the minimum edit distance between each row's pattern and any span of its text.

    Row `i` of `texts` has `text_lengths[i]` words. Returns the distances and the start and end
    positions of the best spans.
    """
    edit_cost = 1 << 32
    columns = np.arange(texts.shape[1] + 1)
    # Each cell packs its cost into the high 32 bits and its span start into the low 32 bits.
    cells = np.tile(columns, (len(texts), 1))
    for word in patterns.T:
        diagonal = cells[:, :-1] + edit_cost * (texts != word[:, None])
        cells += edit_cost
        np.minimum(cells[:, 1:], diagonal, out=cells[:, 1:])
        cells = (
            np.minimum.accumulate(cells - edit_cost * columns, axis=1)
            + edit_cost * columns
        )
    ends = np.where(
        columns <= text_lengths[:, None], cells, np.iinfo(np.int64).max
    ).argmin(axis=1)
    return *np.divmod(cells[np.arange(len(cells)), ends], edit_cost), ends


def build_indexes(
    words: np.ndarray, offsets: np.ndarray, max_edits: np.ndarray, recall: float
) -> list["WindowIndex"]:
    """Bucket the items delimited by `offsets` by length and index each bucket. Skips empty items."""
    lengths, indexes = np.diff(offsets), []
    remaining = np.flatnonzero(lengths)
    while len(remaining):
        in_bucket = lengths[remaining] <= LENGTH_RATIO * lengths[remaining].min()
        items = remaining[in_bucket]
        remaining = remaining[~in_bucket]
        bucket_words = words[concat_ranges(offsets[items], lengths[items])]
        indexes.append(
            WindowIndex(items, bucket_words, lengths[items], max_edits[items], recall)
        )
    return indexes


class WindowIndex:
    """An LSH index over the CGK embeddings of items of similar length.

    `recall` is measured on calibration copies that have the maximum allowed number of edits.
    """

    def __init__(
        self,
        items: np.ndarray,
        words: np.ndarray,
        lengths: np.ndarray,
        max_edits: np.ndarray,
        target_recall: float,
    ):
        self._items = items
        self._words = words
        self._lengths = lengths
        self._max_edits = max_edits
        self._firsts = lengths_to_offsets(lengths)[:-1]
        # A walk advances every other step on average, so this roughly covers the shortest item.
        self._steps = 2 * int(lengths.min()) - 1
        self._span = int((lengths + max_edits).max())
        # Each edit changes at most `n` of an item's n-grams.
        min_shared_by_n = {
            n: int((lengths - n + 1 - n * max_edits).min()) for n in (3, 2, 1)
        }
        self._screens = [
            (n, min_shared, HashFilter(window_hashes(words, n)))
            for n, min_shared in min_shared_by_n.items()
            if min_shared > 0
        ][:2]
        self._tables: list[tuple[np.ndarray, np.ndarray, HashFilter]] = []
        self.recall = self._add_walks(target_recall)

    def search(
        self, words: np.ndarray, offsets: np.ndarray, ngram_cache: dict
    ) -> Iterator[Matches]:
        """Find items in the texts delimited by `offsets`. Indexes share hashes via `ngram_cache`."""
        candidate_starts = self._possible_starts(words, ngram_cache)
        for batch_start in range(0, len(candidate_starts), _WINDOWS_PER_STEP):
            starts = candidate_starts[batch_start : batch_start + _WINDOWS_PER_STEP]
            hits = [
                self._probe(words, starts, walk_id)
                for walk_id in range(len(self._tables))
            ]
            window_indices, item_indices = map(np.concatenate, zip(*hits))
            pairs = np.unique(window_indices * len(self._items) + item_indices)
            window_indices, item_indices = np.divmod(pairs, len(self._items))
            yield from self._verify(
                words, offsets, starts[window_indices], item_indices
            )

    def _possible_starts(self, words: np.ndarray, ngram_cache: dict) -> np.ndarray:
        """Return the starts of windows that share enough n-grams with the items to be candidates."""
        is_candidate = np.ones(len(words), bool)
        for n, min_shared, ngram_filter in self._screens:
            if n not in ngram_cache:
                ngram_cache[n] = window_hashes(words, n)
            ngrams_per_window = self._span - n + 1
            hit_counts = np.zeros(len(words) + ngrams_per_window, np.int32)
            hit_counts[1 : len(ngram_cache[n]) + 1] = ngram_filter.may_hold(
                ngram_cache[n]
            )
            np.cumsum(hit_counts, out=hit_counts)
            is_candidate &= (
                hit_counts[ngrams_per_window:] - hit_counts[:-ngrams_per_window]
                >= min_shared
            )
        return np.flatnonzero(is_candidate)

    def _keys(self, words: np.ndarray, starts: np.ndarray, walk_id: int) -> np.ndarray:
        """Compute the LSH keys of the windows for each table of a walk, grouped by table."""
        embedding = embed(words, starts, self._steps, walk_id)
        multipliers = odd_constants(2000 + walk_id, SAMPLED_STEPS, TABLES_PER_WALK)
        keys = np.zeros((TABLES_PER_WALK, len(starts)), np.uint64)
        for stratum, multiplier in enumerate(multipliers):
            # Stratify the samples across the walk so they rarely hit the same word.
            steps = (
                (stratum + (multiplier >> 32) / 2**32) * self._steps / SAMPLED_STEPS
            ).astype(np.intp)
            keys += embedding[steps] * multiplier[:, None]
        return keys.ravel()

    def _probe(self, words: np.ndarray, starts: np.ndarray, walk_id: int) -> tuple:
        """Return the indices of the windows and items that collide in any table of the walk."""
        sorted_keys, item_indices, key_filter = self._tables[walk_id]
        keys = self._keys(words, starts, walk_id)
        candidates = np.flatnonzero(key_filter.may_hold(keys))
        bucket_starts = np.searchsorted(sorted_keys, keys[candidates])
        counts = (
            np.searchsorted(sorted_keys, keys[candidates], side="right") - bucket_starts
        )
        return (
            np.repeat(candidates % len(starts), counts),
            item_indices[concat_ranges(bucket_starts, counts)],
        )

    def _add_walks(self, target_recall: float) -> float:
        copies, source_items, starts, copy_ids = self._edited_copies()
        is_found = np.zeros(len(source_items), bool)
        for walk_id in range(MAX_WALKS):
            keys = self._keys(self._words, self._firsts, walk_id)
            order = np.argsort(keys)
            self._tables.append(
                (keys[order], order % len(self._items), HashFilter(keys))
            )
            window_indices, item_indices = self._probe(copies, starts, walk_id)
            is_found[
                copy_ids[window_indices][
                    item_indices == source_items[copy_ids[window_indices]]
                ]
            ] = True
            if is_found.mean() >= target_recall:
                return float(is_found.mean())
            starts = starts[~is_found[copy_ids]]
            copy_ids = copy_ids[~is_found[copy_ids]]
        raise ValueError(
            f"Recall stays at {is_found.mean():.3f}; ask for less or for fewer edits"
        )

    def _edited_copies(self) -> tuple:
        """Generate randomly edited copies of items, padded with noise, for recall calibration.

        Returns the words, each copy's source item, the window starts, and each window's copy id.
        """
        rng = np.random.default_rng(0)
        margin = int(self._max_edits.max()) + 1
        source_items = rng.integers(len(self._items), size=CALIBRATION_COPIES)
        text, copy_starts = [], []
        for item in source_items:
            item_start = self._firsts[item]
            num_edits = self._max_edits[item]
            copy = self._words[item_start : item_start + self._lengths[item]].tolist()
            noise = rng.integers(
                2**64, size=num_edits + margin, dtype=np.uint64
            ).tolist()
            for relative_position, edit_type in zip(
                rng.random(num_edits), rng.integers(3, size=num_edits)
            ):
                position = int(relative_position * len(copy))
                copy[position : position + (edit_type > 0)] = (
                    [noise.pop()] if edit_type < 2 else []
                )
            copy_starts.append(len(text) + len(noise))
            text += noise + copy
        slack = self._max_edits[source_items]
        starts = concat_ranges(np.array(copy_starts) - slack, 2 * slack + 1)
        return (
            np.array(text, np.uint64),
            source_items,
            starts,
            segment_ids(lengths_to_offsets(2 * slack + 1)),
        )

    def _verify(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        item_indices: np.ndarray,
    ) -> Iterator[Matches]:
        """Verify candidates by exact edit distance around each window, within a single text."""
        for length in np.unique(self._lengths[item_indices]):
            candidates = np.flatnonzero(self._lengths[item_indices] == length)
            for batch in np.array_split(
                candidates, -(-len(candidates) * length // _CELLS_PER_STEP)
            ):
                max_edits = self._max_edits[item_indices[batch]]
                midpoints = np.minimum(starts[batch] + length // 2, len(words) - 1)
                text_indices = np.searchsorted(offsets, midpoints, side="right") - 1
                span_starts = np.maximum(
                    starts[batch] - max_edits, offsets[text_indices]
                )
                sizes = (
                    np.minimum(
                        starts[batch] + length + 2 * max_edits,
                        offsets[text_indices + 1],
                    )
                    - span_starts
                )
                distances, rel_starts, rel_ends = edit_distances(
                    self._words[
                        self._firsts[item_indices[batch], None] + np.arange(length)
                    ],
                    words.take(
                        span_starts[:, None] + np.arange(sizes.max(initial=0)),
                        mode="clip",
                    ),
                    sizes,
                )
                columns = (
                    self._items[item_indices[batch]],
                    distances,
                    span_starts + rel_starts,
                    span_starts + rel_ends,
                )
                yield Matches(*(column[distances <= max_edits] for column in columns))
