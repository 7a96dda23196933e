"""Split batches of texts into words without allocating a Python object per word.

A word is a maximal run of characters other than space and the control characters U+0009 to U+000D.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    segment_sums,
)

CHUNK_BYTES = 1024**2
# Per-row overhead added to the text size, so that chunks of short rows are also bounded.
ROW_BYTES = 256

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` with nulls replaced by empty strings, and any extra columns."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text, *extra_cols
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks with about `max_bytes` of `text` to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        chunk_starts = np.flatnonzero(
            run_starts(lengths_to_offsets(sizes)[:-1] // max_bytes)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must not contain nulls."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    _, offsets_buffer, data = texts.buffers()
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    start_offset = np.frombuffer(
        offsets_buffer, np.int64 if is_large else np.int32, texts.offset + 1
    )[-1]
    return np.frombuffer(data, np.uint8, offsets[-1], start_offset), offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View the segments of an array as Arrow binary values."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full length of each byte span, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64

    long_spans = np.flatnonzero(lengths > 8)
    lane_counts = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(lane_counts), lane_counts)
    span_ids = np.repeat(long_spans, lane_counts)
    tail_lanes = (
        lanes[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    tail_lanes = mix64(mix64(tail_lanes) + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_spans] += segment_sums(
        tail_lanes, lengths_to_offsets(lane_counts), np.uint64
    )
    return mix64(hashes)


class Words:
    """The words in a batch of texts, as spans over one byte array of newline-terminated texts.

    Text `i` starts at byte `byte_offsets[i]` and word `offsets[i]`.
    `separators` is an optional lookup table of delimiter bytes to use instead of whitespace.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray | None = None):
        lines = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.data, self.byte_offsets = utf8_bytes(lines)
        if separators is None:
            self.is_space = (self.data == 32) | (self.data - np.uint8(9) <= 4)
        else:
            self.is_space = separators.take(self.data)
        boundaries = np.flatnonzero(np.diff(self.is_space, prepend=True))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of sliding windows of `width` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the starting word index of each window that does not cross a text boundary."""
        return concat_ranges(self.offsets[:-1], self.window_counts(width))
