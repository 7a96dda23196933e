"""Deduplicate substrings across documents, using recompression to find candidates.

The texts are shuffled once into blocks of bounded size, followed by two request/reply exchanges:

1. Each window is reduced to its anchor, a high-level interior symbol shared by neighbouring
   windows. The shards report which anchors occur in multiple blocks. A window whose anchor occurs
   in only one document cannot be a duplicate and is pruned.
2. The remaining candidates are verified by a hash of their full word sequence. The shards report
   which of them occur in an earlier document.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import from_arrow_schema

from quartermill.llm import parcels, recompression
from quartermill.llm.arrays import (
    window_coverage_mask,
    mix64,
    lengths_to_offsets,
    segment_ids,
    pack,
    concat_ranges,
    run_starts,
    segment_sums,
    unpack,
    window_hashes,
)
from quartermill.llm.parcels import FAN_OUT, MESSAGE_SCHEMA, Route
from quartermill.llm.words import (
    ROW_BYTES,
    Words,
    binary_array,
    text_chunks,
    select_texts,
)
from quartermill.session import get_target_parallelism

BLOCK_BYTES = 6 * 1024**2

_MAX_DOC_ID = np.iinfo(np.int64).max
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed", pa.list_(_SPAN_TYPE)),
    ]
)


def deduplicate_substrings(
    docs: DataFrame,
    width: int = 13,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every window of `width` words that also occurs in a document with a lower `doc_id`.

    Returns one row per input row: `doc_id`, the remaining `text` with its original whitespace,
    `n_words`, `n_removed`, and the `removed` spans of word indices (end-exclusive). Windows are
    matched against the original input. Duplicates within a document, or between rows that share an
    id, are retained. Null ids sort last. Null and empty texts produce an empty string.

    There are no false negatives. A false positive requires two different windows to share both a
    shard and a 64-bit hash. Shard size is bounded, so the per-window collision probability does
    not grow with the dataset.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    texts = select_texts(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    config = _DedupConfig(width, n_blocks, Route.to(n_blocks, fan_out))
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    )
    blocks = blocks.repartition(
        get_target_parallelism(docs.sparkSession), "block"
    ).groupBy("block")

    def exchange(
        requests: DataFrame, n_values: int, handler: Callable
    ) -> PandasCogroupedOps:
        """Send requests to the shards and cogroup each block with its replies."""
        replies = config.route.ask(
            requests,
            n_values,
            lambda grouped: grouped.applyInArrow(handler, MESSAGE_SCHEMA),
            bool,
        )
        return blocks.cogroup(replies)

    anchors = blocks.applyInArrow(
        lambda block: _send_anchors(config, block), MESSAGE_SCHEMA
    )
    windows = exchange(anchors, 0, _flag_shared_anchors).applyInArrow(
        lambda block, replies: _send_windows(config, block, replies), MESSAGE_SCHEMA
    )
    return exchange(windows, 1, _flag_duplicate_windows).applyInArrow(
        lambda block, replies: _deduplicate_block(config, block, replies),
        from_arrow_schema(_RESULT_SCHEMA),
    )


class _DedupConfig(NamedTuple):
    width: int
    shards: int
    route: Route


def _iter_sorted_chunks(block: pa.Table) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Iterate over a block's chunks in a deterministic order, regardless of input row order."""
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return (
        (chunk, Words(chunk["text"]))
        for chunk in text_chunks(sorted_block.to_batches())
    )


def _window_doc_ids(
    config: _DedupConfig, chunk: pa.RecordBatch, words: Words
) -> np.ndarray:
    return np.repeat(
        chunk["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(),
        words.window_counts(config.width),
    )


def _compute_block_anchors(
    config: _DedupConfig, block: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct anchors, plus each window's anchor index and document id."""
    anchors, doc_ids = [], []
    for chunk, words in _iter_sorted_chunks(block):
        offsets = lengths_to_offsets(words.ends - words.starts)
        starts = words.window_starts(config.width)
        anchors.append(
            mix64(
                recompression.compute_anchors(
                    words.hashes(), offsets, starts, config.width
                )
            )
        )
        doc_ids.append(_window_doc_ids(config, chunk, words))
    return *np.unique(np.concatenate(anchors), return_inverse=True), np.concatenate(
        doc_ids
    )


def _min_doc_id_by_group(
    doc_ids: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    min_doc_ids = np.full(n_groups, _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids


def _send_anchors(config: _DedupConfig, block: pa.Table) -> pa.Table:
    """Send the upper 32 bits of each anchor. Collisions only cause extra verification."""
    anchors = _compute_block_anchors(config, block)[0]
    block_id = block["block"][0].as_py()
    return config.route.send(
        block_id, parcels.assign_shards(anchors, config.shards), anchors >> 32
    )


def _flag_shared_anchors(received: pa.Table) -> pa.Table:
    anchors, _, split_points = parcels.unpack_all(received)
    _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    return parcels.reply(received, np.split((counts > 1)[inverse], split_points))


def _windows(
    config: _DedupConfig, block: pa.Table, is_candidate: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct candidate hashes, their shards, and each candidate's hash index and doc id.

    Shards are assigned by a second, independent hash, which increases the effective hash width.
    """
    fingerprints = []
    shards = []
    doc_ids = []
    offset = 0
    for chunk, words in _iter_sorted_chunks(block):
        hashes = words.hashes()
        starts = words.window_starts(config.width)
        mask = is_candidate[offset : (offset := offset + len(starts))]
        fingerprints.append(window_hashes(hashes, config.width)[starts[mask]])
        shard_hashes = window_hashes(hashes, config.width, seed=2)[starts[mask]]
        shards.append(parcels.assign_shards(shard_hashes, config.shards))
        doc_ids.append(_window_doc_ids(config, chunk, words)[mask])
    distinct, inverse = np.unique(np.concatenate(fingerprints), return_inverse=True)
    fingerprint_shards = np.zeros(len(distinct), shards[0].dtype)
    fingerprint_shards[inverse] = np.concatenate(shards)
    return distinct, fingerprint_shards, inverse, np.concatenate(doc_ids)


def _send_windows(config: _DedupConfig, block: pa.Table, replies: pa.Table) -> pa.Table:
    """Send the hash and minimum document id of each window that has a shared anchor.

    Also forwards the candidate mask in a passthrough message to the block's own negative shard.
    """
    anchors, inverse, doc_ids = _compute_block_anchors(config, block)
    is_shared = config.route.receive(
        replies, parcels.assign_shards(anchors, config.shards), bool
    )[0]
    is_shared[
        inverse[doc_ids > _min_doc_id_by_group(doc_ids, inverse, len(anchors))[inverse]]
    ] = True
    is_candidate = is_shared[inverse]
    block_id = block["block"][0].as_py()

    fingerprints, shards, inverse, doc_ids = _windows(config, block, is_candidate)
    requests = config.route.send(
        block_id,
        shards,
        fingerprints,
        _min_doc_id_by_group(doc_ids, inverse, len(fingerprints)),
    )
    return pa.concat_tables(
        [
            requests,
            parcels.make_passthrough_message(block_id, pack(np.packbits(is_candidate))),
        ]
    )


def _flag_duplicate_windows(received: pa.Table) -> pa.Table:
    if parcels.is_passthrough_message(received):
        return received
    fingerprints, (doc_ids,), split_points = parcels.unpack_all(received, n_values=1)
    distinct, inverse = np.unique(fingerprints, return_inverse=True)
    is_duplicate = (
        doc_ids > _min_doc_id_by_group(doc_ids, inverse, len(distinct))[inverse]
    )
    return parcels.reply(received, np.split(is_duplicate, split_points))


def _deduplicate_block(
    config: _DedupConfig, block: pa.Table, replies: pa.Table
) -> pa.Table:
    is_passthrough = replies["shard"].to_numpy() < 0
    packed_mask = unpack(replies.filter(is_passthrough)["data"][0].as_py(), np.uint8)
    is_duplicate = np.unpackbits(packed_mask).view(bool)
    fingerprints, shards, inverse, doc_ids = _windows(config, block, is_duplicate)
    seen_in_other_block = config.route.receive(
        replies.filter(~is_passthrough), shards, bool
    )[0]
    seen_in_block = (
        doc_ids > _min_doc_id_by_group(doc_ids, inverse, len(fingerprints))[inverse]
    )
    is_duplicate[np.flatnonzero(is_duplicate)] = (
        seen_in_other_block[inverse] | seen_in_block
    )

    results, offset = [], 0
    for chunk, words in _iter_sorted_chunks(block):
        starts = words.window_starts(config.width)
        starts = starts[is_duplicate[offset : (offset := offset + len(starts))]]
        results.append(
            _remove_words(
                chunk, words, window_coverage_mask(starts, config.width, len(words))
            )
        )
    return pa.Table.from_batches(results)


def _remove_words(
    chunk: pa.RecordBatch, words: Words, is_removed: np.ndarray
) -> pa.RecordBatch:
    """Remove the flagged words and their trailing whitespace."""
    removed = np.flatnonzero(is_removed)
    rows = segment_ids(words.offsets)[removed]
    run_offsets = np.flatnonzero(
        run_starts(removed - np.arange(len(removed))) | run_starts(rows)
    )
    rows = rows[run_offsets]
    span_starts = removed[run_offsets]
    span_ends = span_starts + np.diff(run_offsets, append=len(removed))

    text_ends = words.byte_offsets[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], text_ends[rows]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = keep_mask[
        concat_ranges(words.starts[span_starts], byte_ends - words.starts[span_starts])
    ] = False
    texts = binary_array(
        words.data[keep_mask],
        lengths_to_offsets(segment_sums(keep_mask, words.byte_offsets)),
    )

    bounds = [span_starts - words.offsets[rows], span_ends - words.offsets[rows]]
    spans = pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32),
        pa.StructArray.from_arrays(bounds, fields=list(_SPAN_TYPE)),
    )
    counts = [words.counts, segment_sums(is_removed, words.offsets)]
    columns = [chunk["doc_id"], texts.view(pa.string()), *counts, spans]
    return pa.record_batch(columns, schema=_RESULT_SCHEMA)
