"""Detect benchmark contamination in documents using exact and fuzzy matching.

Tasks build one index per block of benchmark items and write it to shared storage. The documents are
then scanned once, without a shuffle, and searched at every word position against each index in turn.
"""

import math
import string
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm import cgk
from quartermill.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)
from quartermill.llm.phrases import PhraseIndex, needs_space, normalize_whitespace
from quartermill.llm.words import Words, text_chunks, select_texts
from quartermill.sources.file_store import FileStore
from quartermill.workspace import materialize, new_run_folder

INDEX_BYTES = 1024**2
SEARCH_BYTES = 6 * 1024**2

_COLUMNS = ["doc_id", "item_id", "distance", "start", "end"]
_SEPARATORS = np.isin(
    np.arange(256), list((string.whitespace + string.punctuation).encode())
)


class _BlockIndex(NamedTuple):
    """The indexes for one block of items. `item_of` maps each part in `windows` to its item index."""

    item_ids: pa.Array
    item_of: np.ndarray
    windows: list[cgk.WindowIndex]
    phrases: PhraseIndex


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_percent: int = 20,
    recall: float = 0.99,
    min_words: int = 8,
    max_words: int = 64,
    index_bytes: int = INDEX_BYTES,
    min_characters: int = 10,
) -> DataFrame:
    """Return `doc_id, item_id, distance, start, end` for each benchmark item found in a document.

    `benchmark` has columns `item_id, text`. Case and ASCII punctuation are ignored. An item matches
    if inserting, deleting or replacing at most `max_edit_percent` of its words gives a span of the
    document. The closest match is reported as word offsets, with `end` exclusive. Every match is
    verified exactly; `recall` is the target recall for spans with the maximum allowed edits.

    Items longer than `max_words` are split into equal parts, and match if any part does. Items
    shorter than `min_words` must match exactly. In scripts without spaces, an exact match may start
    and end anywhere, and the words it overlaps are reported. Short items that also have fewer than
    `min_characters` are ignored, as they would match by chance. Null and empty texts never match.
    Items are deduplicated, but duplicate documents are each reported.

    The benchmark is indexed in blocks of about `index_bytes`, which bounds per-task memory.
    """
    if not 0 <= max_edit_percent < 50:
        raise ValueError("The share of edits must be from 0 to below 50 percent")
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    items = materialize(items.filter(F.col("text").isNotNull()).distinct())
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / index_bytes
    )
    store = FileStore(new_run_folder(docs.sparkSession, "benchmark_index"))

    def build_block_index(block: pa.Table) -> pa.Table:
        block = block.sort_by([("text", "ascending"), ("item_id", "ascending")])
        hashes, lengths = _hash_normalised_words(block.to_batches())
        part_counts = -(-lengths // max_words) * (lengths >= min_words)
        part_to_item = segment_ids(lengths_to_offsets(part_counts))
        part_lengths = concat_ranges(lengths, part_counts) // part_counts[part_to_item]
        hashes = hashes[np.repeat(part_counts > 0, lengths)]
        max_edits = part_lengths * max_edit_percent // 100
        window_indexes = cgk.build_indexes(
            hashes, lengths_to_offsets(part_lengths), max_edits, recall
        )
        phrase_index = _build_exact_match_index(block, min_words, min_characters)
        block_index = _BlockIndex(
            block["item_id"].combine_chunks(),
            part_to_item,
            window_indexes,
            phrase_index,
        )
        name = str(block["block"][0].as_py())
        store.write("", name, zstandard.compress(cloudpickle.dumps(block_index)))
        return pa.table({"name": [name]})

    items = items.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    )
    index_files = (
        items.repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(build_block_index, "name string")
    )
    return materialize(
        _search_indexes(
            select_texts(docs), store, sorted(row.name for row in index_files.collect())
        )
    )


def _tokenize_batches(batches: list[pa.RecordBatch]) -> Iterator[Words]:
    return (
        Words(pc.utf8_lower(chunk["text"]), _SEPARATORS)
        for chunk in text_chunks(batches)
    )


def _build_exact_match_index(
    items: pa.Table, min_words: int, min_characters: int
) -> PhraseIndex:
    """Index the items that are short or may not start or end on a word boundary."""
    texts = (
        text
        for words in _tokenize_batches(items.to_batches())
        for text in normalize_whitespace(words)
    )
    return PhraseIndex(
        {
            item: text
            for item, text in enumerate(texts)
            if len(text) >= max(min_characters, 1)
            if text.count(" ") + 1 < min_words
            or not all(map(needs_space, text[0] + text[-1]))
        }
    )


def _find_exact_matches(
    phrase_index: PhraseIndex, chunk: pa.RecordBatch
) -> Iterator[cgk.Matches]:
    word_offset = 0
    for words in _tokenize_batches([chunk] if phrase_index else []):
        matches = phrase_index.search(words)
        yield matches._replace(
            starts=matches.starts + word_offset, ends=matches.ends + word_offset
        )
        word_offset += len(words)


def _hash_normalised_words(
    batches: list[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and the word count of each text."""
    hashes = [np.zeros(0, np.uint64)]
    counts = [np.zeros(0, np.int64)]
    for words in _tokenize_batches(batches):
        hashes.append(words.hashes())
        counts.append(words.counts)
    return np.concatenate(hashes), np.concatenate(counts)


def _search_indexes(
    texts: DataFrame, store: FileStore, index_names: list[str]
) -> DataFrame:
    """Search the named indexes and return the closest match for each (text, item) pair."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1)
        def load_index(name: str) -> _BlockIndex:
            with store.open("", name) as file:
                return cloudpickle.loads(zstandard.decompress(file.read()))

        for chunk in text_chunks(batches, SEARCH_BYTES):
            hashes, counts = _hash_normalised_words([chunk])
            offsets, ngram_cache = lengths_to_offsets(counts), {}
            for block_index in map(load_index, index_names):
                matches = [
                    hits._replace(items=block_index.item_of[hits.items])
                    for window_index in block_index.windows
                    for hits in window_index.search(hashes, offsets, ngram_cache)
                ]
                matches += _find_exact_matches(block_index.phrases, chunk)
                if matches:
                    yield _select_best_matches(
                        matches, offsets, chunk["doc_id"], block_index.item_ids
                    )

    return texts.mapInArrow(
        search_partition, ", ".join(f"{name} bigint" for name in _COLUMNS)
    )


def _select_best_matches(
    matches: list[cgk.Matches],
    offsets: np.ndarray,
    doc_ids: pa.Array,
    item_ids: pa.Array,
) -> pa.RecordBatch:
    items, distances, starts, ends = map(np.concatenate, zip(*matches))
    rows = np.searchsorted(offsets, starts, side="right") - 1
    order = np.lexsort((ends, starts, distances, items, rows))
    best_indices = order[run_starts(rows[order]) | run_starts(items[order])]
    spans = starts - offsets[rows], ends - offsets[rows]
    columns = [doc_ids.take(rows), item_ids.take(items), distances, *spans]
    return pa.record_batch(columns, _COLUMNS).take(best_indices)
