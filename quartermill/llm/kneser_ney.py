"""A sharded, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

The input is split into *blocks*: rows with a `block` ID and a packed `stream` of 64-bit tokens, in
which END terminates each document. N-grams are keyed by a 64-bit hash of their tokens, so the
vocabulary size is unbounded. Neither the vocabulary nor the counts are collected to the driver:
keys are range-partitioned into equal-width shards, and blocks look up only their distinct n-grams.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartermill.llm import parcels
from quartermill.llm.arrays import (
    find_sorted,
    mix64,
    odd_constants,
    pack,
    run_positions,
    run_starts,
    segment_sums,
    unpack,
)
from quartermill.llm.parcels import FAN_OUT, MESSAGE_SCHEMA, Route
from quartermill.workspace import ScratchTable

# Token ID 0 is not allowed because it would not contribute to the n-gram hash.
BEGIN, END, FIRST_FREE_ID = 1, 2, 3
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Number of statistics per n-gram: its count, the total count of the longer n-grams that have it as
# their context, and how many of those have a count of 1, 2 and 3+.
_STATISTICS = 5

# Counts table schema: one row per shard and order. Statistics are `width`-byte integers.
_COUNTS = (
    "shard bigint, length int, keys binary, statistics binary, width int, tally array<bigint>,"
    " replies array<struct<block: bigint, shard: bigint, data: binary>>"
)


class LanguageModel(NamedTuple):
    """A trained model: the materialized n-gram `counts` and their summary statistics."""

    order: int
    vocabulary_size: int
    shards: int
    route: Route
    counts: ScratchTable
    # One row per order, starting at unigrams, with the discounts for counts of 0, 1, 2 and 3+.
    discounts: np.ndarray
    # Statistics for the empty context.
    root: np.ndarray
    # An integer type wide enough for every statistic.
    dtype: np.dtype

    def close(self) -> None:
        """Release the counts table. Scores must be materialized before calling this."""
        self.counts.close()


def pack_stream(tokens: np.ndarray) -> bytes:
    """Dictionary-encode and pack tokens, ordering the dictionary by descending frequency."""
    codes, dictionary = pd.factorize(tokens.astype(np.uint64, copy=False))
    order = np.argsort(-np.bincount(codes), kind="stable")
    parts = [
        [len(dictionary)],
        dictionary[order].view(np.uint32),
        np.argsort(order)[codes],
    ]
    return pack(np.concatenate(parts, dtype=np.uint32, casting="unsafe"))


def unpack_stream(packed: bytes) -> np.ndarray:
    """Decode a token stream produced by `pack_stream`."""
    values = unpack(packed, np.uint32)[0]
    dictionary, codes = np.split(values[1:], [2 * int(values[0])])
    return dictionary.copy().view(np.uint64)[codes]


def train(
    blocks: DataFrame,
    min_vocabulary_size: int,
    order: int,
    shards: int,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Train a model on `blocks`, which must be materialized because it is read once per order.

    The highest order uses raw counts. Each lower order uses continuation counts (the number of
    distinct preceding tokens), derived from the order above it. Tokens cannot be recovered from a
    hashed key, so a shard returns each total to exactly one block containing the n-gram, and that
    block derives the lower-order n-grams.

    The discounted unigram mass is spread uniformly over all observed tokens plus an unknown token.
    A vocabulary smaller than `min_vocabulary_size` is padded with additional unknown tokens.

    Close the model when it is no longer needed.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    route = Route.to(shards, fan_out)
    counts = ScratchTable(blocks.sparkSession, _COUNTS, "shard", shards)

    def send_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, stream in _iter_token_streams(batches):
            keys, inverse = _unique_with_inverse(
                *_iter_lookup_keys(stream, order, shortest=order)
            )
            occurrences = np.bincount(inverse[:-1], minlength=len(keys))
            yield from route.send(
                block_id, _assign_shards(keys, shards), keys, occurrences
            ).to_batches()

    def count_ngrams(
        length: int, higher_order_replies: GroupedData | None
    ) -> GroupedData:
        n_values = 1 if higher_order_replies is None else _STATISTICS

        def send_lower_order(block: pa.Table, replies: pa.Table) -> pa.Table:
            stream = unpack_stream(block["stream"][0].as_py())
            (keys, inverse), (higher_keys, higher_inverse) = map(
                _unique_with_inverse,
                _iter_lookup_keys(stream, length + 1, shortest=length),
            )
            totals = route.receive(
                replies, _assign_shards(higher_keys, shards), np.int64
            )[0]
            partials = _lower_order_counts(
                stream, inverse, _gather_first_occurrences(totals, higher_inverse)[:-1]
            )
            return route.send(
                block["block"][0].as_py(), _assign_shards(keys, shards), keys, *partials
            )

        def store_counts(received: GroupedData) -> DataFrame:
            merged = received.applyInArrow(
                lambda group: _merge_shard_counts(group, length, n_values), _COUNTS
            )
            counts.append(merged)
            return (
                counts.read()
                .where(F.col("length") == length)
                .select(F.inline("replies"))
            )

        if higher_order_replies is None:
            messages = blocks.mapInArrow(send_counts, MESSAGE_SCHEMA)
        else:
            messages = (
                blocks.groupBy("block")
                .cogroup(higher_order_replies)
                .applyInArrow(send_lower_order, MESSAGE_SCHEMA)
            )
        return route.ask(messages, n_values, store_counts, np.int64)

    blocks, replies = blocks.select("block", "stream"), None
    tallies = np.zeros((order, 6), np.int64)
    tally_sums = [F.sum(F.col("tally")[i]) for i in range(6)]
    try:
        for length in range(order, 0, -1):
            replies = count_ngrams(length, replies)
        for length, *tally in (
            counts.read().groupBy("length").agg(*tally_sums).collect()
        ):
            tallies[length - 1] = tally
    except BaseException:
        counts.close()
        raise
    discounts = np.array([[0.0, *estimate_discounts(tally[1:5])] for tally in tallies])
    root = np.array([0, *tallies[0, :3], tallies[0, 3:].sum()])
    vocabulary_size = max(END + int(tallies[0, 1:].sum()) + 1, min_vocabulary_size)
    dtype = np.min_scalar_type(tallies[-1, 0])
    return LanguageModel(
        order, vocabulary_size, shards, route, counts, discounts, root, dtype
    )


def estimate_discounts(frequencies: np.ndarray) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams with a count of 1, 2, 3 and 4."""
    if not frequencies.all():
        return FALLBACK_DISCOUNTS
    ratio = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
    counts = np.arange(1, 4)
    discounts = counts - (counts + 1) * ratio * frequencies[1:] / frequencies[:-1]
    return tuple(discounts) if (discounts > 0).all() else FALLBACK_DISCOUNTS


def score(
    model: LanguageModel,
    blocks: DataFrame,
    shares: Callable[[np.ndarray], np.ndarray] = np.ones_like,
) -> DataFrame:
    """Score each document in `blocks`, which must be materialized because it is read twice.

    Replaces `stream` with two array columns holding one entry per document: `n_tokens`, which
    includes END, and `surprise`, the document's negative log-likelihood in nats.

    Tokens may belong to several classes, each with a full-size vocabulary. In that case, `shares`
    maps each token to the fraction of the uniform base distribution allocated to its class.
    """
    order = model.order
    shards = model.shards
    route = model.route
    model_summary = model._replace(counts=None)

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, stream in _iter_token_streams(batches):
            keys = _deduplicate_sorted(
                np.concatenate(list(_iter_lookup_keys(stream, order)))
            )
            yield from route.send(
                block_id, _assign_shards(keys, shards), keys
            ).to_batches()

    def score_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        stream = unpack_stream(block["stream"][0].as_py())
        offsets = np.append(0, np.flatnonzero(stream == END) + 1)
        surprisal = segment_sums(
            _compute_surprisal(model_summary, stream, replies, shares),
            offsets,
            np.float64,
        )
        block = block.drop_columns("stream").append_column(
            "n_tokens", pa.array([np.diff(offsets)])
        )
        return block.append_column("surprise", pa.array([surprisal]))

    def handle_requests(requests: GroupedData) -> DataFrame:
        counts_df = model.counts.read().select("shard", "keys", "statistics", "width")
        return requests.cogroup(counts_df.groupBy("shard")).applyInArrow(
            lambda shard_requests, shard_counts: _lookup_counts(
                shard_requests, shard_counts, model_summary.dtype
            ),
            MESSAGE_SCHEMA,
        )

    requests = blocks.select("block", "stream").mapInArrow(
        send_requests, MESSAGE_SCHEMA
    )
    replies = route.ask(requests, 0, handle_requests, model.dtype, _STATISTICS)
    score_schema = StructType.fromDDL("n_tokens array<bigint>, surprise array<double>")
    cogrouped = blocks.groupBy("block").cogroup(replies)
    return cogrouped.applyInArrow(
        score_block, StructType([*blocks.drop("stream").schema, *score_schema])
    )


def _iter_token_streams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for block_id, stream in zip(batch["block"], batch["stream"]):
            yield block_id.as_py(), unpack_stream(stream.as_py())


def _ngrams(stream: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token as a column of token hashes, last token first.

    Positions before the start of a document are padded with BEGIN.
    """
    doc_positions = run_positions(np.roll(stream == END, 1))
    ngrams = np.empty((order, len(stream)), np.uint64)
    token_hashes = mix64(stream)
    padding = mix64(np.array([BEGIN], np.uint64))
    for lag in range(order):
        ngrams[lag] = np.where(
            doc_positions >= lag, np.roll(token_hashes, lag), padding
        )
    return ngrams


def _keys(ngrams: np.ndarray) -> np.ndarray:
    """Hash each column as a weighted sum."""
    return sum(
        tokens * factor for tokens, factor in zip(ngrams, odd_constants(0, len(ngrams)))
    )


def _assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(shards) >> 32).astype(np.min_scalar_type(shards))


def _deduplicate_sorted(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[run_starts(keys)]


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices that reconstruct the input."""
    # Presort the hashes with their indices in the low bits, so the slower argsort gets nearly
    # sorted input.
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    presorted = keys[order]
    exact_order = np.argsort(presorted, kind="stable")
    sorted_keys = presorted[exact_order]
    inverse = np.empty(len(keys), np.int64)
    is_first = run_starts(sorted_keys)
    inverse[order[exact_order]] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], inverse


def _gather_first_occurrences(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]` with zeros for repeated indices. Every index must occur."""
    first_positions = np.full(len(values), len(indices))
    result = np.zeros(len(indices), values.dtype)
    np.minimum.at(first_positions, indices, np.arange(len(indices)))
    result[first_positions] = values
    return result


def _merge_shard_counts(received: pa.Table, length: int, n_values: int) -> pa.Table:
    """Sum a shard's partial counts and reply with each total to the first block that sent the key.

    `tally` holds the sum of all counts, then the number of keys with a count of 1, 2, 3, 4 and 5+.
    """
    received = received.sort_by("block")
    message_keys = [keys for keys, _ in parcels.unpack_each(received, n_values)]
    split_points = np.cumsum([len(keys) for keys in message_keys[:-1]], dtype=np.int64)
    keys, inverse = _unique_with_inverse(np.concatenate(message_keys))
    statistics = np.zeros((n_values, len(keys)), np.int64)
    for indices, (_, values) in zip(
        np.split(inverse, split_points), parcels.unpack_each(received, n_values)
    ):
        for totals, partials in zip(statistics, values):
            np.add.at(totals, indices, partials)
    tally = np.bincount(np.minimum(statistics[0], 5), minlength=6)
    tally[0] = statistics[0].sum()
    replies = parcels.reply(
        received,
        np.split(_gather_first_occurrences(statistics[0], inverse), split_points),
    )
    replies = replies.to_struct_array().combine_chunks()
    statistics = statistics.astype(np.min_scalar_type(statistics.max()))
    return pa.table(
        {
            "shard": received["shard"][:1],
            "length": pa.array([length], pa.int32()),
            "keys": [parcels.pack_keyed(keys)],
            "statistics": [pack(statistics.ravel())],
            "width": pa.array([statistics.itemsize], pa.int32()),
            "tally": [tally],
            "replies": pa.ListArray.from_arrays([0, len(replies)], replies),
        }
    )


def _lower_order_counts(
    stream: np.ndarray, inverse: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute partial lower-order statistics from the counts of the n-grams ending at each token.

    `inverse` maps each token position to the index of its lower-order key.
    """
    nonzero = np.flatnonzero(counts)
    counts = counts[nonzero]
    contexts = _context_indices(stream, inverse)[nonzero]
    n_keys = inverse.max() + 1
    statistics = np.zeros((_STATISTICS, n_keys), np.int64)
    np.add.at(statistics[0], inverse[nonzero], 1)
    np.add.at(statistics[1], contexts, counts)
    np.add.at(statistics.ravel(), (1 + np.minimum(counts, 3)) * n_keys + contexts, 1)
    return statistics


def _context_indices(stream: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    """Return the key index of each token's preceding context, given one order's inverse indices."""
    return np.where(np.roll(stream == END, 1), inverse[-1], np.roll(inverse[:-1], 1))


def _iter_lookup_keys(
    stream: np.ndarray, order: int, shortest: int = 1
) -> Iterator[np.ndarray]:
    """Yield one array of keys per n-gram length from `shortest` to `order`.

    Each holds the key of the n-gram ending at each token, followed by the all-BEGIN n-gram's key.
    """
    ngrams = _ngrams(stream, order)
    padding = mix64(np.full((order, 1), BEGIN, np.uint64))
    for length in range(shortest, order + 1):
        yield np.append(_keys(ngrams[:length]), _keys(padding[:length]))


def _lookup_counts(
    requests: pa.Table, shard_counts: pa.Table, dtype: np.dtype
) -> pa.Table:
    levels = []
    for row in shard_counts.to_pylist():
        stored_keys = parcels.unpack_keyed(row["keys"])[0]
        values = unpack(row["statistics"], np.dtype(f"u{row['width']}"))
        levels.append((stored_keys, values.reshape(-1, len(stored_keys))))

    def lookup_statistics(keys: np.ndarray) -> np.ndarray:
        statistics = np.zeros((_STATISTICS, len(keys)), dtype)
        for stored_keys, values in levels:
            found, indices = find_sorted(stored_keys, keys)
            found = np.flatnonzero(found)
            for output_row, row in zip(statistics, values):
                output_row[found] = row[indices]
        return statistics

    return parcels.reply(
        requests, (lookup_statistics(keys) for keys, _ in parcels.unpack_each(requests))
    )


def _compute_surprisal(
    model: LanguageModel, stream: np.ndarray, replies: pa.Table, shares: Callable
) -> np.ndarray:
    """Compute per-token surprisal, interpolating from the uniform base up to the highest order."""
    levels = [
        _unique_with_inverse(keys) for keys in _iter_lookup_keys(stream, model.order)
    ]
    keys = _deduplicate_sorted(np.concatenate([level_keys for level_keys, _ in levels]))
    shards = _assign_shards(keys, model.shards)
    statistics = model.route.receive(replies, shards, model.dtype, _STATISTICS)
    levels = [
        (statistics.take(np.searchsorted(keys, level_keys), 1), inverse)
        for level_keys, inverse in levels
    ]
    probability = shares(stream) / (model.vocabulary_size - END)
    for length, discounts in enumerate(model.discounts, 1):
        if length == 1:
            total = model.root[1]
            backoff_mass = discounts[1:] @ model.root[2:]
        else:
            context_stats, inverse = levels[length - 2]
            contexts = _context_indices(stream, inverse)
            backoff_mass = sum(
                discount * row
                for discount, row in zip(discounts[1:], context_stats[2:])
            )
            total = context_stats[1][contexts]
            backoff_mass = backoff_mass[contexts]
        (counts, *_), inverse = levels[length - 1]
        mass = (counts - discounts.take(np.minimum(counts, 3)))[inverse[:-1]]
        mass += backoff_mass * probability
        np.divide(mass, total, out=probability, where=total > 0)
    return -np.log(probability)
