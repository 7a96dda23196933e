"""Classify document quality by perplexity under a Kneser-Ney model trained on trusted text.

Tokenization is word-level, and the vocabulary includes every training word. An out-of-vocabulary
word gets the probability of a single unknown word with the same shape (first and last byte class).
Repetitive text consists of likely words and would otherwise score as good prose, so a word's first
consecutive repeat maps to a separate token, and further repeats to a token excluded from training.
"""

import math
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm import kneser_ney
from quartermill.llm.arrays import run_positions, run_starts
from quartermill.llm.kneser_ney import END, FIRST_FREE_ID, pack_stream, unpack_stream
from quartermill.llm.words import ROW_BYTES, Words, text_chunks, select_texts
from quartermill.operators.lookups import broadcast_if_small, enrich_skewed
from quartermill.session import default_settings
from quartermill.workspace import ScratchTable, materialize

BLOCK_BYTES = 8 * 1024**2
BLOCKS_PER_SHARD = 2
# Each scoring batch rescans the texts and the model, so the batch count is capped and a large
# corpus uses larger batches.
TURN_BYTES = 16 * 1024**2
MAX_TURNS = 6

# Byte classes that define word shapes. All other bytes, including non-ASCII, count as lowercase.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"\"'()[]-",
    b"#$%&*+/<=>@\\^_`{|}~",
)
STUTTER = FIRST_FREE_ID
FIRST_SHAPE = FIRST_FREE_ID + 1
# A word's token id is its hash with its shape in the low byte. Other ids are their own shape.
N_SHAPES = 256

# Pad smaller vocabularies to this size so unseen words get a low probability even in a small model.
MIN_VOCABULARY = 1 << 16

# Token count at which sampling noise doubles the variance of a text's log-perplexity.
SHORT_TOKENS = 32
# Prior spread used for the first text, since one sample has none: a quantile of twice the median.
FIRST_SPREAD = math.log(2)

_ENCODED = "documents array<struct<doc_id: bigint, lang: string, drawn: boolean>>, stream binary"

# Every step is materialized, so Spark can clean up its shuffle files as soon as it finishes.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.9,
    tolerance: float = 4.0,
    pooled_weight: float = 5.0,
    **model_options: int,
) -> DataFrame:
    """Return `doc_id, lang, n_tokens, perplexity, max_perplexity, kept` for each row.

    Each language's threshold is derived from the log-perplexity of its held-out trusted documents:
    the median plus `tolerance` times the distance from the median to `quantile`. Perplexity is
    noisier for short texts, so they get a looser threshold and less weight in the quantiles.

    Per-language quantiles are shrunk towards the quantiles pooled over all languages, which are
    weighted as `pooled_weight` documents. A null language, or one without held-out documents, falls
    back to the pooled quantiles. One held-out document is enough to set a threshold; with none, no
    threshold applies. Null and empty texts are always rejected. `model_options` are passed to
    `compute_perplexities`.
    """
    n_rows = docs.count()
    scored = materialize(
        compute_perplexities(docs, trusted_ids, **model_options), n_rows
    )
    held_out = scored.filter(F.col("held_out") & (F.col("n_tokens") > 1))
    noise_scale = F.sqrt(1 + SHORT_TOKENS / F.col("n_tokens"))
    levels = F.array(F.lit(0.5), F.lit(quantile))
    weights = F.ceil(SHORT_TOKENS / noise_scale**2)
    quantiles = F.percentile(F.round(F.log("perplexity"), 3), levels, weights)
    median, count = quantiles[0], F.count("*")
    spread = quantiles[1] - median
    pooled_spread = F.try_divide((count - 1) * spread + FIRST_SPREAD, count)
    pooled_stats = held_out.agg(
        median.alias("median"), pooled_spread.alias("spread")
    ).first()
    lang_stats = F.struct(
        median.alias("median"), spread.alias("spread"), count.alias("count")
    )
    by_language = materialize(
        held_out.groupBy("lang").agg(lang_stats.alias("own")), n_rows
    )
    scored = enrich_skewed(scored, by_language, ["lang"], ["own"])

    def apply_shrinkage(stat_name: str) -> Column:
        prior = F.lit(pooled_stats[stat_name]).cast("double")
        lang_weight = F.col("own.count") / (F.col("own.count") + pooled_weight)
        return prior + F.zeroifnull(lang_weight * (F.col("own")[stat_name] - prior))

    threshold = F.exp(
        apply_shrinkage("median") + tolerance * apply_shrinkage("spread") * noise_scale
    )
    is_within_threshold = F.coalesce(F.col("perplexity") <= threshold, F.lit(True))
    return scored.select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        threshold.alias("max_perplexity"),
        (is_within_threshold & (F.col("n_tokens") > 1)).alias("kept"),
    )


def compute_perplexities(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    hold_out_every: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a language model on the documents in `trusted_ids`, and score every row with it.

    Returns `doc_id, lang, held_out, n_tokens, perplexity`. One in `hold_out_every` trusted texts is
    held out so that it scores like unseen text; the rest are used in full for training. Every text
    has an end token, so an empty text also has a perplexity. Rows are not deduplicated.

    The corpus is tokenized one batch at a time, so `docs` is scanned several times. Materialize it
    first if it is expensive to compute or nondeterministic.
    """
    is_sampled = F.pmod(F.xxhash64("text"), F.lit(hold_out_every)) == 0
    texts = select_texts(docs, F.col("lang").cast("string").alias("lang"))
    texts = texts.select("doc_id", "lang", is_sampled.alias("drawn"), "text")
    trusted = trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
    trusted = broadcast_if_small(materialize(trusted, trusted_ids.count()))
    training = texts.join(trusted, "doc_id", "left_semi").filter(~F.col("drawn"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    n_shards = total_bytes // (block_bytes * BLOCKS_PER_SHARD) + 1

    with default_settings(docs.sparkSession, _FREE_SHUFFLES):
        with _materialize_blocks(
            _encode_blocks(training, block_bytes, for_training=True), n_shards
        ) as blocks:
            shape_probs = _estimate_shape_probabilities(blocks)
            model = kneser_ney.train(blocks, MIN_VOCABULARY, order, n_shards)
        with closing(model):
            scored = _score_in_batches(
                model, shape_probs, texts, total_bytes, block_bytes
            )
    scored = scored.select(F.inline(F.arrays_zip("documents", "n_tokens", "surprise")))
    scored = scored.select("documents.*", "n_tokens", "surprise").join(
        trusted, "doc_id", "left"
    )
    return scored.select(
        "doc_id",
        "lang",
        (F.col("drawn") & F.col("trusted").isNotNull()).alias("held_out"),
        "n_tokens",
        F.exp(F.col("surprise") / F.col("n_tokens")).alias("perplexity"),
    )


def _score_in_batches(
    model: kneser_ney.LanguageModel,
    shape_probs: np.ndarray,
    texts: DataFrame,
    size: int,
    block_bytes: int,
) -> DataFrame:
    """Score texts in batches, so only one batch's tokens and n-gram lookups are on disk at once."""
    n_batches = min(size // TURN_BYTES + 1, MAX_TURNS)
    results = []
    # Each batch keeps few rows per partition, so coalesce: fuller blocks need fewer n-gram lookups.
    n_tasks = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        size // (n_batches * block_bytes),
    )
    for batch_id in range(n_batches):
        batch = texts.filter(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_batches)) == batch_id
        )
        with _materialize_blocks(
            _encode_blocks(batch.coalesce(n_tasks), block_bytes), n_tasks
        ) as blocks:
            scored = kneser_ney.score(
                model, blocks, lambda tokens: shape_probs[tokens.astype(np.uint8)]
            )
            results.append(materialize(scored).coalesce(n_tasks))
    return reduce(DataFrame.unionByName, results)


@contextmanager
def _materialize_blocks(blocks: DataFrame, buckets: int) -> Iterator[DataFrame]:
    table = ScratchTable(
        blocks.sparkSession, f"{_ENCODED}, block bigint", "block", buckets
    )
    with closing(table):
        table.append(blocks)
        yield table.read()


def _words_to_tokens(words: Words) -> np.ndarray:
    """Map words to token ids that distinguish consecutive repeats, and append END to each text."""
    hashes = words.hashes()
    is_run_start = run_starts(hashes)
    is_run_start[words.offsets[:-1][words.counts > 0]] = True
    repeats = run_positions(is_run_start)
    classes = np.zeros(256, np.int64)
    n_classes = len(BYTE_CLASSES) + 1
    for class_id, members in enumerate(BYTE_CLASSES, 1):
        classes[list(members)] = class_id
    first_class = classes[words.data[words.starts]]
    last_class = classes[words.data[words.ends - 1]]
    shapes = FIRST_SHAPE + (repeats * n_classes + first_class) * n_classes + last_class
    tokens = hashes * np.uint64(N_SHAPES) + shapes.astype(np.uint64)
    tokens[repeats > 1] = STUTTER
    return np.insert(tokens, words.offsets[1:], END)


def _encode_blocks(
    texts: DataFrame, block_bytes: int, for_training: bool = False
) -> DataFrame:
    """Tokenize texts into blocks of `documents` (non-text columns), `stream` and a `block` id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_chunks(batches, block_bytes):
            tokens = [
                _words_to_tokens(Words(chunk["text"])) for chunk in text_chunks([block])
            ]
            tokens = np.concatenate(tokens)
            stream = pack_stream(tokens[tokens != STUTTER] if for_training else tokens)
            documents = block.drop_columns("text").to_struct_array()
            documents = pa.ListArray.from_arrays([0, len(block)], documents)
            yield pa.record_batch({"documents": documents, "stream": [stream]})

    return texts.mapInArrow(encode, _ENCODED).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _estimate_shape_probabilities(blocks: DataFrame) -> np.ndarray:
    """Return each shape's relative frequency in the training text, with add-one smoothing."""

    def count_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stream in batch["stream"]:
                shapes = unpack_stream(stream.as_py()).astype(np.uint8)
                counts = np.bincount(shapes, minlength=N_SHAPES)
                yield pa.record_batch({"shape": np.arange(N_SHAPES), "count": counts})

    totals = (
        blocks.mapInArrow(count_shapes, "shape bigint, count bigint")
        .groupBy("shape")
        .sum("count")
    )
    counts = np.ones(N_SHAPES)
    for shape, total in totals.collect():
        counts[shape] += total
    return counts / counts.sum()
