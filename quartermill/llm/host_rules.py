"""Document quality rules based on text metrics and per-host failure rates.

Spam tends to be site-wide, so a host's failure rate is also a signal for its pages that pass. Raw
rates would reject a host based on a single page, so they are shrunk towards a beta prior fitted on
all hosts (empirical Bayes). Only hosts with enough documents can deviate far from the mean.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import (
    GOLDEN_RATIO_64,
    window_coverage_mask,
    segment_ids,
    run_starts,
    segment_sums,
    window_hashes,
)
from quartermill.llm.words import Words, hash_spans, text_chunks, select_texts
from quartermill.operators.lookups import enrich_skewed
from quartermill.workspace import materialize

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH = (2.0, 1000.0)


def apply_quality_rules(
    docs: DataFrame,
    host_column: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, the text metrics and `base_failed, kept, host, host_failure_rate` per row.

    A document fails if it has fewer than `min_words` words, or too many in repeated n-grams. It is
    kept unless it fails or its host's smoothed failure rate exceeds `max_host_rate`. Null text has
    zero words. Rows without a host skip the host check, and duplicate rows are each counted.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    metrics = compute_text_metrics(
        select_texts(docs, extract_host(F.col(host_column)).alias("host"))
    )
    rule_results = materialize(
        metrics.withColumn(
            "base_failed", (F.col("n_words") < min_words) | is_repetitive
        )
    )
    enriched = enrich_skewed(
        rule_results,
        compute_host_failure_rates(rule_results),
        ["host"],
        ["host_failure_rate"],
    )
    passes_rules = ~F.col("base_failed") & (
        F.zeroifnull("host_failure_rate") <= max_host_rate
    )
    return enriched.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        passes_rules.alias("kept"),
        "host",
        "host_failure_rate"
    )


def extract_host(source: Column) -> Column:
    """Extract the lowercase host from a URL or hostname, without a leading `www.`; null if blank."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    return F.nullif(F.regexp_extract(F.lower(F.trim(source)), pattern, 1), F.lit(""))


def compute_host_failure_rates(rule_results: DataFrame) -> DataFrame:
    """Aggregate `host, base_failed` rows into `host, documents, failures, host_failure_rate`."""
    host_stats = rule_results.filter(F.col("host").isNotNull()).groupBy("host")
    host_stats = host_stats.agg(
        F.count("*").alias("documents"), F.count_if("base_failed").alias("failures")
    )
    host_stats = materialize(host_stats, rule_results.count())
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return host_stats.withColumn("host_failure_rate", smoothed_rate)


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta-binomial model to per-host `documents` and `failures` by the method of moments.

    Overdispersion across hosts gives the within-host correlation, which determines the prior's
    strength (Kleinman, "Proportions with extraneous variance", 1973).
    """
    size = F.col("documents").cast("double")
    failed = F.col("failures").cast("double")
    num_hosts, num_docs, num_failures, sum_sq_sizes, weighted_sum_sq = host_stats.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failed),
        F.sum(size * size),
        F.sum(failed * failed / size),
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH
    mean = num_failures / num_docs if num_hosts else 0.0
    strength = max_strength
    if 0 < mean < 1:
        overdispersion = (weighted_sum_sq - num_failures * mean) / (
            mean * (1 - mean)
        ) - (num_hosts - 1)
        max_overdispersion = num_docs - sum_sq_sizes / num_docs - (num_hosts - 1)
        if min(overdispersion, max_overdispersion) > 1e-6:
            strength = min(
                max(max_overdispersion / overdispersion - 1, min_strength), max_strength
            )
    return mean * strength, (1 - mean) * strength


def compute_text_metrics(texts: DataFrame) -> DataFrame:
    """Replace the `text` column, which must not be null, with the metric columns.

    The metrics count words, code points within words, symbols, non-blank lines that duplicate an
    earlier line, and words covered by trigrams that occur more than once.
    """

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_symbol = bytes(byte in SYMBOLS for byte in range(256))
        for chunk in text_chunks(batches):
            words = Words(chunk["text"])
            passthrough = chunk.drop_columns("text")
            is_char_start = ~words.is_space & (words.data & 0xC0 != 0x80)
            symbol_mask = np.frombuffer(words.data.tobytes().translate(is_symbol), bool)
            metrics = [
                words.counts,
                segment_sums(is_char_start, words.byte_offsets),
                segment_sums(symbol_mask, words.byte_offsets),
                _count_duplicate_lines(words),
                _count_repeated_words(words),
            ]
            yield pa.record_batch(
                [*passthrough.columns, *metrics],
                [*passthrough.schema.names, *METRIC_COLUMNS],
            )

    output_template = texts.drop("text").withColumns(
        dict.fromkeys(METRIC_COLUMNS, F.lit(None).cast("bigint"))
    )
    return texts.mapInArrow(compute_metrics, output_template.schema)


def _count_duplicate_lines(words: Words) -> np.ndarray:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    rows = np.searchsorted(words.byte_offsets, starts, side="right") - 1
    keys = (
        hash_spans(words.data, starts, ends) + rows.astype(np.uint64) * GOLDEN_RATIO_64
    )
    order = np.argsort(keys)
    return np.bincount(
        rows[order[~run_starts(keys[order])]], minlength=len(words.counts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WIDTH)
    rows = segment_ids(words.offsets)[starts].astype(np.uint64)
    keys = window_hashes(words.hashes(), REPEAT_WIDTH)[starts] + rows * GOLDEN_RATIO_64
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(~run_starts(keys[order]))
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    return segment_sums(
        window_coverage_mask(repeated_starts, REPEAT_WIDTH, len(words)), words.offsets
    )
