"""Skew-aware joins that choose a join strategy from measured table sizes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from quartermill.functions.columns import ColumnLike, quote_identifier
from quartermill.operators.relational import left_enrich, project_columns
from quartermill.session import get_conf_bytes

# Broadcast threshold for tables that are inherently small, such as a single series.
SMALL_TABLE_BYTES = 32 * 1024**2
# A key is hot if it has this fraction of the sampled facts. At most 1 / HOT_KEY_FRACTION keys can.
HOT_KEY_FRACTION = 0.002
SAMPLE_FRACTION = 0.01
# Maximum Bloom filter size in 64-bit words, which also caps the rows broadcast per filter.
BLOOM_WORDS = 2**21
# This load factor gives a false positive rate of about 1%.
KEYS_PER_WORD = 4


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame. Triggers a full scan."""

    def field_size(field: StructField) -> Column:
        column = F.col(quote_identifier(field.name))
        if isinstance(field.dataType, StringType | BinaryType):
            return 8 + F.zeroifnull(F.octet_length(column))
        if isinstance(field.dataType, AtomicType):
            return F.lit(8)
        return 8 + 2 * F.zeroifnull(F.octet_length(column.cast("string")))

    return df.agg(F.zeroifnull(F.sum(sum(map(field_size, df.schema))))).first()[0]


def broadcast_if_small(df: DataFrame, max_bytes: int = SMALL_TABLE_BYTES) -> DataFrame:
    """Add a broadcast hint if the estimated size is within `max_bytes`; otherwise return `df` as is.

    Estimating the size evaluates the DataFrame, so materialize it first if it is expensive.
    """
    return F.broadcast(df) if estimate_size_bytes(df) <= max_bytes else df


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def frequent_values(df: DataFrame, column: Column, min_fraction: float) -> DataFrame:
    """Find the values that occur in at least `min_fraction` of rows, as `value, rows`, in one pass.

    Uses a fixed-size frequent-items sketch with an error of at most a quarter of that fraction, so
    every value at or above the threshold is returned, and none below half of it.
    """
    top_k = F.call_function(
        "approx_top_k",
        column,
        F.lit(int(2 / min_fraction)),
        F.lit(int(16 / min_fraction)),
    )
    return (
        df.agg(top_k.alias("top"), F.count("*").alias("total"))
        .select(F.inline("top").alias("value", "rows"), "total")
        .filter(F.col("rows") >= 0.75 * min_fraction * F.col("total"))
        .drop("total")
    )


def enrich_skewed(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    max_bytes: int | None = None,
) -> DataFrame:
    """Return the same rows as `left_enrich`, without shuffling a hot key's facts to a single task.

    A dimension within `max_bytes` (default: the session's threshold) is broadcast. Otherwise, hot
    keys are detected from a sample. Their facts are broadcast-joined to the few matching dimension
    rows, and only the remaining facts are shuffled. Sampling affects only performance.
    """
    dimension = dimension.select(*on, *columns)
    if estimate_size_bytes(dimension) <= (
        max_bytes or broadcast_limit(facts.sparkSession)
    ):
        return left_enrich(facts, F.broadcast(dimension), on, columns)

    # Cast the join keys so both sides hash identically, even if one is int and the other bigint.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(facts.schema[name].dataType) for name in on)
    )
    sample = facts.select(*on).sample(SAMPLE_FRACTION, seed=0)
    hot_keys = [
        row["value"]
        for row in frequent_values(sample, key_hash, HOT_KEY_FRACTION).collect()
    ]
    if not hot_keys:
        return left_enrich(facts, dimension, on, columns)
    is_hot = key_hash.isin(hot_keys)
    hot_rows = left_enrich(
        facts.filter(is_hot), broadcast_if_small(dimension.filter(is_hot)), on, columns
    )
    return hot_rows.unionByName(
        left_enrich(facts.filter(~is_hot), dimension, on, columns)
    )


def semi_join_skewed(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join the facts to `keys`, which must be distinct, handling skew like `enrich_skewed`."""
    flagged = enrich_skewed(
        facts, keys.withColumn("_found", F.lit(True)), keys.columns, ["_found"]
    )
    return flagged.filter("_found").drop("_found")


def bloom_semi_join(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the same rows as `semi_join_skewed`, but drop most unmatched facts before any shuffle."""
    if estimate_size_bytes(keys) > broadcast_limit(facts.sparkSession):
        candidates, _ = split_by_bloom_filter(facts, keys)
        return semi_join_skewed(candidates, keys)
    return project_columns(
        facts.join(F.broadcast(keys), keys.columns, "left_semi"), facts.columns
    )


def split_by_bloom_filter(
    facts: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split facts into possible matches of `keys` and definite non-matches, without shuffling them.

    Only a Bloom filter of bounded size is broadcast. Exceeding its capacity increases false
    positives, but never causes false negatives.
    """
    key_columns = [
        F.col(quote_identifier(name)).try_cast(facts.schema[name].dataType)
        for name in keys.columns
    ]
    probe = _bloom_probe(
        key_columns, min(keys.count() // KEYS_PER_WORD + 1, BLOOM_WORDS)
    )
    probed = facts.withColumns(probe).join(
        F.broadcast(_build_bloom_filter(keys, probe)), "_word", "left"
    )
    may_match = F.col("_known").bitwiseAND(F.col("_bits")).eqNullSafe(F.col("_bits"))
    return tuple(
        project_columns(probed.filter(condition), facts.columns)
        for condition in (may_match, ~may_match)
    )


def join_wide(
    keys: DataFrame,
    wide_table: DataFrame,
    on: Sequence[str],
    max_bytes: int = SMALL_TABLE_BYTES,
) -> DataFrame:
    """Join `keys` to a table of wide rows, such as file contents, shuffling few of the wide rows.

    Spark estimates a table by its compressed size and might broadcast the wide rows. Instead,
    `keys` is broadcast if it is within `max_bytes`. Otherwise, the wide rows are prefiltered with
    a Bloom filter of the join keys, and only those that pass are shuffled.
    """
    if estimate_size_bytes(keys) <= max_bytes:
        return F.broadcast(keys).join(wide_table, list(on))
    probe = _bloom_probe(on, BLOOM_WORDS)
    candidates = (
        wide_table.withColumns(probe)
        .join(F.broadcast(_build_bloom_filter(keys, probe)), "_word")
        .filter(F.col("_known").bitwiseAND(F.col("_bits")) == F.col("_bits"))
        .drop("_known", *probe)
    )
    return keys.hint("shuffle_hash").join(candidates, list(on))


def _bloom_probe(key_columns: Sequence[ColumnLike], n_words: int) -> dict[str, Column]:
    return {
        "_word": F.pmod(F.xxhash64(*key_columns), F.lit(n_words)),
        "_bits": reduce(
            Column.bitwiseOR,
            (_bit_mask(F.hash(F.lit(seed), *key_columns)) for seed in range(3)),
        ),
    }


def _build_bloom_filter(keys: DataFrame, probe: dict[str, Column]) -> DataFrame:
    return (
        keys.withColumns(probe).groupBy("_word").agg(F.bit_or("_bits").alias("_known"))
    )


def _bit_mask(hash_value: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(hash_value, F.lit(64))
    )
