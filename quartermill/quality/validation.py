"""Row-level validation, deduplication and conflict detection for observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.numbers import varies
from quartermill.functions.quarters import PERIODS
from quartermill.functions.text import trim_to_null
from quartermill.operators.lookups import (
    SMALL_TABLE_BYTES,
    broadcast_limit,
    enrich_skewed,
    semi_join_skewed,
    estimate_size_bytes,
)
from quartermill.series.points import (
    CELL_KEY,
    aggregate_cells,
    get_max_row_per_cell,
    clean_observation_keys,
)
from quartermill.workspace import materialize

EARLIEST_YEAR = 1900


def with_rejection_reason(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a `reason` column naming the first failed validation rule, or null for valid rows."""
    keyed = observations.withColumn("key", trim_to_null("series_id"))
    rules = {
        "no_series": F.isnotnull("key"),
        "unknown_series": F.col("listed"),
        "bad_year": F.col("year").between(EARLIEST_YEAR, F.year("released_at")),
        "bad_period": F.trim("period").isin(*PERIODS),
        "no_value": F.isnotnull("value"),
    }
    failures = [
        F.when(~is_valid.eqNullSafe(True), name) for name, is_valid in rules.items()
    ]
    return _flag_in_catalog(keyed, catalog).select(
        *observations.columns, F.coalesce(*failures).alias("reason")
    )


def _flag_in_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a `listed` flag that is true when the row's `key` exists in the catalog.

    If the catalog is too large to broadcast, only the distinct keys are anti-joined against it.
    This avoids shuffling `df` as long as the unmatched keys are small enough to broadcast.
    """
    catalog_keys = catalog.select(
        F.col("series_id").alias("key"), F.lit(True).alias("listed")
    )
    if estimate_size_bytes(catalog_keys) <= broadcast_limit(df.sparkSession):
        return enrich_skewed(df, catalog_keys, ["key"], ["listed"])
    unmatched_keys = materialize(
        df.select("key").distinct().join(catalog_keys, "key", "left_anti")
    )
    unmatched_keys = unmatched_keys.withColumn("listed", F.lit(False))
    flagged = enrich_skewed(df, unmatched_keys, ["key"], ["listed"], SMALL_TABLE_BYTES)
    return flagged.withColumn("listed", F.coalesce("listed", F.isnotnull("key")))


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Return the latest row per cell, with the cell's input row count as `source_rows`.

    The latest release is kept even if its value is null. Ties are broken by `value`, then
    `footnote_codes`, both descending.
    """
    trimmed = observations.withColumn("footnote_codes", trim_to_null("footnote_codes"))
    cells = get_max_row_per_cell(
        clean_observation_keys(trimmed), ["released_at", "value", "footnote_codes"]
    )
    source_rows = F.col("rows").alias("source_rows")
    return cells.select(
        *CELL_KEY, "value", "footnote_codes", "released_at", source_rows
    )


def find_conflicts(observations: DataFrame) -> DataFrame:
    """Summarise cells with conflicting values, which the yearly sums would double-count.

    A cheap first pass finds the conflicts, so distinct values and releases are only counted for
    the affected cells.
    """
    cleaned = clean_observation_keys(observations).filter(F.isnotnull("value"))
    conflicts = aggregate_cells(cleaned, F.col("value"), conflict=varies).filter(
        "conflict"
    )
    # The grouping sets aggregate each cell twice: by value and by release.
    is_value_group = F.isnotnull("value")
    return (
        semi_join_skewed(cleaned, materialize(conflicts.select(CELL_KEY)))
        .withColumn("figure", F.col("value"))
        .groupingSets(
            [[*CELL_KEY, "value"], [*CELL_KEY, "released_at"]],
            *CELL_KEY,
            "value",
            "released_at"
        )
        .agg(F.count("*").alias("rows"), varies("figure").alias("mixed"))
        .groupBy(CELL_KEY)
        .agg(
            F.sum(F.when(is_value_group, F.col("rows"))).alias("row_count"),
            F.count_if(is_value_group).alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.bool_or("mixed").alias("within_release"),
        )
    )
