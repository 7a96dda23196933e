"""Maintain each cell's current state incrementally from revision notices, avoiding full reloads."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.times import epoch_seconds, moment
from quartermill.quality.validation import deduplicate_observations
from quartermill.series.points import (
    CELL_KEY,
    get_max_row_per_cell,
    clean_observation_keys,
)
from quartermill.sinks.keyed_table import KeyedTable

# Sort order for cell versions. Loaded rows have a null revision_id, so notices win ties.
VERSION_ORDER = ("released_at", "revision_id")

CELL_SCHEMA = """series_id string, year int, period string, value double, footnote_codes string,
    revision_id bigint, released_at timestamp_ntz, withdrawn boolean"""


def get_cell_table(
    spark: SparkSession, path: str, bucket_by: str | None = None
) -> KeyedTable:
    """Return the cell table at `path`. Merging notices is idempotent and order-independent."""
    return KeyedTable(
        spark,
        path,
        CELL_SCHEMA,
        CELL_KEY,
        VERSION_ORDER,
        deleted="withdrawn",
        bucket_by=bucket_by,
    )


def add_version_columns(df: DataFrame) -> DataFrame:
    """Add default `revision_id` and `withdrawn` columns to align loaded rows with notices."""
    return df.withColumns(
        {"revision_id": F.lit(None).cast("bigint"), "withdrawn": F.lit(False)}
    )


def get_latest_loaded_cells(observations: DataFrame) -> DataFrame:
    """Return the latest loaded row per cell as the base version for applying notices."""
    return add_version_columns(
        deduplicate_observations(observations).drop("source_rows")
    )


def apply_notices(versions: DataFrame, notices: DataFrame) -> DataFrame:
    """Return the latest row per cell across `versions` and `notices`, dropping withdrawn cells."""
    columns = [*VERSION_ORDER, "value", "withdrawn"]
    candidates = versions.select(*CELL_KEY, *columns).union(
        notices.select(*CELL_KEY, *columns)
    )
    latest = get_max_row_per_cell(candidates, columns)
    return latest.filter(~F.col("withdrawn")).select(*CELL_KEY, "value", "released_at")


def get_cells_as_of(
    observations: DataFrame, notices: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the cells as of `cutoff` (exclusive), ignoring notices not yet received by then."""
    is_released, is_received = (
        F.col(name) < moment(cutoff) for name in ("released_at", "received_at")
    )
    base_versions = add_version_columns(
        clean_observation_keys(observations.filter(is_released))
    )
    received_notices = clean_observation_keys(notices.filter(is_released & is_received))
    return apply_notices(base_versions, received_notices)


def batch_by_received_time(notices: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split notices into consecutive batches covering equal `received_at` intervals."""
    received_ts = epoch_seconds("received_at")
    min_ts, max_ts = notices.agg(F.min(received_ts), F.max(received_ts)).first()
    if min_ts is None:
        return []
    batch_index = F.floor(
        (received_ts - min_ts) / ((max_ts - min_ts) // num_batches + 1)
    )
    return [notices.filter(batch_index == i) for i in range(num_batches)]


def merge_notices(table: KeyedTable, batches: Iterable[DataFrame]) -> DataFrame:
    """Merge batches of notices into the cell table and return its rows with an `origin` column."""
    for notices in batches:
        table.merge(notices)
    origin = F.when(F.isnull("revision_id"), "base").otherwise("revision")
    return table.read().select(
        *CELL_KEY, "value", "released_at", origin.alias("origin")
    )
