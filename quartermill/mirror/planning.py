"""Plan a sync by comparing source and target manifests of `folder, name, modified_ms`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.functions.columns import ColumnLike, as_column
from quartermill.functions.times import http_date_millis
from quartermill.mirror.index import INDEX_PAGE
from quartermill.mirror.listings import FILE_PREFIX, distinct_files, latest_listings

FILE_KEY = ["folder", "name"]
COPY_ACTIONS = ("add", "update")
ACTIONS = (*COPY_ACTIONS, "keep", "delete")


def is_up_to_date(stored_ms: ColumnLike, source_ms: ColumnLike) -> Column:
    """Check whether a copy is at least as new as its source. False if either timestamp is null."""
    return F.coalesce(as_column(stored_ms) >= as_column(source_ms), F.lit(False))


def find_stale_files(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the rows of `source` that are missing or out of date in `target`."""
    stored = target.select(*FILE_KEY, F.col("modified_ms").alias("stored_ms"))
    joined = source.join(stored, FILE_KEY, "left")
    return joined.filter(~is_up_to_date("stored_ms", "modified_ms")).select(
        source.columns
    )


def find_orphan_files(
    target: DataFrame, source: DataFrame, exclude: Sequence[str] = (INDEX_PAGE,)
) -> DataFrame:
    """Return `folder, name` for files in `target` but not in `source`, ignoring excluded names."""
    candidates = distinct_files(target.filter(~F.col("name").isin(*exclude)))
    return candidates.join(source, FILE_KEY, "left_anti")


def plan_sync(source: DataFrame, target: DataFrame) -> DataFrame:
    """Assign an `action` to every file in either manifest, using a single full outer join.

    All `source` columns are preserved. The index page is excluded because the mirror generates it.
    """
    stored = target.select(*FILE_KEY, F.col("modified_ms").alias("stored_ms"))
    action = (
        F.when(F.isnull("listed"), "delete")
        .when(F.isnull("stored_ms"), "add")
        .when(is_up_to_date("stored_ms", "modified_ms"), "keep")
        .otherwise("update")
    )
    return (
        source.withColumn("listed", F.lit(True))
        .join(stored, FILE_KEY, "full")
        .filter(~F.col("name").eqNullSafe(INDEX_PAGE))
        .select(*source.columns, action.alias("action"))
    )


def preview_sync(
    pages: DataFrame,
    remote_files: DataFrame,
    target: DataFrame,
    prefix: str = FILE_PREFIX,
) -> DataFrame:
    """Dry-run a sync and return the action counts and bytes to fetch for each folder."""
    remote = remote_files.select(
        *FILE_KEY,
        http_date_millis("last_modified").alias("modified_ms"),
        F.octet_length("content").alias("size_bytes"),
    )
    # Keep an empty listing as one row with a null name, so `pages` is scanned only once.
    listed = latest_listings(pages, prefix).select(
        "folder", "refused", F.explode_outer("names").alias("name")
    )
    is_refused = F.bool_or("refused")
    action = F.col("action")
    totals = {f"{name}s": F.count_if(action == name) for name in ACTIONS}
    totals["bytes_to_fetch"] = F.sum(
        F.when(action.isin(*COPY_ACTIONS), F.col("size_bytes"))
    )
    return (
        plan_sync(listed.join(remote, FILE_KEY, "left"), target)
        .groupBy("folder")
        .agg(
            is_refused.alias("refused"),
            *(
                F.zeroifnull(F.when(~is_refused, total)).alias(name)
                for name, total in totals.items()
            ),
        )
        .filter(F.isnotnull("refused"))
    )
