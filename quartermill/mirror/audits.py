"""Audit the state of the mirror. Files are compared by digest to avoid shuffling their content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.times import http_date_millis
from quartermill.mirror.index import INDEX_PAGE
from quartermill.mirror.planning import FILE_KEY, is_up_to_date
from quartermill.sources.file_store import FileStore
from quartermill.sources.files import scan_manifest


def audit_contents(stored_files: DataFrame, remote_files: DataFrame) -> DataFrame:
    """Return each file's `state`, plus its `size_change` when both sides have content.

    A `silent_change` is a file that changed at the source without a newer modification time, so
    no sync will fetch it.
    """
    fingerprint = F.struct(
        F.sha2("content", 256).alias("digest"),
        F.octet_length("content").cast("bigint").alias("size"),
    )
    is_reachable = F.isnull("error") & F.isnotnull("content")
    stored = stored_files.select(*FILE_KEY, fingerprint.alias("stored"), "modified_ms")
    remote = remote_files.select(
        *FILE_KEY,
        F.when(is_reachable, fingerprint).alias("remote"),
        is_reachable.alias("reachable"),
        http_date_millis("last_modified").alias("source_ms"),
    )
    state = (
        F.when(F.isnull("reachable"), "only_stored")
        .when(~F.col("reachable"), "unreachable")
        .when(F.isnull("stored"), "only_remote")
        .when(F.col("stored.digest") == F.col("remote.digest"), "identical")
        .when(is_up_to_date("modified_ms", "source_ms"), "silent_change")
        .otherwise("stale")
    )
    size_change = F.col("remote.size") - F.col("stored.size")
    return (
        stored.join(remote, FILE_KEY, "full")
        .filter(F.col("name") != INDEX_PAGE)
        .select(*FILE_KEY, state.alias("state"), size_change.alias("size_change"))
    )


def find_duplicates(stored_files: DataFrame) -> DataFrame:
    """Return one row per group of identical non-empty files, with the path of the oldest copy."""
    files = stored_files.select(
        F.sha2("content", 256).alias("sha256"),
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        "folder",
        F.struct("modified_ms", F.concat("folder", "name").alias("path")).alias("copy"),
    )
    n_copies = F.count("*")
    return (
        files.filter(F.col("size_bytes") > 0)
        .groupBy("sha256", "size_bytes")
        .agg(
            n_copies.alias("copies"),
            F.count_distinct("folder").alias("folders"),
            (F.col("size_bytes") * (n_copies - 1)).alias("wasted_bytes"),
            F.min("copy")["path"].alias("first_path"),
        )
        .filter(F.col("copies") > 1)
    )


def measure_sync_lag(stored_files: DataFrame, remote_files: DataFrame) -> DataFrame:
    """Measure sync lag per source folder using only modification times.

    Counts the source `files` and how many are `missing`, `behind`, or `undated` (and therefore
    copied on every run). `max_lag_ms` is the largest lag between a stored copy and its source.
    """
    source = remote_files.select(
        *FILE_KEY, http_date_millis("last_modified").alias("source_ms")
    )
    lag = F.col("source_ms") - F.col("modified_ms")
    return (
        source.join(stored_files, FILE_KEY, "left")
        .groupBy("folder")
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.isnull("modified_ms")).alias("missing"),
            F.count_if(lag > 0).alias("behind"),
            F.count_if(F.isnull("source_ms")).alias("undated"),
            F.greatest(F.max(lag), F.lit(0)).alias("max_lag_ms"),
        )
    )


def compute_reclaimable_space(folders: DataFrame, store: FileStore) -> DataFrame:
    """Return the count and total size of soft-deleted files still in storage, per folder."""
    return (
        scan_manifest(folders, store, deleted=True)
        .groupBy("folder")
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"))
    )
