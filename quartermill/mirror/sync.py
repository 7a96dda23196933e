"""Synchronise every mirrored folder with its source.

The phases run in a fixed order, and a failure skips later phases only for the affected
folder: a failed copy prevents deletions, and any failure prevents the index page update.

No separate checkpoint is needed. Files are written atomically with their source's
modification time, so an interrupted sync can be resumed by rerunning it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.times import http_date_millis
from quartermill.mirror.failures import summarise_failures
from quartermill.mirror.index import publish_index_pages
from quartermill.mirror.listings import FILE_PREFIX, latest_listings, listed_files
from quartermill.mirror.planning import COPY_ACTIONS, FILE_KEY, plan_sync
from quartermill.mirror.servers import Server
from quartermill.operators.batches import spread
from quartermill.sinks.files import delete_files, put_files, raise_on_errors
from quartermill.sources.file_store import FileStore
from quartermill.sources.files import scan_manifest
from quartermill.workspace import materialize


@dataclass(frozen=True)
class SyncResult:
    """Per-file and per-folder outcomes of a sync.

    `files` has `folder, name, action, status, error`; the status is `done`, `failed`, or
    `skipped` for a deletion blocked by a failed copy. `folders` has `folder, status, message`;
    the status is `synced`, `refused`, `import_failed`, `delete_failed` or `index_failed`.
    """

    files: DataFrame
    folders: DataFrame


def restore_mirror(archive: DataFrame, mirror_root: str) -> FileStore:
    """Seed a mirror by writing each `folder, name, modified_ms, content` row as a file."""
    store = FileStore(mirror_root)
    store.create()
    raise_on_errors(put_files(archive, store))
    return store


def synchronise(
    pages: DataFrame,
    server: Server,
    mirror_root: str,
    prefix: str = FILE_PREFIX,
    allow_empty: bool = False,
) -> SyncResult:
    """Add, update, keep or delete files to match each folder's latest listing.

    A folder with an empty listing is refused and left unchanged, unless `allow_empty` is set.
    """
    store = FileStore(mirror_root)
    listings = materialize(latest_listings(pages, prefix, allow_empty))
    plan = plan_changes(listings, server, store)

    copies = copy_files(plan, server, store)
    orphans = plan.filter(F.col("action") == "delete").select(*FILE_KEY, "action")
    deletions = delete_files(
        spread(_exclude_failed_folders(orphans, copies), *FILE_KEY), store
    )
    changes = copies.unionByName(deletions)
    files_to_index = listings.filter(~F.col("refused")).select(
        "folder", F.explode_outer("names").alias("name")
    )
    index_pages = publish_index_pages(
        _exclude_failed_folders(files_to_index, changes), store
    )

    return SyncResult(
        files=_file_outcomes(plan, changes),
        folders=_folder_outcomes(listings, copies, deletions, index_pages),
    )


def plan_changes(listings: DataFrame, server: Server, store: FileStore) -> DataFrame:
    """Compare the listings with the store and materialize the plan before any file is modified."""
    source = server.headers(listed_files(listings)).select(
        *FILE_KEY, "url", http_date_millis("last_modified").alias("modified_ms")
    )
    target = scan_manifest(listings.filter(~F.col("refused")), store)
    return materialize(plan_sync(source, target).drop("modified_ms"))


def copy_files(plan: DataFrame, server: Server, store: FileStore) -> DataFrame:
    """Fetch and store the plan's new and changed files, returning `folder, name, action, error`."""
    downloads = server.download(
        plan.filter(F.col("action").isin(*COPY_ACTIONS))
    ).select(
        *FILE_KEY,
        "action",
        "content",
        http_date_millis("last_modified").alias("modified_ms"),
        "error",
    )
    return put_files(downloads, store).drop("modified_ms")


def _exclude_failed_folders(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Filter out files whose folder has any error in `outcomes`."""
    failed_folders = outcomes.filter(F.isnotnull("error")).select("folder").distinct()
    return files.join(failed_folders, "folder", "left_anti")


def _file_outcomes(plan: DataFrame, changes: DataFrame) -> DataFrame:
    attempted = changes.select(*FILE_KEY, "error", F.lit(True).alias("tried"))
    status = (
        F.when(F.isnotnull("error"), "failed")
        .when(F.col("tried") | (F.col("action") == "keep"), "done")
        .otherwise("skipped")
    )
    return plan.join(attempted, FILE_KEY, "left").select(
        *FILE_KEY, "action", status.alias("status"), "error"
    )


def _folder_outcomes(
    listings: DataFrame, copies: DataFrame, deletions: DataFrame, index_pages: DataFrame
) -> DataFrame:
    def tag_phase(outcomes: DataFrame, phase: str) -> DataFrame:
        error = F.concat("name", F.lit(": "), "error").alias("error")
        return outcomes.select(
            "folder", F.lit(f"{phase}_failed").alias("failure"), error
        )

    outcomes = (
        tag_phase(copies, "import")
        .union(tag_phase(deletions, "delete"))
        .union(tag_phase(index_pages, "index"))
    )
    failures = summarise_failures(
        outcomes.filter(F.isnotnull("error")), ["folder", "failure"]
    )
    is_refused = F.col("refused")
    return listings.join(failures, "folder", "left").select(
        "folder",
        F.coalesce(F.when(is_refused, "refused"), "failure", F.lit("synced")).alias(
            "status"
        ),
        F.coalesce(
            F.when(is_refused, "the latest page lists no files"), "message"
        ).alias("message"),
    )
