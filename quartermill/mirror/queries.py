"""Mirror jobs over a dataset: `stored_files` seeds the mirror, `remote_files` acts as the server."""

from pyspark.sql import DataFrame, SparkSession

from quartermill.mirror import audits, listings
from quartermill.mirror.index import publish_index_pages
from quartermill.mirror.planning import preview_sync
from quartermill.mirror.servers import RecordedServer
from quartermill.mirror.sync import restore_mirror, synchronise
from quartermill.sinks.files import raise_on_errors
from quartermill.sources.datasets import MIRROR_TABLES, read_table, read_tables
from quartermill.sources.file_store import FileStore
from quartermill.sources.files import scan_manifest
from quartermill.workspace import new_run_folder


def sync_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync every folder with its source and report each file's action and status."""
    pages, remote, stored = read_tables(spark, data_dir, *MIRROR_TABLES)
    mirror = restore_mirror(stored, new_run_folder(spark, "mirror"))
    return synchronise(pages, RecordedServer(remote), mirror.root).files.drop("error")


def plan_mirror_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a sync would add, update, keep, delete and download in each folder."""
    return preview_sync(*read_tables(spark, data_dir, *MIRROR_TABLES))


def scan_mirror_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the file system for each crawled folder's files, sizes and modification times."""
    pages, stored = read_tables(spark, data_dir, "listing_pages", "stored_files")
    return scan_manifest(pages, restore_mirror(stored, new_run_folder(spark, "mirror")))


def fetch_listed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed file's size, checksum and modification time, or its fetch error."""
    pages, remote = read_tables(spark, data_dir, "listing_pages", "remote_files")
    files = listings.listed_files(listings.latest_listings(pages))
    return RecordedServer(remote, match_on=["url"]).describe(files)


def index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an index page for every stored folder."""
    stored = read_table(spark, data_dir, "stored_files")
    published = publish_index_pages(stored, FileStore(new_run_folder(spark, "mirror")))
    return raise_on_errors(published).drop("name")


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the links on every crawled page and whether each is safe to mirror."""
    return listings.classify_links(read_table(spark, data_dir, "listing_pages"))


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files that were added, removed or re-added between crawls."""
    return listings.detect_listing_changes(read_table(spark, data_dir, "listing_pages"))


def mirror_content_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mirror and server content to detect changes made without a newer timestamp."""
    return audits.audit_contents(
        *read_tables(spark, data_dir, "stored_files", "remote_files")
    )


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate content in the mirror and the storage it uses."""
    return audits.find_duplicates(read_table(spark, data_dir, "stored_files"))


def mirror_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each folder's sync lag, to help decide which folders to sync more often."""
    return audits.measure_sync_lag(
        *read_tables(spark, data_dir, "stored_files", "remote_files")
    )


def reclaimable_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the mirror and report the storage still used by deleted files in each folder."""
    pages, remote, stored = read_tables(spark, data_dir, *MIRROR_TABLES)
    mirror = restore_mirror(stored, new_run_folder(spark, "mirror"))
    synchronise(pages, RecordedServer(remote), mirror.root)
    return audits.compute_reclaimable_space(pages, mirror)
