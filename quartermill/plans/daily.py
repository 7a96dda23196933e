"""The daily job: sync the mirror, load raw tables, store population snapshots, then build reports.

An exception in any stage aborts the run. Every stage overwrites its output, so a failed run can
simply be rerun. A folder that fails to sync does not abort the run: it is recorded in the
`sync_folders` table and excluded from the reports.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.ingest.data_files import CURRENT_DATA_FILE, read_observations
from quartermill.ingest.profiling import is_published_table
from quartermill.ingest.raw_tables import refresh_raw_tables
from quartermill.mirror.servers import Server
from quartermill.mirror.sync import synchronise
from quartermill.population.snapshots import scan_snapshot, store_snapshots
from quartermill.reports.settings import DEFAULT_SETTINGS, ReportSettings
from quartermill.reports.standard import build_standard_reports
from quartermill.sinks.tables import write_tables
from quartermill.sources.file_store import FileStore
from quartermill.sources.files import scan_manifest
from quartermill.workspace import materialize


@dataclass(frozen=True)
class Destinations:
    """Output locations and table storage format for the daily job."""

    mirror_root: str
    snapshot_folder: str
    raw_database: str = "raw"
    report_database: str = "reports"
    format: str = "parquet"


@dataclass(frozen=True)
class DailyRun:
    """Result of a daily run: the status of each folder and snapshot, and report tables by name."""

    folders: DataFrame
    snapshots: DataFrame
    reports: dict[str, DataFrame]


def run_daily(
    pages: DataFrame,
    server: Server,
    responses: DataFrame,
    destinations: Destinations,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DailyRun:
    """Run all stages, starting from the source listing pages and the API responses.

    Only raw tables whose files have changed are reloaded. The audit tables `sync_folders`,
    `sync_files` and `load_ledger` are also written to the raw database.
    """
    spark = pages.sparkSession
    mirror = FileStore(destinations.mirror_root)
    mirror.create()

    sync_result = synchronise(pages, server, destinations.mirror_root)
    audit_tables = {
        "sync_folders": sync_result.folders,
        "sync_files": sync_result.files,
    }
    folders = write_tables(
        audit_tables, destinations.raw_database, destinations.format
    )["sync_folders"]

    manifest = materialize(scan_manifest(folders, mirror).filter(is_published_table()))
    refresh_raw_tables(manifest, mirror, destinations.raw_database, destinations.format)

    snapshots = store_snapshots(responses, destinations.snapshot_folder)

    synced_folders = folders.filter(F.col("status") == "synced")
    current_files = manifest.filter(F.col("name") == CURRENT_DATA_FILE).join(
        synced_folders, "folder", "left_semi"
    )
    population = scan_snapshot(spark, destinations.snapshot_folder, settings.area)
    reports = build_standard_reports(
        read_observations(current_files, mirror), population, settings
    )
    return DailyRun(
        folders,
        snapshots,
        write_tables(reports, destinations.report_database, destinations.format),
    )
