"""Run each streaming job over a dataset's table until it has caught up, and return its result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.models.nowcast import fit_nowcast
from quartermill.reports.settings import NATION
from quartermill.reports.standard import trim_published_fields
from quartermill.sinks.tables import create_run_database
from quartermill.sources.datasets import (
    SERIES_TABLES,
    read_table,
    read_tables,
    stream_table,
    get_table_fingerprint,
)
from quartermill.streaming import arrivals, notices, transfers
from quartermill.streaming.data_files import DataFileLoader
from quartermill.workspace import new_run_folder


def refresh_reports_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land national population responses as files, refresh the reports, and return the log."""
    landing_folder = new_run_folder(spark, "landing")
    responses = read_table(spark, data_dir, "population_replies")
    arrivals.land_replies(responses.filter(F.col("area") == NATION), landing_folder)
    job = arrivals.ReportRefresh(
        spark,
        new_run_folder(spark, "report_refresh"),
        lambda: trim_published_fields(read_table(spark, data_dir, "observations")),
        create_run_database(spark, "reports"),
        version=lambda: get_table_fingerprint(spark, data_dir, "observations"),
    )
    return job.catch_up(arrivals.stream_landed_replies(spark, landing_folder))


def stream_ingest_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each downloaded data file once, and return the ledger of per-file load statistics."""
    job = DataFileLoader(spark, new_run_folder(spark, "data_files"))
    return job.catch_up(stream_table(spark, data_dir, "remote_files"))


def stream_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current value of every revised cell."""
    job = notices.CurrentValues(spark, new_run_folder(spark, "current_values"))
    return job.catch_up(stream_table(spark, data_dir, "revisions"))


def stream_best_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each series' best year as its values are added, revised and withdrawn."""
    job = notices.BestYears(spark, new_run_folder(spark, "best_years"))
    return job.catch_up(stream_table(spark, data_dir, "revisions"))


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notices that differ from the baseline value by more than 1 and more than 2%."""
    observations = read_table(spark, data_dir, "observations")
    job = notices.RevisionAlerts(spark, new_run_folder(spark, "alerts"), observations)
    return job.catch_up(stream_table(spark, data_dir, "revisions"))


def stream_release_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each series' notices, so that its reports can be rebuilt once per session."""
    job = notices.ReleaseSessions(spark, new_run_folder(spark, "sessions"))
    return job.catch_up(stream_table(spark, data_dir, "revisions"))


def stream_daily_revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the notice feed's volume and late arrivals per release date."""
    job = notices.DailyCounts(spark, new_run_folder(spark, "daily_counts"))
    return job.catch_up(stream_table(spark, data_dir, "revisions"))


def nowcast_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the headline series' next-quarter estimate with each notice for another series."""
    model = fit_nowcast(*read_tables(spark, data_dir, *SERIES_TABLES))
    job = notices.HeadlineNowcast(spark, new_run_folder(spark, "nowcast"), model)
    return job.catch_up(stream_table(spark, data_dir, "revisions"))


def stream_host_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each host's failure rate over a one-hour sliding window."""
    job = transfers.HostFailureRates(spark, new_run_folder(spark, "failure_rates"))
    return job.catch_up(stream_table(spark, data_dir, "transfer_log"))


def stream_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed download with the time of a successful retry within an hour, if any."""
    job = transfers.FailureRecoveries(spark, new_run_folder(spark, "recoveries"))
    return job.catch_up(stream_table(spark, data_dir, "transfer_log"))
