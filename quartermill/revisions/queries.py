"""Revision jobs that run against a dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quartermill.revisions import cells, statistics
from quartermill.revisions.best_years import BestYearReport, compare_reports
from quartermill.revisions.history import RevisionHistory
from quartermill.sources.datasets import read_table, read_tables
from quartermill.workspace import new_run_folder

DEFAULT_CUTOFF = datetime(2025, 9, 20, 2)


def merge_revisions(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Store the loaded cells, merge the notices in arrival order and return the result."""
    observations, notices = read_tables(spark, data_dir, "observations", "revisions")
    table = cells.get_cell_table(spark, new_run_folder(spark, "cells"))
    table.replace(cells.get_latest_loaded_cells(observations))
    return cells.merge_notices(
        table, cells.batch_by_received_time(notices, num_batches)
    )


def incremental_best_year(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Build the best-year report, update it incrementally and return a diff of revised series."""
    observations, notices = read_tables(spark, data_dir, "observations", "revisions")
    report = BestYearReport(spark, new_run_folder(spark, "best_year"))
    report.rebuild(observations)
    baseline = report.read()
    for batch in cells.batch_by_received_time(notices, num_batches):
        report.revise(batch)
    return compare_reports(
        notices.select("series_id").distinct(), baseline, report.read()
    )


def revision_history(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Build the history table for all revised cells, applying notices in arrival order."""
    history = RevisionHistory(spark, new_run_folder(spark, "history"))
    for notices in cells.batch_by_received_time(
        read_table(spark, data_dir, "revisions"), num_batches
    ):
        history.add(notices)
    return history.spans()


def observations_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return a point-in-time view of the cells for reproducing historical reports."""
    return cells.get_cells_as_of(
        *read_tables(spark, data_dir, "observations", "revisions"), cutoff
    )


def revision_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the magnitude and direction of revisions to each series' initial values."""
    return statistics.summarise_revision_sizes(read_table(spark, data_dir, "revisions"))


def approx_most_revised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently revised series."""
    return statistics.find_most_revised_series(read_table(spark, data_dir, "revisions"))
