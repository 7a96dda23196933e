"""Reports on a dataset's `transfer_log`."""

from pyspark.sql import DataFrame, SparkSession

from quartermill.sources.datasets import read_table
from quartermill.transfers import log


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined error message for every run and phase that failed."""
    return log.summarise_failures_by_run(read_table(spark, data_dir, "transfer_log"))


def sync_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's start and end times, transfer volume and outcome."""
    return log.summarise_runs(read_table(spark, data_dir, "transfer_log"))


def redundant_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat uploads of unchanged files per folder."""
    return log.count_redundant_uploads(read_table(spark, data_dir, "transfer_log"))


def transfer_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's outages with their start and recovery times."""
    return log.find_outages(read_table(spark, data_dir, "transfer_log"))
