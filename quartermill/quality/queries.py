"""Data quality checks that run on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from quartermill.quality import consistency, profiles, validation
from quartermill.sinks.tables import (
    replace_rows,
    create_run_database,
    write_table,
    write_with_quarantine,
)
from quartermill.sources.datasets import SERIES_TABLES, read_table, read_tables


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split observations into accepted and quarantine tables, and return the quarantined rows."""
    validated = validation.with_rejection_reason(
        *read_tables(spark, data_dir, *SERIES_TABLES)
    )
    database = create_run_database(spark, "validated")
    _, rejected = write_with_quarantine(validated, "reason", database, "observations")
    return rejected


def publish_clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trimmed observations, deduplicated by series, year and period."""
    deduplicated = validation.deduplicate_observations(
        read_table(spark, data_dir, "observations")
    )
    return replace_rows(
        deduplicated, create_run_database(spark, "published"), "clean_observations"
    )


def conflicting_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observation keys that were loaded with more than one distinct value."""
    return validation.find_conflicts(read_table(spark, data_dir, "observations"))


def annual_average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find annual values that differ from the mean of their quarterly values."""
    return consistency.check_annual_figures(
        *read_tables(spark, data_dir, *SERIES_TABLES)
    )


def percent_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find percent changes that are inconsistent with the corresponding index."""
    return consistency.check_percent_changes(
        *read_tables(spark, data_dir, *SERIES_TABLES)
    )


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each series using the median absolute deviation."""
    return consistency.find_outliers(read_table(spark, data_dir, "observations"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each mirrored data file that are missing from the loaded observations."""
    observations, files = read_tables(spark, data_dir, "observations", "stored_files")
    return consistency.reconcile_with_files(observations, files)


def footnote_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usage of each footnote code per year."""
    return profiles.count_footnotes(
        *read_tables(spark, data_dir, "observations", "code_labels")
    )


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a HyperLogLog sketch per year and estimate yearly and cumulative series counts."""
    sketches = profiles.sketch_series_by_year(
        read_table(spark, data_dir, "observations")
    )
    stored_sketches = write_table(
        sketches, create_run_database(spark, "profiles"), "series_sketches"
    )
    return profiles.series_to_date(stored_sketches)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value quantiles per unit and year."""
    return profiles.estimate_value_quantiles(
        *read_tables(spark, data_dir, *SERIES_TABLES)
    )
