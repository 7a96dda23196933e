"""Catalog queries that run on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from quartermill.catalog import coverage, hierarchy, succession
from quartermill.sinks.tables import create_run_database
from quartermill.sources.datasets import SERIES_TABLES, read_table, read_tables


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag series with no catalog entry, no data, or a mismatched year range."""
    return coverage.reconcile_catalog(*read_tables(spark, data_dir, *SERIES_TABLES))


def sample_series_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a deterministic 10% sample of each sector's series for testing reports."""
    observations, catalog = read_tables(spark, data_dir, *SERIES_TABLES)
    return coverage.publish_sample(
        observations, catalog, create_run_database(spark, "samples")
    )


def sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the level series through the sector hierarchy."""
    return hierarchy.roll_up_levels(
        *read_tables(spark, data_dir, *SERIES_TABLES, "sectors")
    )


def series_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each series to its final successor."""
    return succession.trace_lineage(read_table(spark, data_dir, "series_catalog"))


def splice_replaced_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the factors that splice discontinued indexes onto their final successors."""
    return succession.compute_splice_factors(
        *read_tables(spark, data_dir, *SERIES_TABLES)
    )
