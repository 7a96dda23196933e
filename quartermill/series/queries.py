"""Query entry points that run the per-series calculations on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from quartermill.series import gaps, growth, patterns, smoothing
from quartermill.sources.datasets import SERIES_TABLES, read_table, read_tables


def series_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-on-year and annualised quarterly growth for every index and level series."""
    return growth.compute_growth_rates(*read_tables(spark, data_dir, *SERIES_TABLES))


def decline_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declines of two or more consecutive quarters in every index series."""
    return growth.find_declines(*read_tables(spark, data_dir, *SERIES_TABLES))


def diffusion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diffusion index (share of rising index series) per measure and quarter."""
    return growth.diffusion(*read_tables(spark, data_dir, *SERIES_TABLES))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing quarters within every series."""
    return gaps.find_gaps(read_table(spark, data_dir, "observations"))


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of up to two years."""
    return gaps.fill_gaps(read_table(spark, data_dir, "observations"))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one-year and five-year means for every point."""
    return smoothing.compute_trailing_means(read_table(spark, data_dir, "observations"))


def rebase_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase all indexes to 2018 = 100, so that they can be compared."""
    return smoothing.rebase(*read_tables(spark, data_dir, *SERIES_TABLES))


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a fixed seasonal factor per quarter for every unadjusted series."""
    return smoothing.estimate_seasonal_factors(
        *read_tables(spark, data_dir, *SERIES_TABLES)
    )


def series_trend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-linear growth trend to every index and level series."""
    return patterns.fit_growth_trends(*read_tables(spark, data_dir, *SERIES_TABLES))


def structural_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quarter of the best-fitting structural break in each series' mean growth."""
    return patterns.find_structural_breaks(
        *read_tables(spark, data_dir, *SERIES_TABLES)
    )


def headline_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quarterly rate's lead-lag correlations with the headline series."""
    return patterns.compute_lead_lag_correlations(
        *read_tables(spark, data_dir, *SERIES_TABLES)
    )
