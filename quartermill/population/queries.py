"""Population jobs that run on a dataset, reading `population_replies` instead of calling the API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.population import figures, per_capita
from quartermill.population.replies import find_restatements, flatten_replies
from quartermill.population.snapshots import store_snapshots
from quartermill.reports.standard import population_stats
from quartermill.sources.datasets import read_table, read_tables
from quartermill.workspace import new_run_folder

PER_CAPITA_TABLES = ("observations", "series_catalog", "population_docs")


def snapshot_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each area's latest valid API response as a JSON file."""
    responses = read_table(spark, data_dir, "population_replies")
    return store_snapshots(responses, new_run_folder(spark, "snapshots"))


def flatten_population_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid API responses into one row per record."""
    return flatten_replies(read_table(spark, data_dir, "population_replies"))


def population_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find population values that the API revised, to help explain changes in reports."""
    return find_restatements(read_table(spark, data_dir, "population_replies"))


def upsert_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved documents, upsert later responses, and return all rows with their change type."""
    documents, responses = read_tables(
        spark, data_dir, "population_docs", "population_replies"
    )
    table = figures.population_table(spark, new_run_folder(spark, "population"))
    figures.load_documents(table, documents)
    return figures.upsert_replies(table, responses)


def population_stats_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard report's population statistics for each area."""
    records = read_table(spark, data_dir, "population_docs").select(
        "area", F.inline_outer("data")
    )
    return population_stats(records, by=["area"], count_as="records")


def population_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly populations and growth rates per area, interpolating missing years."""
    return figures.interpolate_growth(read_table(spark, data_dir, "population_docs"))


def per_capita_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute level series values per 1,000 people."""
    return per_capita.compute_per_capita_levels(
        *read_tables(spark, data_dir, *PER_CAPITA_TABLES)
    )


def population_weighted_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population-weighted average of regional growth rates per measure and quarter."""
    return per_capita.weighted_growth(*read_tables(spark, data_dir, *PER_CAPITA_TABLES))


def series_population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each level series and its area's population."""
    return per_capita.correlate_with_population(
        *read_tables(spark, data_dir, *PER_CAPITA_TABLES)
    )
