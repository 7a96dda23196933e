"""Report queries that run against a dataset."""

from pyspark.sql import DataFrame, SparkSession

from quartermill.reports import inputs, publishing, rankings, standard, views
from quartermill.sinks.tables import create_run_database, write_table
from quartermill.sources.datasets import SERIES_TABLES, read_table, read_tables
from quartermill.workspace import new_run_folder


def best_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year with the largest sum for each series in the loaded observations."""
    return standard.best_year(inputs.load_reportable_observations(spark, data_dir))


def population_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national population's mean and standard deviation from the saved document."""
    return standard.population_stats(inputs.load_national_population(spark, data_dir))


def series_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the headline series' first-quarter observations to the national population."""
    observations = inputs.load_reportable_observations(spark, data_dir)
    population = inputs.load_national_population(spark, data_dir)
    return standard.series_with_population(observations, population)


def best_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each series' best year from the mirrored data files."""
    mirror_root = inputs.restore_current_files(spark, data_dir)
    return publishing.publish_best_year(
        spark, mirror_root, create_run_database(spark, "reports")
    )


def population_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish national population statistics from the JSON snapshot."""
    snapshot_folder = inputs.snapshot_national_population(spark, data_dir)
    return publishing.publish_population_stats(
        spark, snapshot_folder, create_run_database(spark, "reports")
    )


def series_population_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the headline series from the data files, joined to the population snapshot."""
    return publishing.publish_series_with_population(
        spark,
        inputs.restore_current_files(spark, data_dir),
        inputs.snapshot_national_population(spark, data_dir),
        create_run_database(spark, "reports"),
    )


def export_csv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three standard reports as CSV and return the union of the exported rows."""
    observations = inputs.load_reportable_observations(spark, data_dir)
    population = inputs.load_national_population(spark, data_dir)
    exports = publishing.export_reports(
        observations, population, new_run_folder(spark, "exports")
    )
    return publishing.union_reports(exports)


def rank_series_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the years within each series by yearly sum."""
    return rankings.rank_years(read_table(spark, data_dir, "observations"))


def best_year_of_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' best year using only its latest quarterly values."""
    return rankings.best_year_from_points(read_table(spark, data_dir, "observations"))


def best_year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of best years across each sector's series."""
    return rankings.best_years_by_sector(*read_tables(spark, data_dir, *SERIES_TABLES))


def top_series_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fastest-growing series per sector and year."""
    return rankings.rank_fastest_growing(*read_tables(spark, data_dir, *SERIES_TABLES))


def observations_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each observation with the population of its area."""
    return views.attach_population(
        *read_tables(spark, data_dir, *SERIES_TABLES, "population_docs")
    )


def labelled_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the observations with series titles and human-readable code labels."""
    tables = read_tables(spark, data_dir, *SERIES_TABLES, "sectors", "code_labels")
    labelled = views.attach_labels(*tables)
    return write_table(
        labelled, create_run_database(spark, "published"), "labelled_observations"
    )


def quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the observations to one row per series and year, with a column per period."""
    return views.pivot_periods(read_table(spark, data_dir, "observations"))


def sector_measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average growth for every combination of sector, measure and year."""
    return views.growth_cube(*read_tables(spark, data_dir, *SERIES_TABLES))
