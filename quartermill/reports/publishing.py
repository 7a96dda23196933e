"""Build the standard reports from the stored files and publish them as tables or CSV."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.ingest.data_files import FIELDS, scan_observations
from quartermill.population.snapshots import scan_snapshot
from quartermill.reports import standard
from quartermill.reports.settings import DEFAULT_SETTINGS, ReportSettings
from quartermill.sinks.csv_files import write_csv_report
from quartermill.sinks.tables import write_table


def publish_best_year(
    spark: SparkSession, mirror_root: str, database: str
) -> DataFrame:
    """Overwrite the `best_year` table from the mirror's current data files and return it."""
    report = standard.best_year(scan_observations(spark, mirror_root))
    return write_table(report, database, "best_year")


def publish_population_stats(
    spark: SparkSession,
    snapshot_folder: str,
    database: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite the `population_stats` table from an area's snapshot and return it."""
    population = scan_snapshot(spark, snapshot_folder, settings.area)
    report = standard.population_stats(population, settings.years)
    return write_table(report, database, "population_stats")


def publish_series_with_population(
    spark: SparkSession,
    mirror_root: str,
    snapshot_folder: str,
    database: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Replace the table `series_with_population` from mirror and snapshot, and return it."""
    report = standard.series_with_population(
        scan_observations(spark, mirror_root),
        scan_snapshot(spark, snapshot_folder, settings.area),
        settings.series_id,
        settings.period,
        settings.years,
    )
    return write_table(report, database, "series_with_population")


def export_reports(
    observations: DataFrame,
    population: DataFrame,
    report_folder: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """Overwrite all three CSV exports, then read them back and return them by report name."""
    reports = standard.build_standard_reports(observations, population, settings)
    return {
        name: write_csv_report(df, report_folder, name) for name, df in reports.items()
    }


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three reports, adding a `report` column that identifies each row's source."""
    column_mapping = {"yearly_sum": "value", "mean_population": "population"}
    combined, *remaining = (
        df.withColumnsRenamed(column_mapping).withColumn("report", F.lit(name))
        for name, df in reports.items()
    )
    for df in remaining:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.select("report", *FIELDS, "population", "std_population")
