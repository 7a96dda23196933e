"""Ingestion jobs over a dataset's `stored_files` and `remote_files` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.ingest import directory, profiling, releases
from quartermill.ingest.data_files import DATA_FILE_PREFIX, parse_data_files
from quartermill.ingest.raw_tables import publish_raw_tables
from quartermill.mirror.sync import restore_mirror
from quartermill.sinks.tables import create_run_database, write_with_quarantine
from quartermill.sources.datasets import read_table, read_tables
from quartermill.workspace import new_run_folder


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mirrored files as raw tables and return each file's load status."""
    files = read_table(spark, data_dir, "stored_files")
    return publish_raw_tables(files, create_run_database(spark, "raw"))


def parse_observation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all data files, quarantine invalid lines, and return both valid and invalid lines."""
    files = read_table(spark, data_dir, "stored_files")
    lines = parse_data_files(files.filter(F.col("name").startswith(DATA_FILE_PREFIX)))
    accepted, rejected = write_with_quarantine(
        lines,
        "problem",
        create_run_database(spark, "raw"),
        "observation_lines",
        evidence=["raw_text"],
    )
    all_lines = accepted.unionByName(
        rejected.drop("raw_text"), allowMissingColumns=True
    )
    return all_lines.withColumn("value", F.col("value").cast("double"))


def infer_raw_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each published file's columns and types across all folders."""
    return profiling.infer_schemas(read_table(spark, data_dir, "stored_files"))


def classify_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's kind (tabular or free text) and encoding from its content, not its name."""
    return profiling.classify_files(read_table(spark, data_dir, "stored_files"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files whose columns have changed at the source."""
    return releases.compare_headers(
        *read_tables(spark, data_dir, "stored_files", "remote_files")
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells that differ between the source's current data file and the mirrored copy."""
    return releases.compare_cells(
        *read_tables(spark, data_dir, "stored_files", "remote_files")
    )


def publish_series_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each mirrored series with its measure and sector from the code lookup files."""
    is_directory_input = F.col("name").isin(
        directory.SERIES_FILE, *directory.CODE_FILES.values()
    )
    files = read_table(spark, data_dir, "stored_files").filter(is_directory_input)
    mirror = restore_mirror(files, new_run_folder(spark, "mirror"))
    return directory.publish_directory(
        spark, mirror.root, create_run_database(spark, "published")
    )
