"""Load and stage the inputs for the standard reports from a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.ingest.data_files import CURRENT_DATA_FILE
from quartermill.mirror.sync import restore_mirror
from quartermill.population.figures import population_records
from quartermill.population.snapshots import store_snapshots
from quartermill.reports.settings import NATION
from quartermill.reports.standard import filter_reportable
from quartermill.sources.datasets import read_table
from quartermill.workspace import new_run_folder


def load_reportable_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and trim the observations, dropping rows without a series ID or year."""
    return filter_reportable(read_table(spark, data_dir, "observations"))


def load_national_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records from the saved national population document."""
    documents = read_table(spark, data_dir, "population_docs")
    return population_records(documents.filter(F.col("area") == NATION))


def restore_current_files(spark: SparkSession, data_dir: str) -> str:
    """Restore each folder's current data file to a new mirror and return its root path."""
    files = read_table(spark, data_dir, "stored_files").filter(
        F.col("name") == CURRENT_DATA_FILE
    )
    return restore_mirror(files, new_run_folder(spark, "mirror")).root


def snapshot_national_population(spark: SparkSession, data_dir: str) -> str:
    """Save the latest valid national population response to a new folder and return the folder."""
    responses = read_table(spark, data_dir, "population_replies").filter(
        F.col("area") == NATION
    )
    folder = new_run_folder(spark, "snapshots")
    store_snapshots(responses, folder)
    return folder
