"""Entry points for running the daily pipeline on a dataset, or its individual steps for debugging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions import json_text, names, text, times
from quartermill.ingest.data_files import FIELDS, split_lines, text_fields
from quartermill.ingest.profiling import PROSE_FILES
from quartermill.mirror import listings, planning
from quartermill.mirror.servers import RecordedServer
from quartermill.mirror.sync import restore_mirror
from quartermill.operators import cleaning, relational
from quartermill.operators.batches import spread
from quartermill.operators.lookups import broadcast_if_small
from quartermill.plans.daily import Destinations, run_daily
from quartermill.population.figures import AREA_YEAR, population_records
from quartermill.population.snapshots import read_documents, store_snapshots
from quartermill.reports import standard
from quartermill.reports.inputs import (
    load_reportable_observations,
    load_national_population,
    restore_current_files,
)
from quartermill.reports.settings import (
    HEADLINE_PERIOD,
    HEADLINE_SERIES,
    POPULATION_YEARS,
)
from quartermill.series.points import clean_observation_keys
from quartermill.sinks import csv_files, files, tables
from quartermill.sources.datasets import MIRROR_TABLES, read_table, read_tables
from quartermill.sources.file_store import FileStore
from quartermill.sources.files import read_table_parts, scan_manifest, scan_tree
from quartermill.workspace import new_run_folder


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline on the restored mirror and return the best-year table."""
    pages, remote_files, stored_files = read_tables(spark, data_dir, *MIRROR_TABLES)
    responses = read_table(spark, data_dir, "population_replies")
    destinations = Destinations(
        mirror_root=restore_mirror(stored_files, new_run_folder(spark, "mirror")).root,
        snapshot_folder=new_run_folder(spark, "snapshots"),
        raw_database=tables.create_run_database(spark, "raw"),
        report_database=tables.create_run_database(spark, "reports"),
    )
    return run_daily(
        pages, RecordedServer(remote_files), responses, destinations
    ).reports["best_year"]


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from the crawled pages, without filtering."""
    return listings.extract_links(read_table(spark, data_dir, "listing_pages"))


def filter_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links to loadable files, excluding directories, paths and known documentation files."""
    return listings.filter_file_names(
        extract_links(spark, data_dir), exclude=PROSE_FILES
    )


def distinct_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct files listed across all crawls."""
    return listings.distinct_files(
        listings.filter_file_names(extract_links(spark, data_dir))
    )


def file_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source URL and storage path of each currently listed file."""
    latest = listings.latest_listings(read_table(spark, data_dir, "listing_pages"))
    return listings.file_paths(
        latest.select("folder", F.explode("names").alias("name"), "url")
    )


def relative_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each file's stored name by stripping the source URL prefix from its URL."""
    pages, remote_files = read_tables(spark, data_dir, "listing_pages", "remote_files")
    sources = pages.select("folder", F.col("url").alias("source")).distinct()
    name = names.relative_name("url", "source")
    return remote_files.join(sources, "folder").select(
        "url", "source", name.alias("name")
    )


def http_date_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each remote file's `Last-Modified` header is read."""
    modified_ms = times.http_date_millis("last_modified").alias("modified_ms")
    return read_table(spark, data_dir, "remote_files").select(
        "folder", "name", "last_modified", modified_ms
    )


def stale_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remote files that are missing or outdated in the mirror."""
    stored_files = read_table(spark, data_dir, "stored_files")
    return planning.find_stale_files(http_date_millis(spark, data_dir), stored_files)


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mirrored files that no longer exist on the server."""
    return planning.find_orphan_files(
        *read_tables(spark, data_dir, "stored_files", "remote_files")
    )


def put_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all downloads to an empty mirror and return the result for each file."""
    downloads = RecordedServer(read_table(spark, data_dir, "remote_files")).answers
    return files.put_files(
        downloads.drop("last_modified"), FileStore(new_run_folder(spark, "mirror"))
    )


def delete_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete orphan files from the restored mirror and list the remaining files."""
    stored_files = read_table(spark, data_dir, "stored_files")
    mirror = restore_mirror(stored_files, new_run_folder(spark, "mirror"))
    files.raise_on_errors(files.delete_files(orphan_files(spark, data_dir), mirror))
    return scan_manifest(stored_files, mirror)


def decode_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each mirrored file to text the same way the loaders do."""
    content = text.decode_content("content").alias("text")
    return read_table(spark, data_dir, "stored_files").select("folder", "name", content)


def table_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each mirrored file name to its raw table name."""
    table_name_col = names.table_name("name", Destinations.raw_database).alias(
        "table_name"
    )
    return read_table(spark, data_dir, "stored_files").select(
        "folder", "name", table_name_col
    )


def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current data files from the restored mirror as trimmed string columns."""
    store = FileStore(restore_current_files(spark, data_dir))
    lines = split_lines(
        read_table_parts(scan_tree(spark, store), store, skip_blank=False), keep=[]
    )
    return lines.withColumns(text_fields()).select(*FIELDS).dropna(how="all")


def valid_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each API response body is valid JSON."""
    is_valid = json_text.valid_json("body").alias("valid")
    return read_table(spark, data_dir, "population_replies").select(
        "reply_id", "area", is_valid
    )


def scan_json_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all snapshots, read them back as JSON documents, and count the records in each."""
    store = FileStore(new_run_folder(spark, "snapshots"))
    store_snapshots(read_table(spark, data_dir, "population_replies"), store.root)
    return read_documents(spread(scan_tree(spark, store), "name"), store).select(
        F.col("name").alias("file_name"), F.array_size("data").alias("records")
    )


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the saved population documents into one row per record."""
    return population_records(read_table(spark, data_dir, "population_docs"))


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the saved population records to the reporting year range."""
    records = relational.filter_range(
        explode_records(spark, data_dir), "year", *POPULATION_YEARS
    )
    return relational.project_columns(records, [*AREA_YEAR, "population"])


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded observations with their string columns trimmed."""
    return cleaning.trim_strings(read_table(spark, data_dir, "observations"))


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter observations to the headline series and period, keeping all releases."""
    filters = {"series_id": HEADLINE_SERIES, "period": HEADLINE_PERIOD}
    return relational.filter_equals(trim_strings(spark, data_dir), filters)


def left_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all observations to the national population on year, regardless of area."""
    population = broadcast_if_small(load_national_population(spark, data_dir))
    observations = trim_strings(spark, data_dir)
    return relational.left_enrich(
        observations, population, on=["year"], columns=["population"]
    )


def grouped_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year with the maximum value for each series and period."""
    observations = clean_observation_keys(read_table(spark, data_dir, "observations"))
    return relational.grouped_argmax(
        observations, ["series_id", "period"], "year", "value"
    )


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly sums used to select each series' best year."""
    sums = standard.yearly_sums(load_reportable_observations(spark, data_dir))
    return sums.withColumn("yearly_sum", F.col("yearly_sum").cast("double"))


def top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' top three years by yearly sum, to show the best year's margin."""
    order_by = [F.desc_nulls_last("yearly_sum"), "year"]
    sums = grouped_sum(spark, data_dir)
    return relational.top_per_group(sums, ["series_id"], order_by, k=3, rank_as="place")


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yearly sums to a table and return its rows."""
    database = tables.create_run_database(spark, "reports")
    return tables.write_table(grouped_sum(spark, data_dir), database, "yearly_sums")


def write_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the yearly sums as CSV and return the exported rows."""
    folder = new_run_folder(spark, "exports")
    return csv_files.write_csv_report(
        grouped_sum(spark, data_dir), folder, "yearly_sums"
    )
