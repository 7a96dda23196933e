"""Compare a source's current files with the mirrored copies before a sync overwrites them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.functions.names import column_names
from quartermill.functions.text import first_line
from quartermill.ingest.data_files import CURRENT_DATA_FILE, parse_data_files
from quartermill.ingest.profiling import PROSE_FILES
from quartermill.operators.lookups import join_wide
from quartermill.workspace import materialize


def filter_successful_downloads(remote_files: DataFrame) -> DataFrame:
    """Return the remote files with non-null content and no download error."""
    return remote_files.filter(F.isnull("error") & F.isnotnull("content"))


def compare_headers(stored_files: DataFrame, remote_files: DataFrame) -> DataFrame:
    """Report schema drift per file: the columns `added` or `removed`, and whether any `moved`."""

    def parse_headers(files: DataFrame, alias: str) -> DataFrame:
        tables = files.filter(
            (F.octet_length("content") > 0) & ~F.col("name").isin(*PROSE_FILES)
        )
        return tables.select(
            "folder", "name", column_names(first_line("content")).alias(alias)
        )

    def format_difference(left: str, right: str) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    has_moved_columns = F.exists(
        F.array_intersect("old", "new"),
        lambda name: F.array_position("old", name) != F.array_position("new", name),
    )
    return (
        parse_headers(stored_files, "old")
        .join(
            parse_headers(filter_successful_downloads(remote_files), "new"),
            ["folder", "name"],
        )
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "folder",
            "name",
            format_difference("new", "old").alias("added"),
            format_difference("old", "new").alias("removed"),
            has_moved_columns.alias("moved"),
        )
    )


def compare_cells(
    stored_files: DataFrame, remote_files: DataFrame, file_name: str = CURRENT_DATA_FILE
) -> DataFrame:
    """List the cells added, removed or revised in the source's version of a data file.

    Byte-identical files are not parsed. Duplicate lines for a cell resolve to the maximum value.
    """
    files_by_version = {
        "old": stored_files,
        "new": filter_successful_downloads(remote_files),
    }
    files_by_version = {
        version: df.filter(F.col("name") == file_name)
        for version, df in files_by_version.items()
    }
    old_df, new_df = (
        df.select("folder", F.sha2("content", 256).alias(version))
        for version, df in files_by_version.items()
    )
    changed_folders = materialize(
        old_df.join(new_df, "folder").filter("old <> new").select("folder")
    )
    old_df, new_df = (
        df.select("folder", F.lit(version).alias("version"), "content")
        for version, df in files_by_version.items()
    )
    versions = join_wide(changed_folders, old_df.union(new_df), ["folder"])
    is_old = F.col("version") == "old"
    is_new = F.col("version") == "new"
    old_value, new_value = (
        F.max(F.when(condition, F.col("value"))) for condition in (is_old, is_new)
    )
    change_type = (
        F.when(~F.bool_or(is_old), "added")
        .when(~F.bool_or(is_new), "removed")
        .when(~old_value.eqNullSafe(new_value), "revised")
    )
    return (
        parse_data_files(versions, keep=["folder", "version"])
        .dropna(subset=["series_id", "year"])
        .fillna({"period": ""})
        .groupBy("folder", "series_id", "year", "period")
        .agg(
            change_type.alias("change_type"),
            old_value.cast("double").alias("old_value"),
            new_value.cast("double").alias("new_value"),
        )
        .filter(F.isnotnull("change_type"))
    )
