"""Build the series directory, enriched with sectors and measures from mirrored lookup files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.names import column_names
from quartermill.functions.text import first_line, fully_matches, trim_to_null
from quartermill.ingest.data_files import split_lines
from quartermill.operators.lookups import enrich_skewed
from quartermill.operators.relational import latest_per_key
from quartermill.sinks.tables import write_table
from quartermill.sources.file_store import FileStore
from quartermill.sources.files import read_table_parts, scan_tree
from quartermill.workspace import materialize

SERIES_FILE = "pr.series"
# Lookup file for each kind of code, with the columns `<kind>_code` and `<kind>_text`.
CODE_FILES = {"sector": "pr.sector", "measure": "pr.measure"}

_LINE_ORDER = ["start", "line_no"]


def publish_directory(
    spark: SparkSession, mirror_root: str, database: str
) -> DataFrame:
    """Overwrite and return the `series_directory` table, with one row per folder and series.

    Series and codes are deduplicated by keeping the last line. Codes are looked up within the same
    folder, ignoring leading zeros in numeric codes. Unmatched codes get a null description.
    """
    store = FileStore(mirror_root)
    manifest = scan_tree(spark, store)

    def read_columns(file_name: str, *columns: str) -> DataFrame:
        files = manifest.filter(F.col("name") == file_name)
        parts = read_table_parts(files, store, skip_blank=False)
        with_header = parts.withColumn("header", column_names(first_line("content")))
        lines = split_lines(with_header, ["folder", "start", "header"])
        return lines.select("folder", *_LINE_ORDER, *map(_get_field, columns))

    series = read_columns(
        SERIES_FILE, "series_id", "title", *(f"{kind}_code" for kind in CODE_FILES)
    )
    series = latest_per_key(
        series.dropna(subset="series_id"), ["folder", "series_id"], _LINE_ORDER
    )
    columns = ["folder", "series_id", "title"]
    for kind, file_name in CODE_FILES.items():
        code_col = f"{kind}_code"
        text_col = f"{kind}_text"
        lookup = read_columns(file_name, code_col, text_col).withColumn(
            "key", _normalize_code(code_col)
        )
        lookup = materialize(latest_per_key(lookup, ["folder", "key"], _LINE_ORDER))
        series = series.withColumn("key", _normalize_code(code_col))
        series = enrich_skewed(series, lookup, ["folder", "key"], [text_col])
        columns += [code_col, text_col]
    return write_table(series.select(columns), database, "series_directory")


def _get_field(column: str) -> Column:
    index = F.array_position("header", column).cast("int") - 1
    return trim_to_null(F.get("fields", index)).alias(column)


def _normalize_code(code: str) -> Column:
    """Strip leading zeros from all-digit codes; leave other codes unchanged."""
    return F.coalesce(
        F.when(fully_matches(code, r"\d+"), F.regexp_replace(code, "^0+", "")), code
    )
