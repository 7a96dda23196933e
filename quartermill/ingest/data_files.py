"""Parse data files with one observation per line in space-padded, tab-separated fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions import text
from quartermill.ingest.blocks import split_into_blocks
from quartermill.sources.file_store import FileStore
from quartermill.sources.files import read_table_parts, scan_tree

# All data file names share this prefix; reports read the current file.
DATA_FILE_PREFIX = "pr.data."
CURRENT_DATA_FILE = "pr.data.0.Current"

# Field names in file order, and validation patterns for the two numeric fields.
FIELDS = ("series_id", "year", "period", "value", "footnote_codes")
YEAR_PATTERN = r"\d{4}"
VALUE_PATTERN = r"-?\d{1,12}(\.\d{1,6})?"


def split_lines(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode each file's `content` into rows with `keep` columns and `line_no, raw_text, fields`.

    The first line is always skipped, regardless of its content, as are blank lines.
    """
    return (
        split_into_blocks(files, text.decode_content("content"), keep)
        .select(
            "*", F.posexplode(text.split_lines("block")).alias("position", "raw_text")
        )
        .withColumn("line_no", F.col("lines_before") + F.col("position") + 1)
        .filter((F.col("line_no") > 1) & text.is_filled("raw_text"))
        # Wrap the split in a generator so that Spark does not re-evaluate it in every field filter.
        .withColumn("fields", F.explode(F.array(text.split_fields("raw_text"))))
        .select(*keep, "line_no", "raw_text", "fields")
    )


def text_fields() -> dict[str, Column]:
    """Map each field name to its trimmed value in `fields`, or null if empty or missing."""
    return {
        name: text.trim_to_null(F.get("fields", i)) for i, name in enumerate(FIELDS)
    }


def typed_fields() -> dict[str, Column]:
    """Return casts for the `year` and `value` string columns; malformed values become null."""
    return {
        "year": F.when(
            text.fully_matches("year", YEAR_PATTERN), F.col("year").try_cast("int")
        ),
        "value": F.when(
            text.fully_matches("value", VALUE_PATTERN),
            F.col("value").try_cast("decimal(18,6)"),
        ),
    }


def parse_data_files(
    files: DataFrame, keep: Sequence[str] = ("folder", "name")
) -> DataFrame:
    """Parse the `content` of data files into one typed row per line.

    Rows include the file's `keep` columns, `line_no`, `raw_text` and the first validation error,
    if any, as `problem`. The header and blank lines are skipped. `value` is an exact decimal.
    """
    fields = text_fields()
    validation_error = (
        F.when(F.size("fields") <= FIELDS.index("value"), "short_line")
        .when(F.isnull("series_id"), "no_series")
        .when(F.isnull("year"), "bad_year")
        .when(F.isnull("period"), "no_period")
        .when(F.isnull("value") & fields["value"].isNotNull(), "bad_value")
    )
    return (
        split_lines(files, keep)
        .withColumns(fields)
        .withColumns(typed_fields())
        .select(
            *keep, "line_no", *FIELDS, validation_error.alias("problem"), "raw_text"
        )
    )


def read_observations(manifest: DataFrame, store: FileStore) -> DataFrame:
    """Read the data files in a manifest, dropping rows that lack a `series_id` or a valid year."""
    lines = parse_data_files(
        read_table_parts(manifest, store, skip_blank=False), keep=[]
    )
    return lines.select(*FIELDS).dropna(subset=["series_id", "year"])


def scan_observations(
    spark: SparkSession, mirror_root: str, file_name: str = CURRENT_DATA_FILE
) -> DataFrame:
    """Read the named data file from every folder of a mirror, excluding deleted files."""
    store = FileStore(mirror_root)
    return read_observations(
        scan_tree(spark, store).filter(F.col("name") == file_name), store
    )
