"""Profile mirrored files to infer their encoding, content kind and column types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.functions import text
from quartermill.functions.names import column_names
from quartermill.ingest.blocks import split_into_blocks
from quartermill.ingest.cell_types import (
    PLAIN_NUMERIC_TYPES,
    TypePatterns,
    compatible_type_mask,
    preferred_type,
)
from quartermill.mirror.listings import FILE_PREFIX

# Published files that are documentation rather than tables.
PROSE_FILES = ("pr.txt",)

# Matches any leading blank lines and the header line that follows.
_THROUGH_HEADER = r"\A[ \t\r\n]*+[^\n]*\n?"


def is_published_table(
    prefix: str = FILE_PREFIX, exclude: Sequence[str] = PROSE_FILES
) -> Column:
    """Check whether a file's `name` identifies it as one of the publisher's tables."""
    return F.lower("name").startswith(prefix.lower()) & ~F.col("name").isin(*exclude)


def split_tables(files: DataFrame) -> DataFrame:
    """Replace each file's `content` with normalized header `columns` and non-blank data `lines`.

    A large file yields multiple rows, indexed by zero-based `part` and distributed across tasks.
    `columns` is null for an empty or blank file.
    """
    keep_cols = [*files.drop("content").columns, "columns"]
    with_header = (
        files.withColumn("text", text.decode_content("content"))
        .withColumn("top", F.regexp_extract("text", _THROUGH_HEADER, 0))
        .withColumn("columns", column_names(F.get(text.filled_lines("top"), 0)))
    )
    blocks = split_into_blocks(
        with_header, F.substr("text", F.length("top") + 1), keep_cols
    )
    return blocks.select(*keep_cols, "part", text.filled_lines("block").alias("lines"))


def profile_columns(
    tables: DataFrame, keys: Sequence[str], types: TypePatterns
) -> DataFrame:
    """Profile `split_tables` output grouped by `keys`, which may include `column_name` or `position`.

    Returns the number of `files` with the column, its `first_position`, its `filled_cells` and
    `empty_cells` counts, and `fits`, a bitmask of compatible types (null if all cells are empty).
    Each block is pre-aggregated locally to one row per column, without exploding cells into rows.
    """
    fields = F.explode(
        F.array(F.transform("lines", lambda line: text.split_fields(line)))
    )
    column_values = F.transform(
        "fields", lambda row: F.trim(F.get(row, F.col("position")))
    )
    blocks = (
        tables.withColumn("fields", fields)
        .select("*", F.posexplode("columns").alias("position", "column_name"))
        .withColumn("cells", F.filter(column_values, lambda cell: cell != ""))
        .withColumn("distinct", F.array_distinct("cells"))
        .withColumn(
            "fits",
            F.when(F.size("cells") > 0, compatible_type_mask(F.col("distinct"), types)),
        )
    )
    is_first_occurrence = (
        F.array_position("columns", F.col("column_name")) == F.col("position") + 1
    )
    return blocks.groupBy(*keys).agg(
        F.count_if((F.col("part") == 0) & is_first_occurrence).alias("files"),
        F.sum(F.size("cells")).alias("filled_cells"),
        F.sum(F.size("fields") - F.size("cells")).alias("empty_cells"),
        F.min("position").alias("first_position"),
        F.bit_and("fits").alias("fits"),
    )


def infer_schemas(
    files: DataFrame, types: TypePatterns = PLAIN_NUMERIC_TYPES
) -> DataFrame:
    """Infer one schema per published file name from a full scan of all files with that name."""
    tables = split_tables(files.filter(is_published_table()))
    return (
        profile_columns(tables, ["name", "column_name"], types)
        .withColumn("inferred_type", preferred_type(F.col("fits"), types))
        .drop("first_position", "fits")
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Detect each file's `encoding` and `kind` (table, text or empty) from its content alone."""
    content = F.encode("block", text.LATIN_1)
    lines = F.col("lines")
    block_stats = (
        split_into_blocks(files, text.decode_content("content"), ["folder", "name"])
        .withColumn("lines", text.filled_lines("block"))
        .select(
            "folder",
            "name",
            F.char_length("block").alias("bytes"),
            F.char_length(text.decode_content(content, text.UTF_8)).alias(
                "code_points"
            ),
            F.size(lines).alias("filled"),
            F.size(F.filter(lines, lambda line: line.contains("\t"))).alias("tabbed"),
            F.get(lines, 0).contains("\t").alias("starts_tabbed"),
            F.when(F.size(lines) > 0, F.col("part")).alias("filled_part"),
        )
    )
    code_points = F.when(F.bool_and(F.isnotnull("code_points")), F.sum("code_points"))
    encoding = (
        F.when(code_points.isNull(), "latin1")
        .when(code_points == F.sum("bytes"), "ascii")
        .otherwise("utf8")
    )
    line_count = F.sum("filled")
    first_line_has_tab = F.min_by("starts_tabbed", "filled_part")
    kind = (
        F.when(line_count == 0, "empty")
        .when(first_line_has_tab & (F.sum("tabbed") > line_count / 2), "table")
        .otherwise("text")
    )
    return block_stats.groupBy("folder", "name").agg(
        encoding.alias("encoding"),
        F.coalesce(code_points, F.sum("bytes")).alias("char_count"),
        line_count.alias("line_count"),
        kind.alias("kind"),
    )
