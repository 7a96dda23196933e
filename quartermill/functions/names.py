"""Expressions for validating and deriving file, table and column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartermill.functions.columns import ColumnLike, as_column
from quartermill.functions.text import split_fields

# Header characters that are replaced with underscores in column names.
WORD_SEPARATORS = " -"


def is_file_name(name: ColumnLike) -> Column:
    """Check whether `name` is a bare file name: non-empty and without path separators."""
    name = as_column(name)
    return (name != "") & ~name.contains("/") & ~name.contains("\\")


def relative_name(key: ColumnLike, prefix: ColumnLike) -> Column:
    """Strip a folder prefix from a storage key; return null if the key lacks the prefix."""
    key, prefix = as_column(key), as_column(prefix)
    return F.when(key.startswith(prefix), F.substr(key, F.length(prefix) + 1))


def table_name(file_name: ColumnLike, database: str | None = None) -> Column:
    """The table that a file is loaded into: `pr.data.0.Current` gives `pr_data_0_Current`."""
    name = F.translate(file_name, ".", "_")
    return F.concat(F.lit(f"{database}."), name) if database else name


def column_names(header: ColumnLike) -> Column:
    """Parse a tab-separated header line into normalized column names, preserving order."""
    underscores = "_" * len(WORD_SEPARATORS)
    return F.transform(
        split_fields(header),
        lambda field: F.translate(F.trim(field), WORD_SEPARATORS, underscores),
    )
