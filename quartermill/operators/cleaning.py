"""Clean raw data: normalize column names, trim strings and flatten nested records."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quartermill.functions.columns import quote_identifier
from quartermill.functions.names import WORD_SEPARATORS


def normalize_columns(df: DataFrame, underscores: bool = True) -> DataFrame:
    """Trim column names and optionally replace their spaces and hyphens with underscores.

    Raises ValueError if a resulting name is empty or a case-insensitive duplicate.
    """
    replacements = dict.fromkeys(map(ord, WORD_SEPARATORS), "_") if underscores else {}
    names = [name.strip().translate(replacements) for name in df.columns]
    name_counts = Counter(name.lower() for name in names)
    invalid_names = [
        name for name in names if not name or name_counts[name.lower()] > 1
    ]
    if invalid_names:
        raise ValueError(
            f"Column names are empty or repeated after cleaning: {invalid_names}"
        )
    return df.toDF(*names)


def trim_strings(df: DataFrame, blank_as_null: bool = False) -> DataFrame:
    """Trim leading and trailing spaces from every top-level string column."""
    trimmed = {
        field.name: F.trim(quote_identifier(field.name))
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    if blank_as_null:
        trimmed = {name: F.nullif(expr, F.lit("")) for name, expr in trimmed.items()}
    return df.withColumns(trimmed)


def explode_records(
    df: DataFrame, array_col: str, position_as: str | None = None
) -> DataFrame:
    """Explode an array column into one row per element; null or empty arrays produce no rows.

    `position_as` names an optional column for the element's zero-based position.
    """
    # With a plain explode, Spark infers filters that evaluate a derived array two more times.
    position_col = position_as or "_position"
    elements = F.posexplode_outer(quote_identifier(array_col)).alias(
        position_col, "_element"
    )
    exploded_df = df.select("*", elements).filter(F.isnotnull(position_col))
    exploded_df = exploded_df.withColumn(array_col, F.col("_element")).drop("_element")
    return exploded_df if position_as else exploded_df.drop(position_col)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, preserving column order."""
    columns = [quote_identifier(name) for name in df.columns]
    columns[df.columns.index(struct_col)] += ".*"
    return df.select(columns)
