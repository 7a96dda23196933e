"""Helpers for column references and identifier quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"
