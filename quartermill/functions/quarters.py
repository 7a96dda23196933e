"""Calendar quarters encoded as consecutive integers, so that the quarter after `q` is `q + 1`."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartermill.functions.columns import ColumnLike, as_column

# Period codes: the four quarters, followed by the annual value.
QUARTERS = ("Q01", "Q02", "Q03", "Q04")
PERIODS = (*QUARTERS, "Q05")


def quarter_number(year: ColumnLike, quarter_index: ColumnLike) -> Column:
    """Encode a year and a `quarter_index` (0 to 3) as a quarter number."""
    return as_column(year).cast("bigint") * 4 + as_column(quarter_index)


def quarter_to_year(quarter: ColumnLike) -> Column:
    """Extract the year from a quarter number."""
    return F.shiftright(quarter, 2).cast("int")


def quarter_to_period(quarter: ColumnLike) -> Column:
    """Convert a quarter number to its period code."""
    return F.get(F.lit(list(QUARTERS)), F.pmod(quarter, F.lit(4)).cast("int"))


def period_index(period: ColumnLike, periods: Sequence[str] = QUARTERS) -> Column:
    """Return the zero-based index of a period code in `periods`, or null if it is not found."""
    return F.nullifzero(F.find_in_set(as_column(period), F.lit(",".join(periods)))) - 1
