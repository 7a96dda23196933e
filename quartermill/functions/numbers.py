"""Fixed-point arithmetic and aggregates for published values.

Values are loaded as doubles that represent decimals below 10^12 with at most three decimal
places. Summing the doubles would make ties and thresholds depend on floating-point error, and
therefore on row order. Values are instead summed and compared as integer thousandths.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartermill.functions.columns import ColumnLike, as_column


def to_thousandths(figure: ColumnLike) -> Column:
    """Convert a value to exact integer thousandths."""
    return F.rint(as_column(figure) * 1000).cast("bigint")


def from_thousandths(thousandths: ColumnLike) -> Column:
    """Convert thousandths back to a double in the original units."""
    return as_column(thousandths).cast("double") / 1000


def sum_of_thousandths(thousandths: ColumnLike) -> Column:
    """Aggregate: sum thousandths and rescale, using decimals to avoid overflow in large groups."""
    return F.sum(as_column(thousandths).cast("decimal(18,0)")) * F.lit(Decimal("0.001"))


def exact_sum(figure: ColumnLike) -> Column:
    """Aggregate: return the exact decimal sum, or null if all values are null."""
    return sum_of_thousandths(to_thousandths(figure))


def exact_mean(figure: ColumnLike) -> Column:
    """Aggregate: return the exact decimal sum divided by the non-null count."""
    return F.try_divide(exact_sum(figure).cast("double"), F.count(figure))


def varies(value: ColumnLike) -> Column:
    """Aggregate: check whether the group has more than one distinct non-null value."""
    return F.min(value) < F.max(value)


def correlation(left: ColumnLike, right: ColumnLike) -> Column:
    """Aggregate: return the Pearson correlation of non-null pairs; null if a side is constant."""
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        varies(left) & varies(right),
        F.try_divide(F.covar_pop(left, right), stddev_product),
    )
