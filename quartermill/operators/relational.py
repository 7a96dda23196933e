"""Reusable filters, lookups, aggregations and rankings for building jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quartermill.functions.columns import ColumnLike, quote_identifier
from quartermill.functions.numbers import exact_sum


def filter_range(df: DataFrame, column: str, lower: object, upper: object) -> DataFrame:
    """Filter to rows where `column` is between `lower` and `upper`, inclusive."""
    return df.filter(F.col(quote_identifier(column)).between(lower, upper))


def filter_equals(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Filter to rows that match all the given column values. Matching is case-sensitive."""
    for column, value in values.items():
        df = df.filter(F.col(quote_identifier(column)) == value)
    return df


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns in the given order. Names are treated literally, including dots."""
    return df.select([quote_identifier(column) for column in columns])


def left_enrich(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Left-join dimension columns onto the facts: one row per match, with nulls if unmatched."""
    joined = facts.join(project_columns(dimension, [*on, *columns]), list(on), "left")
    return project_columns(joined, [*facts.columns, *columns])


def grouped_sum(
    df: DataFrame, keys: Sequence[str], column: str, alias: str, exact: bool = True
) -> DataFrame:
    """Sum a column per group, ignoring nulls.

    Doubles are assumed to be published values with three decimal places and are summed exactly
    as decimals; pass `exact=False` for other measurements.
    """
    use_decimal = exact and isinstance(df.schema[column].dataType, DoubleType)
    return df.groupBy(*keys).agg(
        (exact_sum if use_decimal else F.sum)(quote_identifier(column)).alias(alias)
    )


def grouped_argmax(
    df: DataFrame, keys: Sequence[str], arg: str, measure: str
) -> DataFrame:
    """Return each group's max `measure` and its `arg`. Nulls rank last; ties take the min `arg`."""
    value = F.col(quote_identifier(measure))
    best = F.min(
        F.struct(
            value.isNull(),
            (-value).alias("negated"),
            F.col(quote_identifier(arg)).alias("arg"),
        )
    )
    return df.groupBy(*keys).agg(
        best["arg"].alias(arg), (-best["negated"]).alias(measure)
    )


def global_mean(column: ColumnLike, alias: str) -> Column:
    """Return an aggregate for the mean of the non-null values; null if there are none."""
    return F.avg(column).alias(alias)


def global_stddev(column: ColumnLike, alias: str) -> Column:
    """Return an aggregate for the sample standard deviation (divisor n - 1); null if n < 2."""
    return F.stddev_samp(column).alias(alias)


def rank_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    alias: str = "rank",
) -> DataFrame:
    """Add a 1-based row number per group. One task sorts each group, so groups must be bounded."""
    return df.withColumn(
        alias, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    k: int = 1,
    rank_as: str | None = None,
) -> DataFrame:
    """Return the top `k` rows per group, with their rank in the column `rank_as` if given.

    Groups may be of any size: for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`,
    each task shuffles only its local top `k` rows per group.
    """
    rank_column = rank_as or "_rank"
    top_rows = rank_in_group(df, keys, order_by, rank_column).filter(
        F.col(rank_column) <= k
    )
    return top_rows if rank_as else top_rows.drop(rank_column)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` values; nulls rank last."""
    return top_per_group(df, keys, [F.desc_nulls_last(column) for column in order_by])
