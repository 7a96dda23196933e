"""Deduplicate observations to one current value (a point) per series, year and period (a cell).

A point is the most recently released non-null value, with ties broken by the largest value.

Deduplication protects the per-series jobs from data skew. Republished values can give one series
a large share of all rows, but map-side aggregation collapses them before the shuffle. A series
then has at most one point per period, so per-series windows and arrays stay small. Each year's
points are packed into one row, which cuts the row count of later shuffles by a factor of four.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quartermill.functions.numbers import to_thousandths
from quartermill.functions.quarters import (
    PERIODS,
    QUARTERS,
    quarter_to_period,
    period_index,
    quarter_number,
)

CELL_KEY = ["series_id", "year", "period"]


def filter_series_by_units(catalog: DataFrame, *units: str) -> DataFrame:
    """Filter the catalog to series published in one of the given units."""
    return catalog.filter(F.col("unit").isin(*units))


def clean_observation_keys(observations: DataFrame) -> DataFrame:
    """Trim `series_id` and `period`, and drop rows with a null or empty key column."""
    trimmed = observations.withColumns(
        {key: F.trim(key) for key in ("series_id", "period")}
    )
    return trimmed.filter(
        (F.col("series_id") != "") & F.isnotnull("year") & (F.col("period") != "")
    )


def aggregate_cells(
    df: DataFrame, value: Column, **aggregates: Callable[[Column], Column]
) -> DataFrame:
    """Apply each named aggregate to the non-null values per cell, with the row count as `rows`.

    Equivalent to a plain `groupBy`, but packs a year's five regular periods into one row for
    the shuffle.
    """
    position = period_index("period", PERIODS)

    def aggregate_slot(slot: int) -> Column:
        in_slot = F.col("slot") == slot
        agg_exprs = [
            agg_fn(F.when(in_slot, value)).alias(name)
            for name, agg_fn in aggregates.items()
        ]
        return F.struct(*agg_exprs, F.count_if(in_slot).alias("rows"))

    period = F.coalesce("irregular", F.get(F.lit(list(PERIODS)), "slot")).alias(
        "period"
    )
    return (
        df.withColumn("slot", F.zeroifnull(position))
        .groupBy(
            "series_id",
            "year",
            F.when(position.isNull(), F.col("period")).alias("irregular"),
        )
        .agg(
            F.array([aggregate_slot(slot) for slot in range(len(PERIODS))]).alias(
                "cells"
            )
        )
        .select("*", F.posexplode("cells").alias("slot", "cell"))
        .filter(F.col("cell.rows") > 0)
        .select("series_id", "year", period, "cell.*")
    )


def get_max_row_per_cell(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each cell's maximum tuple of `columns` (nulls lowest) and its row count as `rows`."""
    max_rows = aggregate_cells(df, F.struct(*columns), greatest=F.max)
    return max_rows.select(*CELL_KEY, "greatest.*", "rows")


def build_yearly_points(
    observations: DataFrame,
    series: DataFrame | None = None,
    year_range: tuple[int, int] | None = None,
    periods: Sequence[str] = QUARTERS,
) -> DataFrame:
    """Return one row per `series_id, year` that has data, with one `values` element per period.

    `series` restricts the result to its `series_id` values, which must be unique, and appends
    its other columns. `year_range` restricts the result to an inclusive range of years.
    """
    valid_df = clean_observation_keys(observations).filter(
        F.col("period").isin(*periods) & F.isnotnull("value")
    )
    if year_range is not None:
        valid_df = valid_df.filter(F.col("year").between(*year_range))
    release = F.struct("released_at", "value")
    position = F.col("position")
    latest_values = [
        F.max(F.when(position == i, release))["value"] for i in range(len(periods))
    ]
    points = (
        valid_df.withColumn("position", period_index("period", periods))
        .groupBy("series_id", "year")
        .agg(F.array(latest_values).alias("values"))
    )
    if series is None:
        return points
    # Spark pushes this semi-join below the aggregate if `series` is small enough to broadcast.
    # Otherwise it runs after the aggregate, where the join key is no longer skewed.
    filtered_points = points.join(series, "series_id", "left_semi")
    return (
        filtered_points.join(series, "series_id")
        if len(series.columns) > 1
        else filtered_points
    )


def explode_points(yearly_points: DataFrame) -> DataFrame:
    """Explode `build_yearly_points` rows into one row per point, with `quarter, period, value`."""
    return (
        yearly_points.select("*", F.posexplode("values").alias("position", "value"))
        .filter(F.isnotnull("value"))
        .withColumn("quarter", quarter_number("year", "position"))
        .withColumn("period", quarter_to_period("position"))
        .drop("values", "position")
    )


def build_quarterly_points(
    observations: DataFrame,
    series: DataFrame | None = None,
    year_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Return one row per point, partitioned by series.

    Per-series windows and aggregations on the result need no further shuffle.
    """
    return explode_points(
        build_yearly_points(observations, series, year_range).repartition("series_id")
    )


def build_points_with_lags(
    observations: DataFrame, series: DataFrame | None = None
) -> DataFrame:
    """Return quarterly points with `quarter_ago` and `year_ago` lag values, null where missing."""
    window = Window.partitionBy("series_id").orderBy("year")
    has_previous_year = F.lag("year").over(window) == F.col("year").cast("bigint") - 1
    yearly_points = build_yearly_points(observations, series).withColumns(
        {
            "this_year": F.col("values"),
            "last_year": F.when(has_previous_year, F.lag("values").over(window)),
        }
    )
    position = F.pmod("quarter", F.lit(4)).cast("int")
    quarter_ago = F.when(position == 0, F.get("last_year", 3)).otherwise(
        F.get("this_year", position - 1)
    )
    return (
        explode_points(yearly_points)
        .withColumns(
            {"quarter_ago": quarter_ago, "year_ago": F.get("last_year", position)}
        )
        .drop("this_year", "last_year")
    )


def build_series_vectors(
    observations: DataFrame, series: DataFrame, year_range: tuple[int, int]
) -> DataFrame:
    """Return one row per series, with a dense quarterly `values` array and a `points` count."""
    points = build_yearly_points(observations, series, year_range)
    return _build_dense_vectors(points, series.columns, *map(F.lit, year_range)).drop(
        "first_year"
    )


def build_series_segments(
    observations: DataFrame, series: DataFrame, max_gap_years: int
) -> DataFrame:
    """Split each series' full history into segments of `series_id, first_year, values, points`.

    A new segment starts after a gap of more than `max_gap_years` years.
    """
    window = Window.partitionBy("series_id").orderBy("year")
    is_new_segment = (
        F.col("year").cast("bigint") - F.lag("year").over(window) > max_gap_years + 1
    )
    points = build_yearly_points(observations, series.select("series_id"))
    points = points.withColumn("stretch", F.count_if(is_new_segment).over(window))
    return _build_dense_vectors(
        points, ["series_id", "stretch"], F.min("year"), F.max("year")
    ).drop("stretch")


def _build_dense_vectors(
    yearly_points: DataFrame, keys: Sequence[str], first_year: Column, last_year: Column
) -> DataFrame:
    """Collect each group's yearly rows into a null-padded quarterly array over the year range."""
    null_year = F.array_repeat(F.lit(None).cast("double"), 4)
    yearly_arrays = F.transform(
        F.sequence("first_year", "last_year"),
        lambda year: F.coalesce(F.try_element_at("by_year", year), null_year),
    )
    return (
        yearly_points.groupBy(*keys)
        .agg(
            first_year.alias("first_year"),
            last_year.alias("last_year"),
            F.map_from_entries(F.collect_list(F.struct("year", "values"))).alias(
                "by_year"
            ),
            F.sum(point_count()).alias("points"),
        )
        .select(*keys, "first_year", F.flatten(yearly_arrays).alias("values"), "points")
    )


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by quarter."""
    return Window.partitionBy("series_id").orderBy("quarter")


def year_total() -> Column:
    """Return the exact sum, in thousandths, of the quarters in a `build_yearly_points` row."""
    return sum(F.zeroifnull(to_thousandths(F.col("values")[i])) for i in range(4))


def point_count() -> Column:
    """Count the non-null quarters in a `build_yearly_points` row."""
    return sum(F.col("values")[i].isNotNull().cast("int") for i in range(4))
