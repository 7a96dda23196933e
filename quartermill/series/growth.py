"""Growth rates, consecutive declines and diffusion indexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.functions.columns import ColumnLike, as_column
from quartermill.functions.quarters import quarter_to_period, quarter_to_year
from quartermill.series import points as pts


def yoy_pct_change(
    value: ColumnLike = "value", year_ago: ColumnLike = "year_ago"
) -> Column:
    """Return the year-on-year percent change, or null unless `year_ago` is positive."""
    value = as_column(value)
    base = as_column(year_ago)
    return F.when(base > 0, 100 * (value / base - 1))


def annualised_qoq_pct_change(
    value: ColumnLike = "value", quarter_ago: ColumnLike = "quarter_ago"
) -> Column:
    """Return the annualised quarterly percent change, or null unless `quarter_ago` is positive."""
    value = as_column(value)
    base = as_column(quarter_ago)
    return F.when(base > 0, 100 * (F.pow(value / base, 4) - 1))


def compute_growth_rates(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute `yoy_pct` and `qoq_annual_pct` for every point of each index or level series."""
    index_and_level_series = pts.filter_series_by_units(
        catalog, "index", "level"
    ).select("series_id")
    return pts.build_points_with_lags(observations, index_and_level_series).select(
        *pts.CELL_KEY,
        "value",
        yoy_pct_change().alias("yoy_pct"),
        annualised_qoq_pct_change().alias("qoq_annual_pct"),
    )


def find_declines(
    observations: DataFrame, catalog: DataFrame, min_quarters: int = 2
) -> DataFrame:
    """Find runs of consecutive quarterly declines per index, with their peak and trough values."""
    index_series = pts.filter_series_by_units(catalog, "index").select("series_id")
    # Gaps and islands: among declining quarters, this difference identifies each consecutive run.
    island_id = F.col("quarter") - F.row_number().over(pts.series_window())
    return (
        pts.build_points_with_lags(observations, index_series)
        .filter(F.col("value") < F.col("quarter_ago"))
        .withColumn("spell", island_id)
        .groupBy("series_id", "spell")
        .agg(
            quarter_to_year(F.min("quarter")).alias("start_year"),
            quarter_to_period(F.min("quarter")).alias("start_period"),
            F.count("*").cast("int").alias("quarters"),
            F.max("quarter_ago").alias("peak_value"),
            F.min("value").alias("trough_value"),
        )
        .filter(F.col("quarters") >= min_quarters)
        .drop("spell")
    )


def diffusion(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the percentage of each measure's indexes up year on year; flat ones count as half."""
    index_series = pts.filter_series_by_units(catalog, "index").select(
        "series_id", "measure_code"
    )
    value = F.col("value")
    year_ago = F.col("year_ago")
    rising_count = F.count_if(value > year_ago)
    flat_count = F.count_if(value == year_ago)
    return (
        pts.build_points_with_lags(observations, index_series)
        .filter(year_ago.isNotNull())
        .groupBy("measure_code", "year", "period")
        .agg(
            rising_count.alias("rising"),
            flat_count.alias("flat"),
            F.count_if(value < year_ago).alias("falling"),
            (100 * (rising_count + flat_count / 2) / F.count("*")).alias("diffusion"),
        )
    )
