"""Trends, structural breaks and lead-lag correlations using Spark's built-in aggregates."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quartermill.functions.numbers import (
    correlation,
    from_thousandths,
    to_thousandths,
    varies,
)
from quartermill.operators.lookups import broadcast_if_small
from quartermill.operators.relational import top_per_group
from quartermill.reports.settings import HEADLINE_SERIES
from quartermill.series import points as pts
from quartermill.workspace import materialize

# Models are fitted to this year range only, so that a mistyped year cannot distort the fit.
MODEL_YEARS = (1995, 2025)
TREND_ORIGIN_YEAR = 2010
# Splits whose costs are within this factor of each other are treated as ties.
COST_TOLERANCE = 1.000000001


def fit_growth_trends(
    observations: DataFrame, catalog: DataFrame, min_points: int = 8
) -> DataFrame:
    """Fit `ln(value) = intercept + slope * years since 2010` to every index and level series."""
    index_and_level_series = pts.filter_series_by_units(
        catalog, "index", "level"
    ).select("series_id")
    log_value = F.ln("value")
    years_since_origin = F.col("quarter") / 4 - TREND_ORIGIN_YEAR
    return (
        pts.build_quarterly_points(observations, index_and_level_series, MODEL_YEARS)
        .filter(F.col("value") > 0)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("points"),
            F.regr_slope(log_value, years_since_origin).alias("slope"),
            F.regr_intercept(log_value, years_since_origin).alias("intercept"),
            F.regr_r2(log_value, years_since_origin).alias("r_squared"),
            varies("value").alias("varies"),
        )
        .filter((F.col("points") >= min_points) & F.col("varies"))
        .drop("varies")
    )


def find_structural_breaks(
    observations: DataFrame, catalog: DataFrame, min_segment_size: int = 8
) -> DataFrame:
    """Find the least-squares change point in the mean of each year-on-year series.

    Forward and backward running variances give the cost of every candidate split in one pass.
    """
    yoy_series = pts.filter_series_by_units(catalog, "yoy").select("series_id")
    full_window = Window.partitionBy("series_id")
    asc_window = pts.series_window()
    desc_window = full_window.orderBy(F.desc("quarter"))
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)

    def segment_stats(centred_col: str, window: WindowSpec) -> Column:
        size = F.count("*").over(window)
        return F.struct(
            size.alias("size"),
            F.try_divide(from_thousandths(F.sum("exact").over(window)), size).alias(
                "mean"
            ),
            (F.var_pop(centred_col).over(window) * size).alias("cost"),
        )

    # Centre each segment on its outer endpoint for a numerically stable variance of large values.
    splits = (
        pts.build_quarterly_points(observations, yoy_series)
        .withColumn("exact", to_thousandths("value"))
        .withColumn("from_first", F.col("exact") - F.first("exact").over(asc_window))
        .withColumn("before", segment_stats("from_first", preceding_window))
        .withColumn("from_last", F.col("exact") - F.first("exact").over(desc_window))
        .withColumn("after", segment_stats("from_last", desc_window))
        .filter(
            (F.col("before.size") >= min_segment_size)
            & (F.col("after.size") >= min_segment_size)
        )
        .withColumn("cost", F.col("before.cost") + F.col("after.cost"))
        .filter((F.col("cost") > 0) | (F.col("from_first") != F.col("from_last")))
        .withColumn("least_cost", F.min("cost").over(full_window))
        .filter(F.col("cost") <= COST_TOLERANCE * F.col("least_cost"))
    )
    return top_per_group(splits, ["series_id"], ["quarter"]).select(
        "series_id",
        F.col("year").alias("break_year"),
        F.col("period").alias("break_period"),
        F.col("before.mean").alias("mean_before"),
        F.col("after.mean").alias("mean_after"),
    )


def compute_lead_lag_correlations(
    observations: DataFrame,
    catalog: DataFrame,
    headline_id: str = HEADLINE_SERIES,
    max_shift: int = 4,
    min_pairs: int = 12,
) -> DataFrame:
    """Cross-correlate each quarterly rate with the headline series `lead_quarters` later."""
    shifts = F.explode(F.sequence(F.lit(-max_shift), F.lit(max_shift)))
    shifted_headline = (
        pts.explode_points(
            pts.build_yearly_points(observations).filter(
                F.col("series_id") == headline_id
            )
        )
        .withColumn("lead_quarters", shifts)
        .select(
            (F.col("quarter") - F.col("lead_quarters")).alias("quarter"),
            "lead_quarters",
            F.col("value").alias("headline"),
        )
    )
    qoq_series = pts.filter_series_by_units(catalog, "qoq").filter(
        F.col("series_id") != headline_id
    )
    return (
        pts.build_quarterly_points(observations, qoq_series.select("series_id"))
        .join(broadcast_if_small(materialize(shifted_headline)), "quarter")
        .groupBy("series_id", "lead_quarters")
        .agg(
            F.count("*").alias("pairs"),
            correlation("value", "headline").alias("correlation"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )
