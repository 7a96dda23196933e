"""Moving averages, index rebasing and seasonal factors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions.numbers import from_thousandths, to_thousandths
from quartermill.series import points as pts

BASE_YEAR = 2018
# Weights of the centred 2x4 moving average, from two quarters before to two quarters after.
CENTRED_WEIGHTS = (1, 2, 2, 2, 1)
MIN_RATIOS = 2


def compute_trailing_means(observations: DataFrame) -> DataFrame:
    """Compute each point's trailing one-year and five-year means over calendar quarters.

    The one-year mean requires all four quarters; the five-year mean ignores missing quarters.
    """

    def trailing_total(aggregate: Column, num_quarters: int) -> Column:
        """Subtract two running totals, which unlike a sliding frame add each point only once."""
        current_total, lagged_total = (
            aggregate.over(
                pts.series_window().rangeBetween(Window.unboundedPreceding, -offset)
            )
            for offset in (0, num_quarters)
        )
        return current_total - F.zeroifnull(lagged_total)

    total, count = F.sum("exact"), F.count("*")
    mean_4q = F.when(
        trailing_total(count, 4) == 4, from_thousandths(trailing_total(total, 4)) / 4
    )
    mean_20q = from_thousandths(trailing_total(total, 20)) / trailing_total(count, 20)
    return (
        pts.build_quarterly_points(observations)
        .withColumn("exact", to_thousandths("value"))
        .select(
            *pts.CELL_KEY,
            "value",
            mean_4q.alias("mean_4q"),
            trailing_total(count, 20).cast("int").alias("points_20q"),
            mean_20q.alias("mean_20q"),
        )
    )


def rebase(
    observations: DataFrame, catalog: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Scale every index so that it averages 100 in the base year.

    `rebased` is null for a series whose base year is incomplete or has a non-positive total.
    """
    index_series = pts.filter_series_by_units(catalog, "index").select("series_id")
    is_valid_base = (
        (F.col("year") == base_year) & (pts.point_count() == 4) & (pts.year_total() > 0)
    )
    base_mean = F.max(F.when(is_valid_base, from_thousandths(pts.year_total()) / 4))
    yearly_points = pts.build_yearly_points(observations, index_series).withColumn(
        "base", base_mean.over(Window.partitionBy("series_id"))
    )
    rebased = 100 * F.col("value") / F.col("base")
    return pts.explode_points(yearly_points).select(
        *pts.CELL_KEY, "value", rebased.alias("rebased")
    )


def filter_unadjusted_series(catalog: DataFrame) -> DataFrame:
    """Filter the catalog to index and level series that are not seasonally adjusted."""
    return pts.filter_series_by_units(catalog, "index", "level").filter(
        F.col("seasonal") == "U"
    )


def estimate_seasonal_factors(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate each unadjusted series' seasonal factors by the ratio-to-moving-average method.

    The four factors of a series average 1. Series with too few ratios in any period are excluded.
    """
    ordered_window = pts.series_window()
    full_window = Window.partitionBy("series_id")
    centred_mean = sum(
        weight * F.lead("value", offset).over(ordered_window)
        for offset, weight in enumerate(CENTRED_WEIGHTS, start=-2)
    ) / sum(CENTRED_WEIGHTS)
    is_contiguous = (
        F.lead("quarter", 2).over(ordered_window)
        - F.lag("quarter", 2).over(ordered_window)
        == 4
    )
    return (
        pts.build_quarterly_points(
            observations, filter_unadjusted_series(catalog).select("series_id")
        )
        .filter(F.col("value") > 0)
        .withColumn("ratio", F.when(is_contiguous, F.col("value") / centred_mean))
        .groupBy("series_id", "period")
        .agg(F.count("ratio").alias("ratios"), F.avg("ratio").alias("mean"))
        .filter(F.col("ratios") >= MIN_RATIOS)
        .withColumns(
            {
                "factor": F.col("mean") / F.avg("mean").over(full_window),
                "periods": F.count("*").over(full_window),
            }
        )
        .filter(F.col("periods") == 4)
        .select("series_id", "period", "ratios", "factor")
    )
