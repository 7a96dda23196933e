"""Variations on the best-year report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions.numbers import from_thousandths
from quartermill.operators.relational import left_enrich, rank_in_group, top_per_group
from quartermill.reports.standard import best_year, filter_reportable, yearly_sums
from quartermill.series import points as pts


def rank_years(observations: DataFrame) -> DataFrame:
    """Rank each series' years by descending sum; rank 1 matches the best-year report."""
    order = [F.desc_nulls_last("yearly_sum"), "year"]
    ranked = rank_in_group(
        yearly_sums(filter_reportable(observations)), ["series_id"], order, "year_rank"
    )
    return ranked.withColumn("yearly_sum", F.col("yearly_sum").cast("double"))


def best_year_from_points(observations: DataFrame) -> DataFrame:
    """Find each series' best year and its margin over the second-best year.

    Unlike the standard report, this uses only the latest value per quarter, excluding annual
    values, duplicates and superseded releases.
    """
    yearly_totals = pts.build_yearly_points(observations).select(
        "series_id",
        "year",
        pts.year_total().alias("total"),
        pts.point_count().alias("quarters"),
    )
    order = [F.desc("total"), "year"]
    next_total = F.lead("total").over(Window.partitionBy("series_id").orderBy(*order))
    return (
        top_per_group(yearly_totals, ["series_id"], order, k=2, rank_as="place")
        .withColumn("margin", from_thousandths(F.col("total") - next_total))
        .filter(F.col("place") == 1)
        .withColumn("yearly_sum", from_thousandths("total"))
        .select("series_id", "year", "yearly_sum", "quarters", "margin")
    )


def best_years_by_sector(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count series by sector and best year, with each count's share of the sector total."""
    best_years = best_year(filter_reportable(observations).filter(F.isnotnull("value")))
    sector_total = F.sum("series_count").over(Window.partitionBy("sector_id"))
    return (
        left_enrich(best_years, catalog, on=["series_id"], columns=["sector_id"])
        .groupBy("sector_id", "year")
        .agg(F.count("*").alias("series_count"))
        .withColumn("share", F.col("series_count") / sector_total)
    )


def rank_fastest_growing(
    observations: DataFrame, catalog: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` series per sector and year, ranked by summed year-on-year rates."""
    yoy_series = pts.filter_series_by_units(catalog, "yoy").filter(
        F.isnotnull("sector_id")
    )
    totals = pts.build_yearly_points(
        observations, yoy_series.select("series_id", "sector_id")
    ).withColumn("yearly_sum", from_thousandths(pts.year_total()))
    order = [F.desc("yearly_sum"), "series_id"]
    top_series = top_per_group(
        totals, ["sector_id", "year"], order, k=top_n, rank_as="place"
    )
    return top_series.select("sector_id", "year", "place", "series_id", "yearly_sum")
