"""Rollups over the sector hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.numbers import exact_sum
from quartermill.operators.graphs import find_ancestors
from quartermill.operators.lookups import broadcast_if_small
from quartermill.series import points as pts


def roll_up_levels(
    observations: DataFrame, catalog: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Sum the level series of each sector and its descendants, by measure and quarter.

    Points are pre-aggregated by sector, so only the subtotals are joined to the ancestors.
    """
    group_keys = ["measure_code", "year", "period"]
    level_series = pts.filter_series_by_units(catalog, "level").select(
        "series_id", F.col("sector_id").alias("node"), "measure_code"
    )
    subtotals = (
        pts.explode_points(pts.build_yearly_points(observations, level_series))
        .groupBy("node", *group_keys)
        .agg(F.count("*").alias("series_count"), exact_sum("value").alias("total"))
    )
    ancestors = find_ancestors(
        sectors.select("sector_id", "parent_id").toDF("node", "parent")
    )
    return (
        subtotals.join(broadcast_if_small(ancestors), "node")
        .groupBy(F.col("ancestor").alias("sector_id"), *group_keys)
        .agg(
            F.sum("series_count").alias("series_count"),
            F.sum("total").cast("double").alias("total"),
        )
    )
