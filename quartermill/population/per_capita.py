"""Metrics that relate each series to the population of its area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.numbers import correlation, exact_mean
from quartermill.population.figures import (
    AREA_YEAR,
    with_population_records,
    yearly_population,
)
from quartermill.reports.settings import NATION
from quartermill.series import points as pts

MIN_PAIRS = 5


def compute_per_capita_levels(
    observations: DataFrame, catalog: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compute levels per 1,000 people, using the area's latest population as of each year."""
    yearly_points = _levels_with_population(observations, catalog, documents)
    return pts.explode_points(yearly_points).select(
        *pts.CELL_KEY,
        "value",
        F.col("known.year").alias("population_year"),
        (1000 * F.col("value") / F.col("known.population")).alias("per_thousand"),
    )


def weighted_growth(
    observations: DataFrame, catalog: DataFrame, documents: DataFrame
) -> DataFrame:
    """Average regional year-over-year rates per measure and quarter, weighted by population."""
    regional = pts.filter_series_by_units(catalog, "yoy").filter(
        F.col("area") != NATION
    )
    yearly_points = pts.build_yearly_points(
        observations, regional.select("series_id", "measure_code", "area")
    )
    rates = (
        pts.explode_points(yearly_points)
        .groupBy("measure_code", "area", "year", "period")
        .agg(exact_mean("value").alias("rate"))
    )
    total_population = F.sum("population")
    return (
        rates.join(yearly_population(documents), AREA_YEAR)
        .groupBy("measure_code", "year", "period")
        .agg(
            F.count("*").alias("areas"),
            total_population.alias("population"),
            (F.sum(F.col("rate") * F.col("population")) / total_population).alias(
                "weighted_growth"
            ),
        )
    )


def correlate_with_population(
    observations: DataFrame, catalog: DataFrame, documents: DataFrame
) -> DataFrame:
    """Correlate each level series' yearly mean with its area's population, over complete years."""
    return (
        _levels_with_population(observations, catalog, documents)
        .filter((pts.point_count() == 4) & (F.col("known.year") == F.col("year")))
        .groupBy("series_id", "area")
        .agg(
            F.count("*").alias("pairs"),
            correlation(pts.year_total(), "known.population").alias("correlation"),
        )
        .filter(F.col("pairs") >= MIN_PAIRS)
    )


def _levels_with_population(
    observations: DataFrame, catalog: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return yearly level points with `known`, the latest positive population record as of that year."""
    levels = pts.filter_series_by_units(catalog, "level").select("series_id", "area")
    records_to_date = F.filter(
        "records", lambda r: (r["year"] <= F.col("year")) & (r["population"] > 0)
    )
    return (
        pts.build_yearly_points(observations, levels.select("series_id"))
        .join(with_population_records(levels, documents), "series_id")
        .withColumn("known", F.array_max(records_to_date))
        .drop("records")
    )
