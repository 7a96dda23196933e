"""Consistency checks across published values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions.numbers import from_thousandths, to_thousandths
from quartermill.functions.quarters import PERIODS
from quartermill.ingest.data_files import DATA_FILE_PREFIX, parse_data_files
from quartermill.operators.lookups import enrich_skewed
from quartermill.series import points as pts
from quartermill.series.growth import annualised_qoq_pct_change, yoy_pct_change
from quartermill.workspace import materialize

# Maximum differences attributable to the publisher's rounding.
ANNUAL_TOLERANCE_THOUSANDTHS = 1
PERCENT_TOLERANCE = 0.0501


def check_annual_figures(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find years where an index or level series' annual value differs from its quarterly mean."""
    series_ids = pts.filter_series_by_units(catalog, "index", "level").select(
        "series_id"
    )
    annual_value = F.col("values")[4]
    scaled_difference = 4 * to_thousandths(annual_value) - pts.year_total()
    return (
        pts.build_yearly_points(observations, series_ids, periods=PERIODS)
        .filter(pts.point_count() == 4)
        .filter(F.abs(scaled_difference) > 4 * ANNUAL_TOLERANCE_THOUSANDTHS)
        .select(
            "series_id",
            "year",
            annual_value.alias("annual_value"),
            (from_thousandths(pts.year_total()) / 4).alias("quarter_mean"),
            (from_thousandths(scaled_difference) / 4).alias("difference"),
        )
    )


def check_percent_changes(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find published percent changes that are inconsistent with an index in the same family.

    Each change is first compared with the minimum and maximum computed from its family's indexes.
    Only those that fail are joined to individual indexes, which avoids join fan-out for large
    families whose values are consistent.
    """
    join_keys = ["family_id", "unit", "quarter"]
    series = pts.filter_series_by_units(catalog, "index", "yoy", "qoq")
    series = series.select("series_id", "family_id", "unit")
    points = materialize(pts.build_points_with_lags(observations, series))
    computed_rates = (
        points.filter((F.col("unit") == "index") & (F.col("value") > 0))
        .withColumns({"yoy": yoy_pct_change(), "qoq": annualised_qoq_pct_change()})
        .withColumnRenamed("series_id", "index_series_id")
        .unpivot(
            ["index_series_id", "family_id", "quarter"],
            ["yoy", "qoq"],
            "unit",
            "computed",
        )
        .filter(F.isnotnull("computed"))
    )
    bounds = computed_rates.groupBy(join_keys).agg(F.min("computed"), F.max("computed"))
    bounds = materialize(bounds.toDF(*join_keys, "lowest", "highest"))

    def exceeds_tolerance(column: str) -> Column:
        return F.abs(F.col("published") - F.col(column)) > PERCENT_TOLERANCE

    published_rates = points.filter(F.col("unit") != "index").withColumnRenamed(
        "value", "published"
    )
    candidates = enrich_skewed(
        published_rates, bounds, join_keys, ["lowest", "highest"]
    )
    candidates = materialize(
        candidates.filter(exceeds_tolerance("lowest") | exceeds_tolerance("highest"))
    )
    return (
        enrich_skewed(
            candidates, computed_rates, join_keys, ["index_series_id", "computed"]
        )
        .filter(exceeds_tolerance("computed"))
        .select(
            "series_id", "index_series_id", "year", "period", "published", "computed"
        )
    )


def find_outliers(
    observations: DataFrame, min_points: int = 12, threshold: int = 8
) -> DataFrame:
    """Find points more than `threshold` median absolute deviations (`mad`) from the series median.

    Medians are computed on integer thousandths to avoid floating-point error.
    """
    series_window = Window.partitionBy("series_id")
    deviation = to_thousandths("value") - F.col("median")
    return (
        pts.build_quarterly_points(observations)
        .withColumns(
            {
                "points": F.count("*").over(series_window),
                "median": F.median(to_thousandths("value")).over(series_window),
            }
        )
        .filter(F.col("points") >= min_points)
        .withColumn("mad", F.median(F.abs(deviation)).over(series_window))
        .filter((F.col("mad") > 0) & (F.abs(deviation) > threshold * F.col("mad")))
        .select(
            *pts.CELL_KEY,
            "value",
            from_thousandths("median").alias("median_value"),
            from_thousandths("mad").alias("mad"),
            (deviation / F.col("mad")).alias("score"),
        )
    )


def reconcile_with_files(observations: DataFrame, files: DataFrame) -> DataFrame:
    """Count the values on each data file's valid lines (`figures`) and how many were never loaded.

    A value is `unloaded` if no observation in any release has the same key and value.
    """
    join_keys = [*pts.CELL_KEY, "value"]
    loaded = pts.clean_observation_keys(observations).select(join_keys).distinct()
    # Aggregate before the join so duplicate records collapse to one row per file.
    source_counts = (
        parse_data_files(files.filter(F.col("name").startswith(DATA_FILE_PREFIX)))
        .filter(F.isnull("problem") & F.isnotnull("value"))
        .withColumn("value", F.col("value").cast("double"))
        .groupBy("folder", "name", *join_keys)
        .count()
    )
    return (
        source_counts.join(loaded.withColumn("loaded", F.lit(True)), join_keys, "left")
        .groupBy("folder", "name")
        .agg(
            F.sum("count").alias("figures"),
            F.sum(F.when(F.col("loaded"), 0).otherwise(F.col("count"))).alias(
                "unloaded"
            ),
        )
    )
