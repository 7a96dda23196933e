"""Views of the observations for external consumers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions.numbers import sum_of_thousandths
from quartermill.functions.quarters import PERIODS
from quartermill.ingest.data_files import FIELDS
from quartermill.operators.cleaning import trim_strings
from quartermill.operators.lookups import broadcast_if_small, enrich_skewed
from quartermill.operators.relational import left_enrich
from quartermill.series import points as pts

CUBE_DIMENSIONS = ("sector_id", "measure_code", "year")


def get_code_labels(
    code_labels: DataFrame, kind: str, code_as: str, label_as: str
) -> DataFrame:
    """Return the code-to-label lookup table for `kind`, using the given column names."""
    return (
        code_labels.filter(F.col("kind") == kind)
        .select("code", "label")
        .toDF(code_as, label_as)
    )


def attach_population(
    observations: DataFrame, catalog: DataFrame, documents: DataFrame
) -> DataFrame:
    """Enrich each observation with its series' `area` and the area's `population` for that year.

    If a document has multiple records for a year, the observation is repeated for each one.
    """

    def get_populations(year: Column) -> Column:
        return F.filter("data", lambda record: record["year"] == year)["population"]

    years = F.array_compact(F.array_distinct("data.year"))
    areas = documents.withColumn(
        "by_year", F.map_from_arrays(years, F.transform(years, get_populations))
    )
    series = enrich_skewed(
        catalog.select("series_id", "area"), areas, ["area"], ["by_year"]
    )
    df = trim_strings(observations.select(*FIELDS))
    population = F.explode_outer(
        F.try_element_at("by_year", F.col("year").cast("bigint"))
    )
    return enrich_skewed(df, series, ["series_id"], ["area", "by_year"]).select(
        *FIELDS, "area", population.alias("population")
    )


def attach_labels(
    observations: DataFrame,
    catalog: DataFrame,
    sectors: DataFrame,
    code_labels: DataFrame,
) -> DataFrame:
    """Enrich each observation with human-readable labels.

    Sectors and measures are joined to the catalog first, so observations are shuffled at most once.
    """
    measures = get_code_labels(code_labels, "measure", "measure_code", "measure_label")
    periods = get_code_labels(code_labels, "period", "period", "period_label")
    series = left_enrich(catalog, sectors, ["sector_id"], ["sector_name"])
    series = left_enrich(series, measures, ["measure_code"], ["measure_label"])
    df = trim_strings(observations.select(*pts.CELL_KEY, "value"))
    label_columns = ["title", "unit", "sector_name", "measure_label"]
    df = enrich_skewed(df, series, ["series_id"], label_columns)
    return left_enrich(df, broadcast_if_small(periods), ["period"], ["period_label"])


def pivot_periods(observations: DataFrame) -> DataFrame:
    """Pivot to one row per series and year, with the latest values in columns `q01` to `q05`."""
    columns = [
        F.col("values")[i].alias(period.lower()) for i, period in enumerate(PERIODS)
    ]
    return pts.build_yearly_points(observations, periods=PERIODS).select(
        "series_id", "year", *columns
    )


def growth_cube(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate the year-on-year rates by sector, measure and year, with all subtotals.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for sector, 2 for measure, 1 for year.

    Each series has one sector and one measure, so distinct series counts are additive across those
    dimensions. A series is counted once per year when grouping by year, and only in its first year
    when year is rolled up.
    """
    yoy_series = pts.filter_series_by_units(catalog, "yoy").select(
        "series_id", "sector_id", "measure_code"
    )
    is_first_year = F.col("year") == F.min("year").over(Window.partitionBy("series_id"))
    pre_aggregated = (
        pts.build_yearly_points(observations, yoy_series)
        .withColumn("debut", is_first_year)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.sum(pts.point_count()).alias("figures"),
            sum_of_thousandths(pts.year_total()).alias("total"),
            F.count("*").alias("series"),
            F.count_if("debut").alias("debuts"),
        )
    )
    series_count = F.when(F.grouping("year") == 1, F.sum("debuts")).otherwise(
        F.sum("series")
    )
    return (
        pre_aggregated.cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("figures").alias("points"),
            series_count.alias("series_count"),
            (F.sum("total").cast("double") / F.sum("figures")).alias("mean_value"),
        )
        .select("rolled_up", *CUBE_DIMENSIONS, "points", "series_count", "mean_value")
    )
