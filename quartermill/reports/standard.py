"""The three standard reports as DataFrame transformations.

Observations have `series_id, year, period, value, footnote_codes`, already trimmed. Population
records have `year, population`. Neither input is deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.ingest.data_files import FIELDS
from quartermill.operators import relational
from quartermill.operators.cleaning import trim_strings
from quartermill.operators.lookups import broadcast_if_small
from quartermill.reports.settings import (
    DEFAULT_SETTINGS,
    HEADLINE_PERIOD,
    HEADLINE_SERIES,
    POPULATION_YEARS,
    ReportSettings,
    YearRange,
)


def trim_published_fields(observations: DataFrame) -> DataFrame:
    """Select the five published fields, trimming strings and converting blanks to null."""
    return trim_strings(observations.select(*FIELDS), blank_as_null=True)


def filter_reportable(observations: DataFrame) -> DataFrame:
    """Return the trimmed published fields, dropping rows without a series ID or year."""
    return _drop_null_series_or_year(trim_published_fields(observations))


def yearly_sums(observations: DataFrame) -> DataFrame:
    """Compute the exact decimal `yearly_sum` for each non-null `series_id, year`."""
    valid_rows = _drop_null_series_or_year(observations)
    return relational.grouped_sum(
        valid_rows, ["series_id", "year"], "value", "yearly_sum"
    )


def best_year(
    observations: DataFrame, periods: Sequence[str] | None = None
) -> DataFrame:
    """Return the year with the largest sum per series as `series_id, year, yearly_sum`.

    Sums all periods, including the annual value, unless `periods` is given. Sums are exact and
    ties go to the earliest year. A series with only null values gets its first year and a null sum.
    """
    if periods is not None:
        observations = observations.filter(F.col("period").isin(*periods))
    best = relational.grouped_argmax(
        yearly_sums(observations), ["series_id"], "year", "yearly_sum"
    )
    return best.withColumn("yearly_sum", F.col("yearly_sum").cast("double"))


def population_stats(
    population: DataFrame,
    years: YearRange | None = POPULATION_YEARS,
    by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Compute `mean_population` and the sample `std_population` over a range of years.

    Returns a single row, or one row per `by` group, even if no records fall within the range.
    `count_as` names an optional column for the number of values aggregated.
    """
    population_col = F.col("population")
    if years is not None:
        population_col = F.when(F.col("year").between(*years), population_col)
    count_exprs = [F.count(population_col).alias(count_as)] if count_as else []
    return population.groupBy(*by).agg(
        *count_exprs,
        relational.global_mean(population_col, "mean_population"),
        relational.global_stddev(population_col, "std_population"),
    )


def series_with_population(
    observations: DataFrame,
    population: DataFrame,
    series_id: str = HEADLINE_SERIES,
    period: str = HEADLINE_PERIOD,
    years: YearRange | None = POPULATION_YEARS,
) -> DataFrame:
    """Filter to one series and period and left join `population` by year (null outside `years`)."""
    filtered = relational.filter_equals(
        observations, {"series_id": series_id, "period": period}
    )
    if years is not None:
        population = relational.filter_range(population, "year", *years)
    population = broadcast_if_small(population.select("year", "population"))
    report = relational.left_enrich(
        filtered, population, on=["year"], columns=["population"]
    )
    return report.withColumn("value", F.col("value").cast("double"))


def build_standard_reports(
    observations: DataFrame,
    population: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """Build all three reports, keyed by published name."""
    return {
        "best_year": best_year(observations),
        **build_population_reports(observations, population, settings),
    }


def build_population_reports(
    observations: DataFrame,
    population: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """Build the two population-dependent reports, which read only one series and period."""
    return {
        "population_stats": population_stats(population, settings.years),
        "series_with_population": series_with_population(
            observations,
            population,
            settings.series_id,
            settings.period,
            settings.years,
        ),
    }


def _drop_null_series_or_year(observations: DataFrame) -> DataFrame:
    return observations.filter(F.isnotnull("series_id") & F.isnotnull("year"))
