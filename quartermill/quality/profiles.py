"""Profile the loaded data. Sketches bound the memory used per group, even for skewed keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions.text import trim_to_null
from quartermill.operators.lookups import enrich_skewed
from quartermill.reports.standard import filter_reportable
from quartermill.reports.views import get_code_labels

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def count_footnotes(observations: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Count rows and distinct series per footnote code and year, adding labels where available."""
    codes = F.transform(F.split("footnote_codes", ","), lambda code: F.trim(code))
    usage = (
        observations.filter(F.isnotnull("footnote_codes"))
        .withColumn("code", F.explode(F.array_remove(F.array_distinct(codes), "")))
        .groupBy("code", "year")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(trim_to_null("series_id")).alias("series_count"),
        )
    )
    labels = get_code_labels(code_labels, "footnote", "code", "label")
    return usage.join(labels, "code", "left").select(
        "code", "year", "label", "row_count", "series_count"
    )


def sketch_series_by_year(observations: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` per `year` of the series that have a non-null value."""
    return (
        filter_reportable(observations)
        .filter(F.isnotnull("value"))
        .groupBy("year")
        .agg(F.hll_sketch_agg("series_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_distinct_series(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate the distinct series count for a range of years by merging the yearly sketches."""
    in_range = sketches.filter(F.col("year").between(first_year, last_year))
    return in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("series_count")
    )


def series_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative series counts. The global window has only one row per year."""
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("year"))
    return sketches.select(
        "year",
        F.hll_sketch_estimate("sketch").alias("series_in_year"),
        F.hll_sketch_estimate(cumulative_sketch).alias("series_to_date"),
    )


def estimate_value_quantiles(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the values per unit and year."""
    values = observations.filter(F.isnotnull("year") & F.isnotnull("value")).select(
        F.trim("series_id").alias("series_id"), "year", "value"
    )
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        enrich_skewed(values, catalog, ["series_id"], ["unit"])
        .groupBy("unit", "year")
        .agg(
            F.count("*").alias("row_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
