"""Decompose series into trend, seasonal and residual components.

Spark aggregates each series into one row, and tasks fit rows of equal length in batches.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.functions.quarters import (
    quarter_to_period,
    quarter_number,
    quarter_to_year,
)
from quartermill.models.banded import Penalty, fit_components
from quartermill.operators.matrices import to_lists, to_matrix
from quartermill.series import points as pts
from quartermill.series.patterns import MODEL_YEARS
from quartermill.series.smoothing import filter_unadjusted_series
from quartermill.workspace import materialize

MIN_POINTS = 12
QUARTERS_PER_FIT = 128_000
# Rows are padded to a multiple of this many quarters, so that most can be fitted together.
LENGTH_STEP = 64

# Penalise trend curvature and any nonzero sum of four consecutive seasonal effects.
SECOND_DIFFERENCE_FILTER = (1, -2, 1)
SEASONAL_SUM_FILTER = (1, 1, 1, 1)

# The standard Hodrick-Prescott smoothing parameter for quarterly data.
HP_SMOOTHING = 1600

# Trend and seasonal smoothing parameters are selected per series by maximum-likelihood grid search.
TREND_SMOOTHING_GRID = (0.3, 3, 30)
SEASONAL_SMOOTHING_GRID = (3, 30, 3000)
# Screen for outliers with a heavily smoothed model, so the fit cannot absorb them.
SCREENING_MODEL = (
    Penalty(SECOND_DIFFERENCE_FILTER, 10),
    Penalty(SEASONAL_SUM_FILTER, 100),
)
SCREENING_ITERATIONS = 4
OUTLIER_DEVIATIONS = 5
OUTLIER_WEIGHT = 1e-6
# Converts median absolute deviation to standard deviation, assuming normally distributed noise.
MAD_TO_STDDEV = 1.4826


def extract_trends(
    observations: DataFrame,
    catalog: DataFrame,
    smoothing: float = HP_SMOOTHING,
    years: tuple[int, int] = MODEL_YEARS,
) -> DataFrame:
    """Compute the Hodrick-Prescott `trend` of each index series, interpolating across gaps."""

    def fit_trend(values: np.ndarray) -> list[np.ndarray]:
        return list(
            fit_components(
                values, [Penalty(SECOND_DIFFERENCE_FILTER, smoothing)]
            ).components
        )

    index_series = pts.filter_series_by_units(catalog, "index").select("series_id")
    vectors = pts.build_series_vectors(observations, index_series, years).filter(
        F.col("points") >= MIN_POINTS
    )
    vectors = vectors.withColumn("first_year", F.lit(years[0]))
    return _fit_by_quarter(vectors, fit_trend, {"trend": "double"})


def seasonally_adjust(
    observations: DataFrame, catalog: DataFrame, max_gap_years: int = 5
) -> DataFrame:
    """Seasonally adjust every unadjusted index and level series with a structural model.

    Returns the `adjusted` value, removed `seasonal` effect, `trend` and `outlier` flag for each
    quarter. Outliers stay in the adjusted series but have negligible weight in the fit. Each
    series is fitted over its own span, split into segments at gaps longer than `max_gap_years`.

    `status` is `fitted`, or `too_short` if a segment has fewer than twelve observations in total
    or fewer than two for any quarter of the year. Such segments are returned unchanged.
    """

    def count_period_points(period: Column) -> Column:
        return F.size(
            F.filter("values", lambda value, i: value.isNotNull() & (i % 4 == period))
        )

    has_period_coverage = F.forall(
        F.lit([0, 1, 2, 3]), lambda period: count_period_points(period) >= 2
    )
    has_enough_points = has_period_coverage & (F.col("points") >= MIN_POINTS)
    segments = pts.build_series_segments(
        observations, filter_unadjusted_series(catalog), max_gap_years
    )
    segments = materialize(segments)
    output_types = {
        "adjusted": "double",
        "seasonal": "double",
        "trend": "double",
        "outlier": "boolean",
    }
    fitted = _fit_by_quarter(
        segments.filter(has_enough_points), fit_seasonal_model, output_types
    )
    unfitted = _explode_quarters(
        segments.filter(~has_enough_points).withColumnRenamed("values", "value"),
        ["value"],
    )
    unfitted = unfitted.dropna().withColumn("status", F.lit("too_short"))
    return fitted.withColumn("status", F.lit("fitted")).unionByName(
        unfitted, allowMissingColumns=True
    )


def fit_seasonal_model(values: np.ndarray) -> list[np.ndarray]:
    """Fit a smooth trend and slowly varying seasonality to each row, following Akaike (1980).

    Strictly positive series are fitted on a log scale, which makes the seasonality
    multiplicative. Returns the adjusted values, seasonal effects, trends and outlier flags.
    """
    is_positive = np.nanmin(values, axis=1, keepdims=True) > 0
    transformed = np.log(values, out=values.copy(), where=is_positive)
    is_outlier = _screen_outliers(transformed)
    weights = np.where(is_outlier, OUTLIER_WEIGHT, 1.0)

    best_components, best_deviance = np.nan, np.inf
    for trend, seasonal in itertools.product(
        TREND_SMOOTHING_GRID, SEASONAL_SMOOTHING_GRID
    ):
        penalties = [
            Penalty(SECOND_DIFFERENCE_FILTER, trend),
            Penalty(SEASONAL_SUM_FILTER, seasonal),
        ]
        fit = fit_components(transformed, penalties, weights)
        best_components = np.where(
            (fit.deviance < best_deviance)[:, None], fit.components, best_components
        )
        best_deviance = np.minimum(fit.deviance, best_deviance)

    adjusted, trend = (
        np.exp(x, out=x.copy(), where=is_positive)
        for x in (transformed - best_components[1], best_components[0])
    )
    return [adjusted, values - adjusted, trend, is_outlier]


def _screen_outliers(values: np.ndarray) -> np.ndarray:
    """Flag values whose residuals stay large under iteratively reweighted least squares."""
    weights = 1.0
    noise_floor = 1e-9 * (1 + np.nanmax(np.abs(values), axis=1, keepdims=True))
    for _ in range(SCREENING_ITERATIONS):
        fit = fit_components(values, SCREENING_MODEL, weights)
        abs_residuals = np.abs(values - fit.components.sum(axis=0))
        robust_stddev = (
            MAD_TO_STDDEV * np.nanmedian(abs_residuals, axis=1, keepdims=True)
            + noise_floor
        )
        outlier_scores = np.nan_to_num(
            abs_residuals / (OUTLIER_DEVIATIONS * robust_stddev)
        )
        weights = np.maximum(1 / (1 + outlier_scores**4), OUTLIER_WEIGHT)
    return outlier_scores > 1


def _fit_by_quarter(
    vectors: DataFrame,
    fit_fn: Callable[[np.ndarray], list[np.ndarray]],
    output_types: dict[str, str],
) -> DataFrame:
    """Apply `fit_fn` (one matrix per output column), explode by quarter and drop missing trends."""
    column_names = ["series_id", "first_year", "value", *output_types]

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["value"]).to_numpy()
            for length in np.unique(lengths):
                length_group = batch.filter(lengths == length)
                chunk_size = max(QUARTERS_PER_FIT // length, 1)
                for start in range(0, len(length_group), chunk_size):
                    chunk = length_group.slice(start, chunk_size)
                    fitted = map(to_lists, fit_fn(to_matrix(chunk["value"])))
                    yield pa.record_batch([*chunk.columns, *fitted], column_names)

    padding = F.array_repeat(F.lit(None), F.pmod(-F.size("values"), F.lit(LENGTH_STEP)))
    padded = vectors.select(
        "series_id", "first_year", F.concat("values", padding).alias("value")
    )
    output_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in output_types.items()
    )
    schema = f"series_id string, first_year int, value array<double>, {output_fields}"
    return _explode_quarters(
        padded.mapInArrow(fit_batches, schema), column_names[2:]
    ).dropna(subset="trend")


def _explode_quarters(vectors: DataFrame, array_cols: list[str]) -> DataFrame:
    quarter = quarter_number("first_year", "position")
    return vectors.select(
        "*", F.posexplode(F.arrays_zip(*array_cols)).alias("position", "fit")
    ).select(
        "series_id",
        quarter_to_year(quarter).alias("year"),
        quarter_to_period(quarter).alias("period"),
        "fit.*",
    )
