"""Forecast next year's quarters with autoregressive models pooled across all index series.

A single series has too little history to train on, so every past year of every series is a training
example: growth over the preceding five years predicts its four quarters. Series are pooled by
seasonal strength. Spark aggregates the normal equations as integers so that the fit does not depend
on partitioning, and only the resulting small matrices are solved on the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions.quarters import quarter_to_period
from quartermill.operators.matrices import sum_batch_summaries, to_lists, to_matrix
from quartermill.series import points as pts
from quartermill.workspace import materialize

HISTORY_QUARTERS = 20
LAGS = HISTORY_QUARTERS - 1
HORIZON = 4
# Pool boundaries, as the fraction of growth variance explained by the quarter of the year.
SEASONALITY_LIMITS = (0.4, 0.8)
NUM_POOLS = len(SEASONALITY_LIMITS) + 1
# A log value this far from its window's trend is a data error, such as a misplaced decimal point.
OUTLIER_THRESHOLD = 1.0
# Quarterly growth beyond this suggests a structural break. Larger jumps get lower sample weights.
TYPICAL_GROWTH_LIMIT = 0.25
QUANTIZATION_STEP = 1e-5
RIDGE = 1e-3


def forecast_year(
    observations: DataFrame, catalog: DataFrame, year: int = 2024
) -> DataFrame:
    """Forecast `year` for each index with complete quarterly data for the preceding five years.

    Training uses only earlier years; the target year's observations are returned as `actual`.
    """
    indexes = pts.filter_series_by_units(catalog, "index").select("series_id")
    yearly_df = materialize(
        pts.build_yearly_points(observations.filter(F.col("year") <= year), indexes)
    )
    train_df = yearly_df.filter(F.col("year") < year)
    size = LAGS + HORIZON
    examples = _contiguous_windows(train_df, HISTORY_QUARTERS + HORIZON)
    moments = sum_batch_summaries(
        examples, "past", _compute_moments, (NUM_POOLS, size, size), whole_numbers=True
    )
    coefficients = _solve_ridge(moments * QUANTIZATION_STEP**2)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forecasts = _extrapolate(to_matrix(batch["past"]), coefficients)
            yield batch.set_column(1, "forecast", to_lists(forecasts))

    histories = (
        _contiguous_windows(train_df, HISTORY_QUARTERS)
        .filter(F.col("year") == year - 1)
        .drop("year")
    )
    actuals = yearly_df.filter(F.col("year") == year).select(
        "series_id", F.col("values").alias("actual")
    )
    vectors = histories.join(actuals, "series_id", "left")
    vectors = vectors.withColumn("actual", F.coalesce("actual", F.array()))
    schema = "series_id string, forecast array<double>, actual array<double>"
    return (
        vectors.mapInArrow(predict, schema)
        .select("series_id", F.posexplode(F.arrays_zip("forecast", "actual")))
        .select("series_id", quarter_to_period("pos").alias("period"), "col.*")
    )


def _contiguous_windows(yearly_df: DataFrame, num_quarters: int) -> DataFrame:
    """Collect the trailing `num_quarters` values per `series_id, year` as `past`, if complete."""
    window = Window.partitionBy("series_id").orderBy(F.col("year").cast("bigint"))
    points = F.collect_list("values").over(
        window.rangeBetween(1 - num_quarters // 4, 0)
    )
    runs = yearly_df.select(
        "series_id", "year", F.array_compact(F.flatten(points)).alias("past")
    )
    return runs.filter(F.size("past") == num_quarters)


def _compute_moments(runs: np.ndarray) -> np.ndarray:
    """Compute the weighted cross products of lagged and target growth for each pool."""
    growth = np.diff(np.log(runs[(runs > 0).all(axis=1)]))
    peak = np.abs(growth).max(axis=1, keepdims=True, initial=TYPICAL_GROWTH_LIMIT)
    pool = _assign_pool(growth[:, :LAGS])
    examples = np.rint(growth * (TYPICAL_GROWTH_LIMIT / peak) ** 4 / QUANTIZATION_STEP)
    return np.array(
        [examples[pool == p].T @ examples[pool == p] for p in range(NUM_POOLS)]
    )


def _solve_ridge(moments: np.ndarray) -> np.ndarray:
    """Solve a ridge regression per pool, shrinking towards each quarter's average growth."""
    xtx = moments[:, :LAGS, :LAGS]
    xty = moments[:, :LAGS, LAGS:]
    return np.linalg.solve(
        xtx + RIDGE * np.eye(LAGS), xty + RIDGE * _quarter_averaging_matrix()
    )


def _extrapolate(history: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Forecast each row, falling back to its last year if any value is not positive."""
    all_positive = (history > 0).all(axis=1, keepdims=True)
    log_values = np.log(np.where(all_positive, history, 1.0))
    drift = np.median(log_values[:, 4:] - log_values[:, :-4], axis=1, keepdims=True) / 4
    residuals = log_values - drift * np.arange(HISTORY_QUARTERS)
    residuals -= np.median(residuals, axis=1, keepdims=True)
    decimal_shift = np.where(
        np.abs(residuals) > OUTLIER_THRESHOLD, np.rint(residuals / np.log(10)), 0
    )
    log_values -= decimal_shift * np.log(10)
    growth = np.diff(log_values)
    # A jump in the same quarter every year is seasonality or trend; others are structural breaks.
    median_growth = np.column_stack(
        [np.median(growth[:, lag % 4 :: 4], axis=1) for lag in range(LAGS)]
    )
    growth = np.where(
        np.abs(growth - median_growth) > TYPICAL_GROWTH_LIMIT, median_growth, growth
    )
    predicted_growth = np.einsum(
        "sl,slh->sh", growth, coefficients[_assign_pool(growth)]
    )
    forecasts = np.exp(log_values[:, -1:] + predicted_growth.cumsum(axis=1))
    return np.where(
        all_positive & np.isfinite(forecasts), forecasts, history[:, -HORIZON:]
    )


def _assign_pool(growth: np.ndarray) -> np.ndarray:
    explained_variance = (growth @ _quarter_averaging_matrix()).var(axis=1)
    return np.digitize(
        explained_variance / np.maximum(growth.var(axis=1), QUANTIZATION_STEP**2),
        SEASONALITY_LIMITS,
    )


def _quarter_averaging_matrix() -> np.ndarray:
    """Build the matrix that averages a history's growth rates by quarter of the year."""
    one_hot = np.eye(4)[np.arange(1, HISTORY_QUARTERS) % 4]
    return one_hot / one_hot.sum(axis=0)
