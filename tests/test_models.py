"""Test models against dense NumPy implementations, synthetic data and held-out outcomes."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quartermill.models import clustering, forecasting, queries, risks
from quartermill.models.banded import Penalty, fit_components
from quartermill.models.decomposition import SECOND_DIFFERENCE_FILTER, seasonally_adjust
from quartermill.models.nowcast import fit_nowcast
from quartermill.models.shapes import find_most_similar
from quartermill.series.sql import POINT_TABLES
from quartermill.sources.datasets import SERIES_TABLES, read_table, read_tables
from tests.support import timestamp_at, make_df, rows, run_sql


def load_point_matrix(data_dir, unit, first_year, last_year):
    """Return a series-by-quarter matrix for the given unit, with NaN for missing points."""
    sql = f"WITH {POINT_TABLES} SELECT series_id, q, value FROM points WHERE unit = '{unit}'"
    wide = (
        run_sql(data_dir, sql)
        .to_pandas()
        .pivot(index="series_id", columns="q", values="value")
    )
    return wide.reindex(columns=range(4 * first_year, 4 * last_year + 4))


def load_standardised_series(data_dir, unit):
    points = load_point_matrix(data_dir, unit, 2015, 2024).dropna()
    points = points[points.nunique(axis=1) > 1]
    scaled = (points * 1000).round()
    return scaled.sub(scaled.mean(axis=1), axis=0).div(scaled.std(axis=1), axis=0)


def make_series_rows(**series):
    """Build observation rows from quarterly values starting in 2000, skipping NaNs."""
    return [
        (
            series_id,
            2000 + i // 4,
            f"Q0{i % 4 + 1}",
            round(value, 3),
            None,
            timestamp_at(0),
        )
        for series_id, values in series.items()
        for i, value in enumerate(values)
        if not np.isnan(value)
    ]


def solve_dense_trend(values):
    second_diff = np.diff(np.eye(len(values)), 2, axis=0)
    system = np.diag(~np.isnan(values)) + 1600 * second_diff.T @ second_diff
    return np.linalg.solve(system, np.nan_to_num(values))


@settings(deadline=None, database=None)
@given(
    st.lists(st.floats(-1e6, 1e6) | st.just(np.nan), min_size=1, max_size=40),
    st.integers(0, 3),
)
def test_banded_solver_matches_dense_solver(interior_values, pad_width):
    values = np.array([1.0, *interior_values, 2.0])
    padded = np.pad(values, pad_width, constant_values=np.nan)
    (trend,) = fit_components(
        padded[None], [Penalty(SECOND_DIFFERENCE_FILTER, 1600)]
    ).components[0]
    expected = np.pad(solve_dense_trend(values), pad_width, constant_values=np.nan)
    np.testing.assert_allclose(trend, expected, atol=1e-2, rtol=1e-7)


def test_trend_covers_each_index_series_with_enough_points(spark, data_dir):
    result = (
        queries.trend_cycle_split(spark, data_dir)
        .toPandas()
        .sort_values(["year", "period"])
    )
    index_series = load_point_matrix(data_dir, "index", 1995, 2025).dropna(thresh=12)
    assert set(result.series_id) == set(index_series.index)
    for series_id, fitted in result.groupby("series_id"):
        values = index_series.loc[series_id]
        values = values.loc[values.first_valid_index() : values.last_valid_index()]
        assert list(4 * fitted.year + fitted.period.str[2].astype(int) - 1) == list(
            values.index
        )
        np.testing.assert_array_equal(fitted.value, values)
        np.testing.assert_allclose(
            fitted.trend, solve_dense_trend(values.to_numpy()), rtol=1e-8
        )


def test_seasonal_adjustment_recovers_moving_seasonality_despite_outliers(spark):
    rng = np.random.default_rng(0)
    time = np.arange(100)
    trend = np.cumsum(np.convolve(rng.normal(0.005, 0.01, 100), np.ones(6) / 6, "same"))
    nonseasonal = trend + rng.normal(0, 0.002, 100)
    seasonal = np.tile([0.06, -0.02, 0.01, -0.05], 25) * (1 - time / 80)
    multiplicative = 100 * np.exp(nonseasonal + seasonal)
    additive = 100 * (nonseasonal + seasonal) - 20
    multiplicative[[30, 98]] *= 10
    multiplicative[50:53] = np.nan
    q2_only = np.where(time % 4 == 1, 1.0, np.nan)
    series = {
        "factor": multiplicative,
        "offset": additive,
        "flat": np.ones(20),
        "only_springs": q2_only,
    }
    catalog = [{"series_id": name, "unit": "level", "seasonal": "U"} for name in series]

    result = seasonally_adjust(
        make_df(spark, "observations", make_series_rows(**series)),
        make_df(spark, "series_catalog", catalog),
    )
    fits = dict(
        list(result.toPandas().sort_values(["year", "period"]).groupby("series_id"))
    )

    fitted_ids = {name for name, fit in fits.items() if (fit.status == "fitted").all()}
    assert fitted_ids == {"factor", "offset", "flat"}
    assert list(fits["only_springs"].status) == ["too_short"] * 25
    assert list(np.flatnonzero(fits["factor"].outlier)) == [30, 98]
    estimated_seasonal = np.log(fits["factor"].value / fits["factor"].adjusted)
    assert np.nanmax(np.abs(estimated_seasonal - seasonal)) < 0.006
    assert (
        fits["factor"].trend.notna().all() and fits["factor"].adjusted.isna().sum() == 3
    )
    assert np.abs(fits["offset"].seasonal - 100 * seasonal).max() < 0.6
    np.testing.assert_allclose(fits["flat"].adjusted, 1)
    assert not fits["flat"].outlier.any()


def test_seasonal_adjustment_covers_full_date_range_of_each_series(spark):
    quarters = [
        (year, n) for year in [0, *range(1985, 2028), 9999] for n in (1, 2, 3, 4)
    ]
    observations = make_df(
        spark,
        "observations",
        [("A", y, f"Q0{n}", 9 + n, None, timestamp_at(0)) for y, n in quarters],
    )
    catalog = make_df(
        spark, "series_catalog", [{"series_id": "A", "unit": "index", "seasonal": "U"}]
    )
    result = seasonally_adjust(observations, catalog).toPandas()
    assert result.groupby("status").size().to_dict() == {"fitted": 172, "too_short": 8}
    np.testing.assert_allclose(result.adjusted.dropna(), (10 * 11 * 12 * 13) ** 0.25)


def test_similarity_search_has_high_recall_across_many_series(spark):
    walks = np.random.default_rng(3).normal(size=(1500, 40)).cumsum(axis=1).round(3)
    series = {str(n): np.r_[[np.nan] * 60, walk] for n, walk in enumerate(walks)}
    catalog = make_df(
        spark, "series_catalog", [{"series_id": n, "unit": "index"} for n in series]
    )
    result = find_most_similar(
        make_df(spark, "observations", make_series_rows(**series)), catalog
    ).toPandas()
    fifth_best = np.sort(np.corrcoef(walks))[:, -6]
    assert len(result) == 5 * len(walks)
    assert (
        result.correlation >= fifth_best[result.series_id.astype(int)] - 1e-6
    ).mean() >= 0.93


def test_similarity_search_returns_exact_correlations(spark, data_dir):
    standardised = load_standardised_series(data_dir, "index")
    correlations = (standardised @ standardised.T / 39).mask(
        np.eye(len(standardised), dtype=bool)
    )
    result = queries.find_similar_series(spark, data_dir).toPandas()
    assert set(result.series_id) == set(standardised.index)
    for series_id, neighbours in result.groupby("series_id"):
        expected = correlations.loc[series_id]
        np.testing.assert_allclose(
            neighbours.correlation, expected[neighbours.neighbour_id], atol=1e-9
        )
        top_five = expected.dropna().nlargest(5)
        np.testing.assert_allclose(
            neighbours.correlation.nlargest(6), top_five, atol=1e-9
        )


def test_common_factor_matches_first_singular_vector(spark, data_dir):
    _, singular_values, right_vectors = np.linalg.svd(
        load_standardised_series(data_dir, "yoy"), full_matrices=False
    )
    result = (
        queries.common_growth_factor(spark, data_dir)
        .toPandas()
        .sort_values(["year", "period"])
    )
    np.testing.assert_allclose(abs(result.factor @ right_vectors[0]), 1, rtol=1e-9)
    np.testing.assert_allclose(
        result.explained_share, singular_values[0] ** 2 / (singular_values**2).sum()
    )
    assert max(result.factor, key=abs) > 0


def test_clusters_are_compact_converged_and_deterministic(spark, sample):
    observations, catalog = read_tables(spark, sample, *SERIES_TABLES)
    standardised = load_standardised_series(sample, "index")
    clustered = clustering.cluster_shapes(observations, catalog)
    result = clustered.toPandas().set_index("series_id").loc[standardised.index]
    centroids = standardised.groupby(result.cluster_id).mean()
    distances = ((standardised.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert list(centroids.index) == list(range(8))
    assigned_distances = distances[np.arange(len(standardised)), result.cluster_id]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-8)
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.99
    assert (
        assigned_distances.sum()
        < 0.5 * ((standardised - standardised.mean()) ** 2).to_numpy().sum()
    )
    assert rows(
        clustering.cluster_shapes(observations.repartition(7), catalog)
    ) == rows(clustered)


def test_k_means_finds_small_distant_cluster_and_raises_if_not_converged(spark):
    records = [(str(n), [1.0, 0.0, n * 1e-9]) for n in range(5000)] + [
        ("far", [-1.0, 0.0, 0.0])
    ]
    vectors = make_df(spark, "id string, vector array<double>", records)
    sizes = clustering.k_means(vectors, 2).groupBy("cluster_id").count()
    assert sorted(row["count"] for row in sizes.collect()) == [1, 5000]
    with pytest.raises(RuntimeError, match="not settled"):
        clustering.k_means(vectors, 2, max_passes=0)


def test_forecasts_train_on_distant_history_and_extrapolate_steep_growth(spark):
    def wave(quarter):
        return 100 * np.exp(0.1 * np.sin(quarter / 3))

    old_rows = [
        ("old", 1900 + n // 4, f"Q0{n % 4 + 1}", wave(n), None, timestamp_at(0))
        for n in range(200)
    ]
    catalog = [{"series_id": name, "unit": "index"} for name in ("old", "new")]

    def run_forecast(*observations):
        tables = make_df(spark, "observations", observations), make_df(
            spark, "series_catalog", catalog
        )
        return [
            row.forecast
            for row in sorted(forecasting.forecast_year(*tables, 2005).collect())
        ]

    recent_rows = make_series_rows(new=wave(np.arange(20)))
    assert run_forecast(*old_rows, *recent_rows) == pytest.approx(
        wave(np.arange(20, 24)), rel=0.005
    )
    steep_growth = 100 * 1.5 ** np.arange(24)
    assert run_forecast(*make_series_rows(new=steep_growth[:20])) == pytest.approx(
        steep_growth[20:], rel=0.005
    )


def test_forecasts_cover_every_index_series_with_complete_history(spark, data_dir):
    history = load_point_matrix(data_dir, "index", 2019, 2023).dropna()
    result = queries.forecast_index_series(spark, data_dir).toPandas()
    result = result.pivot(index="series_id", columns="period")
    assert list(result.index) == list(history.index) and np.isfinite(
        result.forecast
    ).all(axis=None)
    actual = load_point_matrix(data_dir, "index", 2024, 2024).loc[history.index]
    np.testing.assert_array_equal(result.actual, actual)


def test_forecasts_beat_naive_baselines_without_leakage(spark, sample):
    observations, catalog = read_tables(spark, sample, *SERIES_TABLES)
    forecasts = forecasting.forecast_year(observations, catalog)
    result = forecasts.toPandas().pivot(index="series_id", columns="period")
    last_year = (
        load_point_matrix(sample, "index", 2023, 2023).loc[result.index].to_numpy()
    )

    def median_abs_error(forecast):
        return np.nanmedian(np.abs(result.actual - forecast))

    assert median_abs_error(result.forecast) < 0.7 * min(
        median_abs_error(last_year), median_abs_error(last_year[:, -1:])
    )
    history_only_forecasts = forecasting.forecast_year(
        observations.where("year < 2024").repartition(5), catalog
    )
    assert rows(history_only_forecasts.drop("actual")) == rows(forecasts.drop("actual"))


def relative_brier_score(predictions: pd.DataFrame, label_col: str) -> float:
    """Return the Brier score divided by that of the best constant prediction."""
    assert predictions.probability.between(0, 1).all()
    return (
        (predictions.probability - predictions[label_col]) ** 2
    ).mean() / predictions[label_col].var(ddof=0)


def test_failure_probabilities_beat_base_rate_without_leakage(spark, sample):
    log = read_table(spark, sample, "transfer_log")
    cutoff_filter = "started_at >= '2026-02-26 04:00:00'"
    predictions = (
        queries.predict_transfer_failure(spark, sample)
        .toPandas()
        .set_index("attempt_id")
    )
    sql = """
        SELECT DISTINCT * FROM transfer_log WHERE phase = 'import' AND started_at >= '2026-02-24'
    """
    attempts = run_sql(sample, sql).to_pandas().set_index("attempt_id")
    assert predictions.failed.to_dict() == attempts.error.notna().to_dict()
    assert relative_brier_score(predictions, "failed") < 0.8

    altered_log = log.withColumn(
        "error", F.when(F.expr(cutoff_filter), "made up").otherwise(F.col("error"))
    )
    recomputed = risks.predict_failures(altered_log, queries.TRANSFER_SPLIT)
    recomputed = recomputed.toPandas().set_index("attempt_id")
    unaffected_ids = attempts.index[
        attempts.started_at <= attempts.query(cutoff_filter).started_at.min()
    ]
    assert (
        recomputed.probability[unaffected_ids]
        == predictions.probability[unaffected_ids]
    ).all()


def test_revision_probabilities_beat_base_rate_without_leakage(spark, sample):
    sql = """
        SELECT a.revision_id, count(b.revision_id) > 0 AS again
        FROM revisions AS a LEFT JOIN revisions AS b
            ON b.series_id = a.series_id AND b.year = a.year AND b.period = a.period
            AND b.released_at > a.released_at AND b.released_at <= a.released_at + INTERVAL 30 DAY
        WHERE strftime(a.released_at, '%Y-%m') = '2026-01' GROUP BY ALL
    """
    predictions = (
        queries.predict_further_revision(spark, sample)
        .toPandas()
        .set_index("revision_id")
    )
    outcomes = run_sql(sample, sql).to_pandas().set_index("revision_id").again
    assert predictions.revised_again.to_dict() == outcomes.to_dict()
    assert relative_brier_score(predictions, "revised_again") < 0.8

    early_revisions = read_table(spark, sample, "revisions").where(
        "released_at < '2026-01-15 10:00:00'"
    )
    recomputed = risks.predict_revisions(
        early_revisions, queries.REVISION_TRAINING_END, queries.REVISION_SPAN
    )
    assert all(
        row.probability == predictions.probability[row.revision_id]
        for row in recomputed.collect()
    )


def test_rejects_training_labels_that_overlap_prediction_window(spark):
    start = datetime(2026, 1, 1)
    notices = make_df(spark, "revisions", [])
    with pytest.raises(ValueError, match="reach into"):
        risks.predict_revisions(notices, start - timedelta(29), (start, start))


def test_nowcast_tracks_predictors_and_advances_to_next_quarter(spark):
    rng = np.random.default_rng(1)
    headline = rng.normal(2, 3, 80)
    level = 1e6 * np.cumprod((1 + headline / 100) ** 0.25)
    series = {
        "PRS30006032": headline,
        "twin": 2 * headline + 1,
        "noise": rng.normal(0, 3, 80),
    }
    catalog = [{"series_id": name, "unit": "qoq"} for name in series]
    catalog.append({"series_id": "level", "unit": "level", "seasonal": "S"})
    mistyped_year = ("PRS30006032", 9999, "Q01", 1.0, None, timestamp_at(0))
    model = fit_nowcast(
        make_df(
            spark,
            "observations",
            [*make_series_rows(**series, level=level), mistyped_year],
        ),
        make_df(spark, "series_catalog", catalog),
    )
    # Notices in arrival order: (series, quarter of 2020, value or None to withdraw, release minute).
    # Each is paired with the expected (period, predictor count, estimate), or None for no output.
    arrivals = [
        (("twin", 1, 9, 10), ("Q01", 1, 4)),
        (("noise", 1, 5, 0), ("Q01", 2, 4)),
        (("twin", 1, -5, 5), None),
        (("twin", 1, -3, 20), ("Q01", 2, -2)),
        (("twin", 1, None, 30), ("Q01", 1, model.mean)),
        (("level", 1, level[-1], 30), ("Q01", 2, 0)),
        (("level", 0, level[-1] / 1.05**0.25, 40), ("Q01", 2, 5)),
        (("twin", 2, 13, 50), None),
        (("PRS30006032", 1, 5, 60), ("Q02", 1, 6)),
        (("twin", 1, 1, 70), None),
    ]
    periods = [(2019, "Q04"), (2020, "Q01"), (2020, "Q02")]
    notices = [
        (
            n,
            series_id,
            *periods[quarter],
            value,
            None,
            value is None,
            timestamp_at(released),
            timestamp_at(100 + n),
        )
        for n, ((series_id, quarter, value, released), _) in enumerate(arrivals)
    ]
    estimates = model.estimates(make_df(spark, "revisions", notices * 2)).collect()
    assert {
        row.revision_id: (row.period, row.voters, row.estimate) for row in estimates
    } == {
        n: (*expected[:2], pytest.approx(expected[2], abs=0.5))
        for n, (_, expected) in enumerate(arrivals)
        if expected
    }


def test_nowcast_beats_median_baseline_on_held_out_quarters(spark, sample):
    scored = queries.nowcast_accuracy(spark, sample).toPandas()
    assert len(scored) > 30
    median_abs_error = (scored.last_estimate - scored.actual).abs().median()
    assert (
        median_abs_error < 0.8 * (scored.actual - scored.actual.median()).abs().median()
    )
