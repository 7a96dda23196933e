"""Query entry points that fit models to a dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quartermill.models import (
    clustering,
    decomposition,
    forecasting,
    nowcast,
    risks,
    shapes,
)
from quartermill.sources.datasets import SERIES_TABLES, read_table, read_tables

TRANSFER_SPLIT = datetime(2026, 2, 24)
REVISION_TRAINING_END = datetime(2025, 12, 1)
REVISION_SPAN = (datetime(2026, 1, 1), datetime(2026, 2, 1))


def trend_cycle_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each index into a smooth trend and a residual business cycle."""
    return decomposition.extract_trends(*read_tables(spark, data_dir, *SERIES_TABLES))


def model_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove time-varying seasonality from unadjusted series with an outlier-robust model."""
    return decomposition.seasonally_adjust(
        *read_tables(spark, data_dir, *SERIES_TABLES)
    )


def find_similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each index's five nearest neighbours by correlation."""
    return shapes.find_most_similar(*read_tables(spark, data_dir, *SERIES_TABLES))


def comoving_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated indexes within each sector."""
    return shapes.find_comoving_groups(*read_tables(spark, data_dir, *SERIES_TABLES))


def common_growth_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the business cycle factor common to all growth rates."""
    return shapes.extract_common_factor(*read_tables(spark, data_dir, *SERIES_TABLES))


def cluster_series_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the indexes into eight clusters by shape."""
    return clustering.cluster_shapes(*read_tables(spark, data_dir, *SERIES_TABLES))


def forecast_index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2024 for each index from earlier years, and include the actual values."""
    return forecasting.forecast_year(*read_tables(spark, data_dir, *SERIES_TABLES))


def predict_transfer_failure(
    spark: SparkSession, data_dir: str, split: datetime = TRANSFER_SPLIT
) -> DataFrame:
    """Predict the failure probability of recent downloads with a model trained on earlier ones."""
    return risks.predict_failures(read_table(spark, data_dir, "transfer_log"), split)


def predict_further_revision(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = REVISION_TRAINING_END,
    span: tuple[datetime, datetime] = REVISION_SPAN,
) -> DataFrame:
    """Predict the probability that each newly released value is revised again within 30 days."""
    return risks.predict_revisions(
        read_table(spark, data_dir, "revisions"), train_until, span
    )


def nowcast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full notice feed and compare each quarter's nowcast with the published value."""
    model = nowcast.fit_nowcast(*read_tables(spark, data_dir, *SERIES_TABLES))
    revisions, later_revisions = read_tables(
        spark, data_dir, "revisions", "later_revisions"
    )
    return model.score(revisions.union(later_revisions))
