"""Predict the probability that a download fails or that a value is revised again.

Both models are logistic regressions on a few bucketed features derived from strictly earlier
events. Spark counts the outcomes for every combination of buckets in one pass. The result has a
bounded size, so the fit runs on the driver and is exact and deterministic.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions.quarters import period_index, quarter_number
from quartermill.functions.times import epoch_seconds, moment, time_bucket
from quartermill.ingest.data_files import DATA_FILE_PREFIX
from quartermill.mirror.planning import FILE_KEY
from quartermill.operators.timelines import Timeline
from quartermill.series.points import CELL_KEY
from quartermill.transfers.log import get_download_attempts
from quartermill.workspace import materialize

NEWTON_STEPS = 25
RIDGE = 1.0
SECONDS_PER_DAY = 86_400


def bucketize(value: Column, boundaries: Sequence[float]) -> Column:
    """Return the value's 1-based bucket index, or 0 for null."""
    return F.zeroifnull(
        1 + sum((value >= boundary).cast("int") for boundary in boundaries)
    )


def fit_logistic_model(
    train_df: DataFrame, label_col: str, feature_cols: Iterable[str]
) -> Column:
    """Fit a logistic regression on bucketed or boolean features and return a probability column."""
    features = [F.zeroifnull(F.col(name).cast("int")) for name in feature_cols]
    counts = (
        train_df.groupBy(features).agg(F.count("*"), F.count_if(label_col)).collect()
    )
    if not counts:
        return F.lit(0.5)
    *levels, trials, positives = np.array(sorted(counts)).T
    terms = [
        (i, int(level))
        for i, column in enumerate(levels)
        for level in np.unique(column)
    ]
    design = np.column_stack(
        [np.ones(len(trials)), *(levels[i] == level for i, level in terms)]
    )

    # Starting from the observed log-odds keeps Newton's method from overshooting on rare events.
    log_odds = np.log((positives + 0.5) / (trials - positives + 0.5))
    for _ in range(NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-log_odds))
        precision = trials * probability * (1 - probability)
        weights = np.linalg.solve(
            (design.T * precision) @ design + RIDGE * np.eye(design.shape[1]),
            design.T @ (precision * log_odds + positives - trials * probability),
        )
        log_odds = design @ weights

    effects = np.zeros((len(features), max(level for _, level in terms) + 1))
    effects[tuple(zip(*terms))] = weights[1:]
    score = sum(
        F.zeroifnull(F.get(F.lit(row), value)) for row, value in zip(effects, features)
    )
    return 1 / (1 + F.exp(-(score + float(weights[0]))))


def predict_failures(transfer_log: DataFrame, split: datetime) -> DataFrame:
    """Train on downloads before `split` and predict the failure probability of the rest."""
    slot = time_bucket("started_at", timedelta(minutes=5))
    attempts = materialize(
        get_download_attempts(transfer_log, "host", *FILE_KEY)
        .distinct()
        .withColumn("slot", slot)
    )

    file_outcomes = attempts.groupBy(*FILE_KEY, "started_at").agg(
        F.bool_and("failed").alias("all_failed")
    )
    file_history = Timeline(FILE_KEY, "started_at").previous(
        file_outcomes, "all_failed", "failed_before"
    )

    def failure_rate(frame_start: int) -> Column:
        window = (
            Window.partitionBy("host").orderBy("slot").rangeBetween(frame_start, -1)
        )
        # Add a pseudocount of ten successes so a few early failures do not look like an outage.
        return F.sum("failures").over(window) / (F.sum("attempts").over(window) + 10)

    host_history = (
        attempts.groupBy("host", "slot")
        .agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failures"))
        .withColumns(
            {
                "lately": failure_rate(-12),
                "ever": failure_rate(Window.unboundedPreceding),
            }
        )
    )
    features = {
        "failed_before": F.col("failed_before"),
        "data_file": F.col("name").startswith(DATA_FILE_PREFIX),
        "host_lately": bucketize(F.col("lately"), [0.05, 0.1, 0.15, 0.2]),
        "host_ever": bucketize(F.col("ever"), [0.015, 0.03, 0.05, 0.08]),
    }
    # A failure on the file's previous attempt dominates, so null out the other features.
    for name in ("data_file", "host_lately", "host_ever"):
        features[name] = F.when(
            ~F.col("failed_before").eqNullSafe(True), features[name]
        )
    examples = materialize(
        attempts.join(file_history, [*FILE_KEY, "started_at"])
        .join(host_history, ["host", "slot"])
        .withColumns(features)
        .select("attempt_id", "started_at", "failed", *features)
    )
    is_train = F.col("started_at") < moment(split)
    probability = fit_logistic_model(examples.filter(is_train), "failed", features)
    return examples.filter(~is_train).select(
        "attempt_id", probability.alias("probability"), "failed"
    )


def predict_revisions(
    notices: DataFrame,
    train_until: datetime,
    predict_span: tuple[datetime, datetime],
    horizon: timedelta = timedelta(days=30),
) -> DataFrame:
    """Predict the probability that each notice in the span is followed by another for its cell.

    `train_until` must be at least `horizon` before `predict_span` to avoid leakage, since the
    training labels look that far ahead.
    """
    if train_until + horizon > predict_span[0]:
        raise ValueError("The training outcomes would reach into the predicted span")
    notices = notices.select(
        "revision_id", *CELL_KEY, "footnote_codes", "released_at"
    ).distinct()
    notices = materialize(
        notices.withColumn("day", time_bucket("released_at", timedelta(days=1)))
    )

    timeline = Timeline(CELL_KEY, "released_at")
    releases = notices.select(*CELL_KEY, "released_at").distinct()
    releases = timeline.previous(releases, "released_at", "previous_at")
    releases = timeline.following(releases, "released_at", "next_at")
    past_month = Window.partitionBy("series_id").orderBy("day").rangeBetween(-30, -1)
    activity = notices.groupBy("series_id", "day").agg(
        F.sum(F.count("*")).over(past_month)
    )

    released_at = F.col("released_at")
    codes = F.transform(F.split("footnote_codes", ","), lambda code: F.trim(code))
    age_quarters = quarter_number(
        F.year(released_at), F.quarter(released_at) - 1
    ) - quarter_number("year", F.coalesce(period_index("period"), F.lit(3)))
    days_since_last = (
        epoch_seconds(released_at) - epoch_seconds("previous_at")
    ) / SECONDS_PER_DAY
    features = {
        "preliminary": F.array_contains(codes, "P"),
        "quarters_old": bucketize(age_quarters, [2, 4, 6, 8]),
        "days_since_last": bucketize(days_since_last, [1, 3, 10, 30]),
        "series_activity": bucketize(F.col("activity"), [4, 8, 16, 32, 64]),
    }
    revised_again = (F.col("next_at") <= released_at + F.lit(horizon)).eqNullSafe(True)
    examples = materialize(
        notices.join(releases, [*CELL_KEY, "released_at"])
        .join(activity.toDF("series_id", "day", "activity"), ["series_id", "day"])
        .withColumns(features)
        .select(
            "revision_id", released_at, revised_again.alias("revised_again"), *features
        )
    )
    train_df = examples.filter(released_at < moment(train_until))
    probability = fit_logistic_model(train_df, "revised_again", features)
    start, end = map(moment, predict_span)
    return examples.filter((released_at >= start) & (released_at < end)).select(
        "revision_id", probability.alias("probability"), "revised_again"
    )
