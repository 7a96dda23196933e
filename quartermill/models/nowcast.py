"""Nowcast the headline's next quarter from the other series, many of which are released earlier.

For each series, a bridge regression predicts the headline from that series' growth. Once its growth
for a quarter is known, the prediction becomes a vote in an ensemble, weighted by goodness of fit.
The votes are combined with a prior based on the headline's value for the previous quarter. When the
headline is released for a quarter, that quarter closes and the next one opens.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions.numbers import correlation
from quartermill.functions.quarters import (
    quarter_to_period,
    period_index,
    quarter_number,
    quarter_to_year,
)
from quartermill.functions.times import EPOCH, moment
from quartermill.operators.lookups import broadcast_if_small, enrich_skewed
from quartermill.operators.running import aggregate_preceding
from quartermill.quality.validation import EARLIEST_YEAR
from quartermill.reports.settings import HEADLINE_SERIES
from quartermill.revisions.cells import VERSION_ORDER
from quartermill.series import points as pts
from quartermill.series.growth import annualised_qoq_pct_change, yoy_pct_change
from quartermill.workspace import materialize

RECEIPT_ORDER = ("received_at", *VERSION_ORDER)
VOTE_AGGREGATES = ("voters", "weights", "sum")

_RECEIPT_SCHEMA = """revision_id bigint, released_at timestamp_ntz, received_at timestamp_ntz,
    quarter bigint"""
NOTICE_SCHEMA = f"{_RECEIPT_SCHEMA}, series_id string, value double"
# Use decimals so that retracting a vote restores the previous total exactly.
_AGGREGATE_TYPE = "decimal(24,9)"
CHANGE_SCHEMA = ", ".join(
    [_RECEIPT_SCHEMA, *(f"{name} {_AGGREGATE_TYPE}" for name in VOTE_AGGREGATES)]
)


@dataclass(frozen=True)
class NowcastSettings:
    """The target series and the weighting parameters for its predictors."""

    headline: str = HEADLINE_SERIES
    # Number of quarters of history at which shrinkage halves a series' goodness of fit.
    half_trust_quarters: int = 4
    # Absolute growth at or above this percentage is treated as a data error.
    max_growth: float = 100
    # A vote's weight is halved when growth is this many standard deviations from the series' mean.
    half_trust_deviations: float = 3
    # Cap on the fraction of headline variance that a single series is assumed to explain.
    max_fit: float = 0.95


@dataclass(frozen=True)
class Nowcast:
    """A fitted model: the first open `quarter`, and the headline's `mean` and `persistence`.

    `bridges` holds each series' regression, and `loaded` its recent `quarter, value` observations.
    """

    settings: NowcastSettings
    quarter: int
    mean: float | None
    persistence: float
    bridges: DataFrame
    loaded: DataFrame

    def relevant(self, notices: DataFrame) -> DataFrame:
        """Return the batch or streaming notices that can affect an estimate, as NOTICE_SCHEMA."""
        quarter = quarter_number("year", period_index("period"))
        is_valid_year = F.col("year") <= F.year("released_at")
        relevant_df = notices.filter((quarter >= self.quarter - 4) & is_valid_year)
        value = F.when(~F.col("withdrawn"), F.col("value")).alias("value")
        return relevant_df.select(
            *RECEIPT_ORDER, quarter.alias("quarter"), "series_id", value
        )

    def openings(self, notices: DataFrame) -> DataFrame:
        """Return each `quarter` that was ever open and the receipts that `opened` and `closed` it.

        A quarter stays closed even if its headline value is withdrawn. The row count is bounded
        by the number of calendar quarters.
        """
        headline_df = notices.filter(
            (F.col("series_id") == self.settings.headline) & F.isnotnull("value")
        )
        opened = F.struct(*RECEIPT_ORDER).alias("opened")
        later_openings = headline_df.filter(F.col("quarter") >= self.quarter).select(
            F.col("quarter") + 1, opened
        )
        seed_df = _as_notices(notices.sparkSession.range(1, numPartitions=1))
        window = Window.orderBy("opened")
        return (
            seed_df.select(F.lit(self.quarter).cast("bigint").alias("quarter"), opened)
            .union(later_openings)
            .groupBy("quarter")
            .agg(F.min("opened").alias("opened"))
            .withColumn("furthest", F.max("quarter").over(window))
            .filter(F.col("quarter") == F.col("furthest"))
            .select("quarter", "opened", F.lead("opened").over(window).alias("closed"))
        )

    def vote_changes(self, notices: DataFrame) -> DataFrame:
        """Compute each notice's vote deltas per quarter, given all distinct notices of its series.

        A value affects its own quarter and serves as the base for a later quarter's growth. A
        withdrawal retracts its votes, and a notice that is stale on arrival has no effect.
        """
        loaded = self.loaded.join(
            notices.select("series_id").distinct(), "series_id", "left_semi"
        )
        key_cols = ["series_id", "quarter"]
        order_cols = [*RECEIPT_ORDER, "is_base"]
        vote_inputs = self._uses(notices.unionByName(_as_notices(loaded)))
        vote_inputs = aggregate_preceding(
            vote_inputs, key_cols, order_cols, maxima=_versions()
        )
        latest = {
            name: F.greatest(name, version) for name, version in _versions().items()
        }
        old_vote = self._vote(*map(F.col, latest))
        new_vote = self._vote(*latest.values())
        deltas = (
            (new_vote[name] - old_vote[name]).cast(_AGGREGATE_TYPE).alias(name)
            for name in VOTE_AGGREGATES
        )
        return vote_inputs.filter(F.isnotnull("revision_id")).select(
            *RECEIPT_ORDER, "quarter", *deltas
        )

    def path(self, changes: DataFrame, openings: DataFrame) -> DataFrame:
        """Return the running `estimate` and `voters` after each change to the given quarters.

        `is_idle` flags rows whose quarter was not open, or that neither opened it nor changed a vote.
        """
        latest_versions = (
            F.max(version).alias(name) for name, version in _versions().items()
        )
        loaded = self._uses(_as_notices(self.loaded))
        loaded = loaded.groupBy("quarter", *self.bridges.columns).agg(*latest_versions)
        vote = self._vote(*map(F.col, _versions()))
        initial_totals = F.struct(
            *(F.sum(vote[name]).alias(name) for name in VOTE_AGGREGATES)
        ).alias("start")
        quarters = openings.join(
            loaded.groupBy("quarter").agg(initial_totals), "quarter", "left"
        )

        changes = changes.join(F.broadcast(materialize(quarters)), "quarter", "left")
        sums = {f"earlier_{name}": F.col(name) for name in VOTE_AGGREGATES}
        voters, weights, weighted_sum = (
            F.zeroifnull(f"start.{name}")
            + F.zeroifnull(f"earlier_{name}")
            + F.col(name)
            for name in VOTE_AGGREGATES
        )
        receipt = F.struct(*RECEIPT_ORDER)
        opened = F.col("opened")
        closed = F.col("closed")
        has_delta = (
            (F.col("weights") != 0) | (F.col("sum") != 0) | (F.col("voters") != 0)
        )
        is_open = (receipt > opened) & (closed.isNull() | (receipt < closed))
        is_active = (receipt == opened) | (has_delta & is_open)
        estimate = (weighted_sum + F.lit(self.mean).cast("double")) / (weights + 1)
        return aggregate_preceding(changes, ["quarter"], RECEIPT_ORDER, sums).select(
            "revision_id",
            "received_at",
            quarter_to_year("quarter").alias("year"),
            quarter_to_period("quarter").alias("period"),
            voters.cast("bigint").alias("voters"),
            estimate.alias("estimate"),
            (~is_active.eqNullSafe(True)).alias("is_idle"),
        )

    def estimates(self, notices: DataFrame) -> DataFrame:
        """Return the open quarter's estimate after each notice that updates it or opens the next."""
        notices = materialize(self.relevant(notices).distinct())
        running_estimates = self.path(
            self.vote_changes(notices), self.openings(notices)
        )
        return running_estimates.filter(~F.col("is_idle")).drop("is_idle")

    def score(self, notices: DataFrame) -> DataFrame:
        """Join each reported quarter's `first_estimate` and `last_estimate` to its `actual`."""
        receipt = F.struct("received_at", "revision_id")
        estimates = self.estimates(notices).groupBy("year", "period")
        estimates = estimates.agg(
            F.min_by("estimate", receipt).alias("first_estimate"),
            F.max_by("estimate", receipt).alias("last_estimate"),
            F.max_by("voters", receipt).alias("voters"),
        )
        headline_df = notices.filter(
            (F.col("series_id") == self.settings.headline) & ~F.col("withdrawn")
        )
        actual = F.max_by("value", F.struct(*VERSION_ORDER)).alias("actual")
        actuals = (
            headline_df.filter(F.isnotnull("value"))
            .groupBy("year", "period")
            .agg(actual)
        )
        return estimates.join(actuals, ["year", "period"])

    def _uses(self, notices: DataFrame) -> DataFrame:
        """Join each notice to its regression and explode it to one row per affected `quarter`."""
        lag = F.when(F.col("seasonal") == "S", 1).otherwise(4)
        is_headline = F.col("series_id") == self.settings.headline
        base_flags = F.when(is_headline | _is_rate(), F.lit([False])).otherwise(
            F.lit([False, True])
        )
        quarter_offset = F.when(is_headline, 1).when(F.col("is_base"), lag).otherwise(0)
        return (
            enrich_skewed(
                notices, self.bridges, ["series_id"], self.bridges.columns[1:]
            )
            .filter(is_headline | F.isnotnull("weight"))
            .withColumn("is_base", F.explode(base_flags))
            .withColumn("quarter", F.col("quarter") + quarter_offset)
            .filter(F.col("quarter") >= self.quarter)
        )

    def _vote(self, current: Column, base: Column) -> dict[str, Column]:
        """Compute a series' vote components from its versioned current and base-period values."""
        growth = _growth(current["value"], base["value"], base["value"], self.settings)
        z_score = F.abs(growth - F.col("usual")) / F.col("deviation")
        weight = F.col("weight") / (
            1 + (z_score / self.settings.half_trust_deviations) ** 8
        )
        lagged_headline = F.when(
            F.abs(current["value"]) < self.settings.max_growth, current["value"]
        )
        contribution = F.when(
            F.col("series_id") == self.settings.headline,
            self.persistence * (lagged_headline - F.lit(self.mean).cast("double")),
        ).otherwise(weight * (F.col("intercept") + F.col("slope") * growth))
        components = weight.isNotNull().cast("int"), weight, contribution
        return {
            name: F.zeroifnull(expr).cast(_AGGREGATE_TYPE)
            for name, expr in zip(VOTE_AGGREGATES, components)
        }


def fit_nowcast(
    observations: DataFrame,
    catalog: DataFrame,
    settings: NowcastSettings = NowcastSettings(),
) -> Nowcast:
    """Fit the model. Its first quarter follows the last headline observation with a valid year."""
    observations = observations.filter(
        F.col("year").between(EARLIEST_YEAR, F.year("released_at"))
    )
    points = materialize(pts.build_points_with_lags(observations))
    headline_df = points.filter(F.col("series_id") == settings.headline)
    persistence = F.zeroifnull(F.regr_slope("value", "quarter_ago"))
    headline_stats = headline_df.agg(
        F.zeroifnull(F.max("quarter") + 1), F.avg("value"), persistence
    ).first()

    predictors = catalog.filter(F.col("series_id") != settings.headline)
    growth = _growth(F.col("value"), F.col("quarter_ago"), F.col("year_ago"), settings)
    num_quarters = F.count("*")
    # Any two points give a perfect fit, so use adjusted R-squared before applying shrinkage.
    adjusted_r2 = 1 - F.try_divide(
        (1 - correlation("y", "x") ** 2) * (num_quarters - 1), num_quarters - 2
    )
    adjusted_r2 *= num_quarters / (num_quarters + settings.half_trust_quarters)
    clipped_r2 = F.least(F.greatest("fit", F.lit(0.0)), F.lit(settings.max_fit))
    bridges = (
        points.join(predictors.select("series_id", "unit", "seasonal"), "series_id")
        .join(
            broadcast_if_small(
                headline_df.select("quarter", F.col("value").alias("y"))
            ),
            "quarter",
        )
        .withColumn("x", growth)
        .filter(F.isnotnull("x"))
        .groupBy("series_id", "unit", "seasonal")
        .agg(
            F.avg("x").alias("usual"),
            F.stddev_samp("x").alias("deviation"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            adjusted_r2.alias("fit"),
        )
        .filter(F.isnotnull("fit"))
        .withColumn("weight", (clipped_r2 / (1 - clipped_r2)) ** 2)
    )
    recent_points = points.select("series_id", "quarter", "value")
    recent_points = recent_points.filter(F.col("quarter") >= headline_stats[0] - 4)
    return Nowcast(
        settings, *headline_stats, materialize(bridges), materialize(recent_points)
    )


def _as_notices(df: DataFrame) -> DataFrame:
    """Add epoch timestamps and a null `revision_id` so that rows sort before all real notices."""
    timestamps = dict.fromkeys(("released_at", "received_at"), moment(EPOCH))
    return df.withColumns(timestamps | {"revision_id": F.lit(None).cast("bigint")})


def _versions() -> dict[str, Column]:
    """Return the row's versioned value as `own` or `base`, per `is_base`; the other is null."""
    version = F.struct(*VERSION_ORDER, "value")
    return {
        "own": F.when(~F.col("is_base"), version),
        "base": F.when(F.col("is_base"), version),
    }


def _is_rate() -> Column:
    return F.col("unit").isin("qoq", "yoy")


def _growth(
    value: Column, quarter_ago: Column, year_ago: Column, settings: NowcastSettings
) -> Column:
    """Compute a series' percentage growth, excluding seasonal effects."""
    growth = (
        F.when(_is_rate(), value)
        .when(F.col("seasonal") == "S", annualised_qoq_pct_change(value, quarter_ago))
        .otherwise(yoy_pct_change(value, year_ago))
    )
    return F.when(F.abs(growth) < settings.max_growth, growth)
