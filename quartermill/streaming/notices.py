"""Streaming jobs for revision notices, which may be late, duplicated or out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.numbers import to_thousandths
from quartermill.functions.times import moment, time_bucket
from quartermill.models.nowcast import CHANGE_SCHEMA, NOTICE_SCHEMA, Nowcast
from quartermill.operators.lookups import broadcast_if_small
from quartermill.revisions.best_years import BestYearReport
from quartermill.revisions.cells import get_cell_table
from quartermill.series.points import (
    CELL_KEY,
    get_max_row_per_cell,
    clean_observation_keys,
)
from quartermill.sinks.keyed_table import KeyedTable
from quartermill.streaming.job import StreamJob
from quartermill.workspace import materialize

# A change must exceed both thresholds to trigger an alert.
ALERT_THRESHOLD_THOUSANDTHS = 1000
ALERT_THRESHOLD_PERCENT = 2

SESSION_GAP = timedelta(minutes=30)
LATENESS_THRESHOLD = timedelta(hours=1)


class CurrentValues(StreamJob):
    """Maintains each cell's latest notice by release time, omitting withdrawn cells."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._cells = get_cell_table(spark, f"{folder}/cells")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._cells.merge(batch_df)

    def result(self) -> DataFrame:
        return self._cells.read()


class BestYears(StreamJob):
    """Maintains each series' best year, recomputing only the years affected by a batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._report = BestYearReport(spark, folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._report.revise(batch_df)

    def result(self) -> DataFrame:
        return self._report.read()


class RevisionAlerts(StreamJob):
    """Records each notice whose deviation from the baseline value exceeds both alert thresholds.

    The observations are snapshotted on first start, so a restart uses the same baseline.
    """

    def __init__(self, spark: SparkSession, folder: str, observations: DataFrame):
        super().__init__(spark, folder)
        key_schema = "series_id string, year int, period string"
        self._observations = observations
        self._baseline = KeyedTable(
            spark,
            f"{folder}/baseline",
            f"{key_schema}, value double",
            CELL_KEY,
            bucket_by="series_id",
        )
        self._alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            f"revision_id bigint, {key_schema}, value double, loaded_value double",
            ["revision_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if not self._baseline.exists():
            non_null_rows = clean_observation_keys(self._observations).filter(
                F.isnotnull("value")
            )
            self._baseline.replace(
                get_max_row_per_cell(non_null_rows, ["released_at", "value"])
            )
        value_updates = stream_df.filter(~F.col("withdrawn") & F.isnotnull("value"))
        return value_updates.select("revision_id", *CELL_KEY, "value")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        baseline = self._baseline.read(matching=batch_df.select(CELL_KEY).distinct())
        baseline = baseline.withColumnRenamed("value", "loaded_value")
        abs_change = F.abs(to_thousandths("value") - to_thousandths("loaded_value"))
        exceeds_percent = 100 * abs_change > ALERT_THRESHOLD_PERCENT * F.abs(
            to_thousandths("loaded_value")
        )
        should_alert = (abs_change > ALERT_THRESHOLD_THOUSANDTHS) & exceeds_percent
        self._alerts.merge(
            broadcast_if_small(batch_df).join(baseline, CELL_KEY).filter(should_alert)
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


class ReleaseSessions(StreamJob):
    """Sessionises each series' notices, splitting on gaps longer than `SESSION_GAP`.

    A batch is pre-aggregated to one partial session per series and time bucket of that length,
    since a bucket can never hold two sessions. This spreads a skewed series across the cluster.
    The partial sessions are then merged with nearby stored sessions, so a late notice can merge two
    sessions while leaving all others unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """series_id string, first_at timestamp_ntz, last_at timestamp_ntz, notices bigint,
            cells array<struct<year: int, period: string>>, batch_id bigint, absorbed boolean"""
        self._sessions = KeyedTable(
            spark,
            f"{folder}/sessions",
            schema,
            ["series_id", "first_at"],
            deleted="absorbed",
            bucket_by="series_id",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("revision_id", *CELL_KEY, "released_at").dropDuplicates(
            ["revision_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        gap = F.lit(SESSION_GAP)
        first_at = F.col("first_at")
        last_at = F.col("last_at")
        partial_sessions = materialize(
            batch_df.groupBy(
                "series_id", time_bucket("released_at", SESSION_GAP).alias("slot")
            )
            .agg(
                F.min("released_at").alias("first_at"),
                F.max("released_at").alias("last_at"),
                F.count("*").alias("notices"),
                F.collect_set(F.struct("year", "period")).alias("cells"),
            )
            .drop("slot")
        )
        time_bounds = partial_sessions.groupBy("series_id").agg(
            F.min(first_at) - gap, F.max(last_at) + gap
        )
        nearby_sessions = materialize(
            self._sessions.read(matching=time_bounds.select("series_id"))
            .join(time_bounds.toDF("series_id", "since", "until"), "series_id")
            .filter((last_at >= F.col("since")) & (first_at <= F.col("until")))
        )
        # Notice counts are additive, so skip a replayed batch to avoid double counting.
        if not nearby_sessions.filter(F.col("batch_id") == batch_id).isEmpty():
            return

        series_window = Window.partitionBy("series_id").orderBy(first_at, last_at)
        max_prior_end = F.max(last_at).over(
            series_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged_sessions = materialize(
            partial_sessions.unionByName(
                nearby_sessions.select(partial_sessions.columns)
            )
            .withColumn(
                "session",
                F.count_if(first_at > max_prior_end + gap).over(series_window),
            )
            .groupBy("series_id", "session")
            .agg(
                F.min(first_at).alias("first_at"),
                F.max(last_at).alias("last_at"),
                F.sum("notices").alias("notices"),
                F.array_distinct(F.flatten(F.collect_list("cells"))).alias("cells"),
            )
            .withColumns({"batch_id": F.lit(batch_id), "absorbed": F.lit(False)})
        )
        tombstones = nearby_sessions.join(
            merged_sessions, ["series_id", "first_at"], "left_anti"
        )
        tombstones = tombstones.withColumn("absorbed", F.lit(True))
        self._sessions.merge(
            merged_sessions.unionByName(tombstones, allowMissingColumns=True)
        )

    def result(self) -> DataFrame:
        sessions = self._sessions.read().drop("batch_id")
        return sessions.withColumn("cells", F.size("cells").cast("bigint"))


class DailyCounts(StreamJob):
    """Counts notices, redeliveries, withdrawals and late notices per release date."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """release_date date, notices bigint, redeliveries bigint, withdrawals bigint,
            late_notices bigint"""
        self._counts = KeyedTable(spark, f"{folder}/counts", schema, ["release_date"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        deliveries = stream_df.select(
            "revision_id",
            F.col("released_at").cast("date").alias("release_date"),
            "withdrawn",
            (
                F.col("received_at") > F.col("released_at") + F.lit(LATENESS_THRESHOLD)
            ).alias("late"),
            F.lit(False).alias("distinct"),
        )
        distinct_notices = deliveries.dropDuplicates(["revision_id"]).withColumn(
            "distinct", F.lit(True)
        )
        is_distinct = F.col("distinct")
        return (
            deliveries.union(distinct_notices)
            .groupBy("release_date")
            .agg(
                F.count_if(is_distinct).alias("notices"),
                (F.count_if(~is_distinct) - F.count_if(is_distinct)).alias(
                    "redeliveries"
                ),
                F.count_if(is_distinct & F.col("withdrawn")).alias("withdrawals"),
                F.count_if(is_distinct & F.col("late")).alias("late_notices"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.merge(batch_df)

    def result(self) -> DataFrame:
        return self._counts.read()


class HeadlineNowcast(StreamJob):
    """Maintains the history of the headline estimate, with one row per notice that updated it.

    Each batch recomputes votes only for the series it contains, and the history only from its
    earliest `received_at` onwards.
    """

    def __init__(self, spark: SparkSession, folder: str, model: Nowcast):
        super().__init__(spark, folder)
        schema = """revision_id bigint, received_at timestamp_ntz, year int, period string,
            voters bigint, estimate double, is_idle boolean"""
        self._model = model
        self._notices = KeyedTable(
            spark,
            f"{folder}/notices",
            NOTICE_SCHEMA,
            ["series_id", "revision_id"],
            bucket_by="series_id",
        )
        self._votes = KeyedTable(
            spark, f"{folder}/votes", CHANGE_SCHEMA, ["revision_id", "quarter"]
        )
        self._path = KeyedTable(
            spark,
            f"{folder}/path",
            schema,
            ["revision_id", "year", "period"],
            deleted="is_idle",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._model.relevant(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        model = self._model
        batch_notices = self._notices.merge(batch_df)
        quarter = F.col("quarter")
        (min_received_at,) = batch_notices.agg(F.min("received_at")).first()
        if min_received_at is None:
            return
        headline_notices = self._notices.read(
            where=F.col("series_id") == model.settings.headline
        )
        openings = materialize(model.openings(headline_notices))
        prior_openings = openings.filter(
            F.col("opened.received_at") < moment(min_received_at)
        )
        first_open_quarter = (
            prior_openings.agg(F.max(quarter)).first()[0] or model.quarter
        )
        is_new = F.col("received_at") >= moment(min_received_at)
        is_open = quarter >= first_open_quarter

        series_ids = batch_notices.select("series_id").distinct()
        history = materialize(
            self._notices.read(
                matching=series_ids, where=quarter >= first_open_quarter - 4
            )
        )
        self._votes.merge(model.vote_changes(history).filter(is_new & is_open))
        self._path.merge(
            model.path(self._votes.read(where=is_open), openings).filter(is_new)
        )

    def result(self) -> DataFrame:
        return self._path.read()
