"""Refresh the standard reports whenever a population file lands."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.times import epoch_micros
from quartermill.operators.relational import filter_equals, filter_range
from quartermill.population.replies import RECORDS_TYPE, parse_replies
from quartermill.reports import standard
from quartermill.reports.settings import DEFAULT_SETTINGS, ReportSettings
from quartermill.session import get_target_parallelism
from quartermill.sinks.files import put_files, raise_on_errors
from quartermill.sinks.keyed_table import KeyedTable
from quartermill.sinks.tables import write_tables
from quartermill.sources.file_store import FileStore
from quartermill.streaming.job import StreamJob
from quartermill.workspace import materialize

# File names include the reply's fetch time in microseconds and its id, because the file stream
# source ignores files that are rewritten under the same name.
LANDED_NAME_FORMAT = "reply_%d_%d.json"
LANDED_NAME_PATTERN = r"^reply_(-?\d+)_(-?\d+)\.json$"

FILES_PER_BATCH = 10_000


def land_replies(replies_df: DataFrame, landing_folder: str) -> None:
    """Write each non-null reply body, valid or not, to its own file in the landing folder."""
    name = F.format_string(LANDED_NAME_FORMAT, epoch_micros("fetched_at"), "reply_id")
    files_df = replies_df.filter(F.isnotnull("body")).select(
        F.lit("").alias("folder"),
        name.alias("name"),
        F.col("body").cast("binary").alias("content"),
    )
    store = FileStore(landing_folder)
    store.create()
    raise_on_errors(put_files(files_df, store))


def stream_landed_replies(
    spark: SparkSession, landing_folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the valid files in a landing folder as a stream of `reply_id, fetched_us, data`.

    Files are read as whole text and then parsed against their schema, because Spark's JSON source
    would accept a document with trailing garbage.
    """
    reader = spark.readStream.schema("value string").option(
        "maxFilesPerTrigger", files_per_batch
    )
    fetched_us, reply_id = (
        F.regexp_extract("_metadata.file_name", LANDED_NAME_PATTERN, group).try_cast(
            "bigint"
        )
        for group in (1, 2)
    )
    files_df = reader.text(FileStore(landing_folder).root, wholetext=True).select(
        reply_id.alias("reply_id"),
        fetched_us.alias("fetched_us"),
        F.col("value").alias("body"),
    )
    return parse_replies(files_df.filter(F.isnotnull("reply_id")))


class ReportRefresh(StreamJob):
    """Refreshes the report tables from the latest valid reply and logs report metrics per reply.

    `observations` is called per micro-batch so that each refresh sees current data. Replies in a
    batch share the same scans of the observations. Results are also reused across a run's batches
    while `version` returns the same value. That value must change whenever the observations
    change, or be None if unknown.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        observations: Callable[[], DataFrame],
        database: str,
        settings: ReportSettings = DEFAULT_SETTINGS,
        version: Callable[[], object] = lambda: None,
    ):
        super().__init__(spark, folder)
        self._observations = observations
        self._database = database
        self._settings = settings
        self._version = version
        self._version_read = None
        self._latest = None
        reply_schema = f"reply_id bigint, fetched_us bigint, data {RECORDS_TYPE}"
        log_schema = """reply_id bigint, mean_population double, std_population double,
            joined_rows bigint, matched_rows bigint, best_year_rows bigint"""
        self._arrivals = KeyedTable(
            spark, f"{folder}/arrivals", reply_schema, ["reply_id"]
        )
        self._log = KeyedTable(spark, f"{folder}/log", log_schema, ["reply_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        self._version_read = self._latest = None
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        replies_df = self._arrivals.merge(
            batch_df.coalesce(get_target_parallelism(self.spark))
        )
        if replies_df.isEmpty():
            return
        candidate_df = (
            self._arrivals.read()
            if self._latest is None
            else replies_df.union(self._latest)
        )
        latest_reply = F.max_by(
            F.struct("*"), F.struct("fetched_us", "reply_id")
        ).alias("reply")
        self._latest = materialize(candidate_df.agg(latest_reply).select("reply.*"))
        self._publish(self._latest.select(F.inline("data")))
        summary_df = self._summarise(replies_df)
        self._log.merge(
            summary_df.withColumn("best_year_rows", F.lit(self._best_year_rows))
        )

    def result(self) -> DataFrame:
        return self._log.read()

    def _publish(self, population_df: DataFrame) -> None:
        """Refresh the three report tables. `best_year` depends only on the observations."""
        settings = self._settings
        version = self._version()
        if version is not None and version == self._version_read:
            reports = standard.build_population_reports(
                self._series, population_df, settings
            )
            write_tables(reports, self._database)
            return
        observations_df = self._observations()
        reports = standard.build_standard_reports(
            observations_df, population_df, settings
        )
        self._best_year_rows = write_tables(reports, self._database)[
            "best_year"
        ].count()
        series_df = filter_equals(
            observations_df,
            {"series_id": settings.series_id, "period": settings.period},
        )
        self._series = series_df if version is None else materialize(series_df)
        year_counts_df = self._series.groupBy("year").agg(F.count("*").alias("rows"))
        self._rows_by_year, self._version_read = materialize(year_counts_df), version

    def _summarise(self, replies_df: DataFrame) -> DataFrame:
        """Compute each reply's statistics and derive its joined report size from yearly counts."""
        settings = self._settings
        year_counts_df = self._rows_by_year
        (series_row_count,) = year_counts_df.agg(F.zeroifnull(F.sum("rows"))).first()

        records_df = replies_df.select("reply_id", F.inline_outer("data"))
        stats_df = standard.population_stats(
            records_df, settings.years, by=["reply_id"]
        )
        in_range_df = (
            filter_range(records_df, "year", *settings.years)
            if settings.years
            else records_df
        )
        match_counts_df = (
            in_range_df.groupBy("reply_id", "year")
            .agg(F.count("*").alias("records"), F.count("population").alias("figures"))
            .join(year_counts_df, "year")
            .groupBy("reply_id")
            .agg(
                F.sum(F.col("rows") * (F.col("records") - 1)).alias("repeats"),
                F.sum(F.col("rows") * F.col("figures")).alias("matched"),
            )
        )
        return stats_df.join(match_counts_df, "reply_id", "left").withColumns(
            {
                "joined_rows": series_row_count + F.zeroifnull("repeats"),
                "matched_rows": F.zeroifnull("matched"),
            }
        )
