"""Streaming jobs for transfer log rows, which may be late, duplicated or out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.times import moment
from quartermill.mirror.planning import FILE_KEY
from quartermill.sinks.keyed_table import KeyedTable
from quartermill.streaming.job import StreamJob
from quartermill.transfers.log import get_download_attempts, match_retries

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"
RECOVERY_WINDOW = timedelta(hours=1)


class HostFailureRates(StreamJob):
    """Maintains each host's download failure rate over sliding windows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """host string, window_start timestamp_ntz, attempts bigint, failures bigint,
            failure_rate double"""
        self._windows = KeyedTable(
            spark, f"{folder}/windows", schema, ["host", "window_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            get_download_attempts(stream_df, "host")
            .dropDuplicates(["attempt_id"])
            .groupBy("host", F.window("started_at", WINDOW_LENGTH, WINDOW_SLIDE))
            .agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failures"))
            .withColumn("window_start", F.col("window.start"))
            .withColumn("failure_rate", F.col("failures") / F.col("attempts"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.merge(batch_df)

    def result(self) -> DataFrame:
        return self._windows.read()


class FailureRecoveries(StreamJob):
    """Records every failed download with the time of a successful retry within an hour, if any.

    A stream-stream outer join would delay unmatched failures until the watermark passes, and drop
    late rows. This job writes a failure immediately and updates it when a matching success arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        base_schema = "attempt_id bigint, folder string, name string"
        self._attempts = KeyedTable(
            spark,
            f"{folder}/attempts",
            f"{base_schema}, started_at timestamp_ntz, failed boolean",
            ["attempt_id"],
        )
        self._failures = KeyedTable(
            spark,
            f"{folder}/failures",
            f"{base_schema}, failed_at timestamp_ntz, recovered_at timestamp_ntz",
            ["attempt_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_download_attempts(stream_df, *FILE_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_attempts = self._attempts.merge(batch_df)
        min_started_at, max_started_at = batch_attempts.agg(
            F.min("started_at"), F.max("started_at")
        ).first()
        if min_started_at is None:
            return
        file_keys = batch_attempts.select(FILE_KEY).distinct()
        in_time_range = F.col("started_at").between(
            moment(min_started_at - RECOVERY_WINDOW),
            moment(max_started_at + RECOVERY_WINDOW),
        )
        attempts = self._attempts.read(matching=file_keys, where=in_time_range)
        failures = match_retries(attempts, RECOVERY_WINDOW)
        self._failures.merge(
            failures.filter(F.col("failed_at") <= moment(max_started_at))
        )

    def result(self) -> DataFrame:
        return self._failures.read()
