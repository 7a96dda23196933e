"""Summarise runs, outages and redundant uploads in the transfer log, ignoring duplicate rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.mirror.failures import summarise_failures
from quartermill.mirror.planning import FILE_KEY
from quartermill.operators.timelines import Timeline

PHASES = ("import", "delete", "index")


def get_download_attempts(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return the log's import rows as `attempt_id, started_at, failed` and the given columns."""
    imports = log_df.filter(F.col("phase") == "import").withColumn(
        "failed", F.isnotnull("error")
    )
    return imports.select("attempt_id", "started_at", "failed", *columns)


def summarise_failures_by_run(log_df: DataFrame) -> DataFrame:
    """Concatenate the errors of each run and phase into one message."""
    attempts = log_df.select("attempt_id", "run_id", "phase", "error").distinct()
    return summarise_failures(attempts, ["run_id", "phase"])


def summarise_runs(log_df: DataFrame) -> DataFrame:
    """Return each run's timing, volume and `outcome` (first failed phase or completion status)."""
    duration = F.zeroifnull("duration_ms") * F.expr("INTERVAL '0.001' SECOND")
    attempts = log_df.select(
        "attempt_id",
        "run_id",
        "phase",
        "started_at",
        (F.col("started_at") + duration).alias("ended_at"),
        "bytes_copied",
        F.isnotnull("error").alias("failed"),
    ).distinct()
    failed, phase = F.col("failed"), F.col("phase")
    outcome = F.coalesce(
        *(
            F.when(F.bool_or(failed & (phase == name)), f"{name}_failed")
            for name in PHASES
        ),
        F.when(F.bool_or(phase == PHASES[-1]), "complete").otherwise("unfinished"),
    )
    return attempts.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.count("*").alias("attempts"),
        F.count_if(failed).alias("failures"),
        _sum_where(~failed, F.col("bytes_copied")).alias("bytes_copied"),
        outcome.alias("outcome"),
    )


def count_redundant_uploads(log_df: DataFrame) -> DataFrame:
    """Count repeat uploads of the same file version, and sum their bytes, per folder."""
    first_upload_bytes = F.min_by("bytes_copied", F.struct("started_at", "attempt_id"))
    file_versions = (
        get_download_attempts(log_df, *FILE_KEY, "source_ms", "bytes_copied")
        .filter(~F.col("failed") & F.isnotnull("bytes_copied"))
        .distinct()
        .groupBy(*FILE_KEY, "source_ms")
        .agg(
            F.count("*").alias("copies"),
            (F.sum("bytes_copied") - first_upload_bytes).alias("surplus"),
        )
    )
    has_source_timestamp = F.isnotnull("source_ms")
    return file_versions.groupBy("folder").agg(
        F.sum("copies").alias("uploads"),
        _sum_where(has_source_timestamp, F.col("copies") - 1).alias("redundant"),
        _sum_where(has_source_timestamp, F.col("surplus")).alias("redundant_bytes"),
    )


def find_outages(log_df: DataFrame) -> DataFrame:
    """Group each file's consecutive failed downloads into outages, keyed by the next success."""
    attempt_key = F.struct("started_at", "attempt_id")
    attempts = Timeline(FILE_KEY, "started_at", ["attempt_id"]).next_known(
        get_download_attempts(log_df, *FILE_KEY).distinct(),
        F.when(~F.col("failed"), attempt_key),
        "recovery",
    )
    return (
        attempts.filter("failed")
        .groupBy(*FILE_KEY, "recovery")
        .agg(F.min(attempt_key).alias("first"), F.count("*").alias("failures"))
        .select(
            F.col("first.attempt_id").alias("first_attempt_id"),
            *FILE_KEY,
            F.col("first.started_at").alias("began_at"),
            "failures",
            F.col("recovery.started_at").alias("recovered_at"),
        )
    )


def match_retries(attempts: DataFrame, recovery_window: timedelta) -> DataFrame:
    """Match each failure to the file's next success within `recovery_window`, if any.

    `attempts` must be the deduplicated output of `get_download_attempts`.
    """
    # Successes sort first on timestamp ties, so a failure only matches a strictly later success.
    attempts = Timeline(FILE_KEY, "started_at", ["failed", "attempt_id"]).next_known(
        attempts, F.when(~F.col("failed"), F.col("started_at")), "next_success"
    )
    within_window = F.col("next_success") <= F.col("started_at") + F.lit(
        recovery_window
    )
    return attempts.filter("failed").select(
        "attempt_id",
        *FILE_KEY,
        F.col("started_at").alias("failed_at"),
        F.when(within_window, F.col("next_success")).alias("recovered_at"),
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, value)))
