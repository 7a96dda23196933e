"""Streaming results must match the reference SQL despite arrival order, crashes and restarts."""

import io
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quartermill.models.nowcast import fit_nowcast
from quartermill.reports.standard import trim_published_fields
from quartermill.sources.datasets import (
    SERIES_TABLES,
    read_table,
    read_tables,
    stream_table,
    get_table_fingerprint,
)
from quartermill.sources.file_store import FileStore
from quartermill.streaming import arrivals, notices, sql, transfers
from quartermill.streaming.data_files import DataFileLoader
from tests.support import (
    assert_rows,
    assert_same_table,
    timestamp_at,
    make_df,
    run_sql,
    write_dataset,
)


def inject_crash_before_commit(job):
    """Make a job fail after writing a micro-batch, but before Spark commits it."""
    apply = job.apply

    def apply_and_crash(batch, batch_id):
        apply(batch, batch_id)
        raise RuntimeError("made-up crash")

    job.apply = apply_and_crash
    return job


def run_with_crash_and_restart(
    spark, source_dir: str, table: str, work_dir: Path, new_job
):
    """Stream a table in two halves, crash on the second, and restart from the checkpoint."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    input_dir = work_dir / f"{table}.parquet"
    input_dir.mkdir()
    stream = stream_table(spark, str(work_dir), table)
    job_dir = f"{work_dir}/job"

    pq.write_table(rows[::2], input_dir / "first.parquet")
    new_job(spark, job_dir).catch_up(stream)
    pq.write_table(rows[1::2], input_dir / "second.parquet")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        inject_crash_before_commit(new_job(spark, job_dir)).catch_up(stream)
    job = new_job(spark, job_dir)
    job.catch_up(stream)
    return job


@pytest.mark.parametrize(
    ("new_job", "table", "expected"),
    [
        (notices.CurrentValues, "revisions", sql.STREAM_CURRENT_VALUES),
        (notices.BestYears, "revisions", sql.STREAM_BEST_YEAR),
        (notices.ReleaseSessions, "revisions", sql.STREAM_RELEASE_SESSIONS),
        (notices.DailyCounts, "revisions", sql.STREAM_DAILY_REVISION_COUNTS),
        (transfers.HostFailureRates, "transfer_log", sql.STREAM_HOST_FAILURE_WINDOWS),
        (transfers.FailureRecoveries, "transfer_log", sql.STREAM_FAILURE_RECOVERY),
    ],
    ids=[
        "values",
        "best_years",
        "sessions",
        "daily_counts",
        "failure_rates",
        "recoveries",
    ],
)
def test_handles_late_duplicate_and_replayed_rows(
    spark, awkward_rows, tmp_path, new_job, table, expected
):
    job = run_with_crash_and_restart(spark, awkward_rows, table, tmp_path, new_job)
    assert_same_table(job.result(), run_sql(awkward_rows, expected))


def test_running_job_processes_files_as_they_arrive(spark, awkward_rows, tmp_path):
    rows = pq.read_table(f"{awkward_rows}/revisions.parquet")
    input_store = FileStore(str(tmp_path))
    input_store.create("revisions.parquet/")
    job = notices.CurrentValues(spark, f"{tmp_path}/job")
    query = job.start(
        stream_table(spark, str(tmp_path), "revisions"), every="100 milliseconds"
    )
    try:
        for file_index in range(18):
            buffer = io.BytesIO()
            pq.write_table(rows[file_index::18], buffer)
            input_store.write(
                "revisions.parquet/", f"{file_index}.parquet", buffer.getvalue()
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_table(job.result(), run_sql(awkward_rows, sql.STREAM_CURRENT_VALUES))


def test_alerts_keep_initial_baseline_across_restarts(spark, awkward_rows, tmp_path):
    baseline_df = read_table(spark, awkward_rows, "observations")
    versions = iter([baseline_df, baseline_df.limit(0), baseline_df.limit(0)])

    def new_job(spark, job_dir):
        return notices.RevisionAlerts(spark, job_dir, next(versions))

    job = run_with_crash_and_restart(
        spark, awkward_rows, "revisions", tmp_path, new_job
    )
    assert_same_table(job.result(), run_sql(awkward_rows, sql.STREAM_REVISION_ALERTS))


def test_each_data_file_is_loaded_exactly_once(spark, awkward_rows, tmp_path):
    job = run_with_crash_and_restart(
        spark, awkward_rows, "remote_files", tmp_path, DataFileLoader
    )
    expected = run_sql(awkward_rows, sql.STREAM_INGEST_DATA_FILES)
    assert_same_table(job.result(), expected)
    assert job.observations().count() == sum(expected["accepted"].to_pylist())
    assert job.quarantine().dropna(subset="raw_text").count() == sum(
        expected["rejected"].to_pylist()
    )


def test_streaming_nowcast_matches_batch(spark, sample, tmp_path):
    model = fit_nowcast(*read_tables(spark, sample, *SERIES_TABLES))
    job = run_with_crash_and_restart(
        spark,
        sample,
        "revisions",
        tmp_path,
        lambda *args: notices.HeadlineNowcast(*args, model),
    )
    expected = model.estimates(read_table(spark, sample, "revisions"))
    assert not job.result().isEmpty()
    assert_same_table(job.result(), expected.toArrow())


def test_reports_reflect_latest_valid_response(spark, tmp_path, database):
    rows = [
        ("PRS30006032 ", year, "Q01", 1.0, None, timestamp_at(0))
        for year in (2014, 2015)
    ]
    observations = trim_published_fields(make_df(spark, "observations", rows))

    def ingest_responses(*responses):
        arrivals.land_replies(
            make_df(spark, "population_replies", responses), f"{tmp_path}/landing"
        )
        job = arrivals.ReportRefresh(
            spark, f"{tmp_path}/job", lambda: observations, database
        )
        return job.catch_up(
            arrivals.stream_landed_replies(spark, f"{tmp_path}/landing")
        )

    def make_response(reply_id, minute, suffix=""):
        body = f'{{"data": [\n{{"Year": 2015, "Population": {reply_id}}}]}}{suffix}'
        return reply_id, "nation", timestamp_at(minute), body

    assert_rows(ingest_responses(make_response(1, 9, suffix="made-up junk")), [])
    assert not spark.catalog.databaseExists(database)
    ingest_responses(make_response(2, 5))
    log = ingest_responses(make_response(3, 0), make_response(2, 5))

    assert_rows(log, [(2, 2.0, None, 2, 1, 1), (3, 3.0, None, 2, 1, 1)])
    assert_rows(spark.table(f"{database}.population_stats"), [(2.0, None)])
    assert_rows(spark.table(f"{database}.best_year"), [("PRS30006032", 2014, 1.0)])
    joined_df = spark.table(f"{database}.series_with_population").select(
        "year", "population"
    )
    assert_rows(joined_df, [(2014, None), (2015, 2.0)])


def test_report_refresh_reloads_observations_only_when_changed(
    spark, tmp_path, database
):
    rows = [("PRS30006032", 2015, "Q01", 1.0, None, timestamp_at(0))]
    reads = []
    data_dir = write_dataset(tmp_path / "data", observations=rows)

    def load_observations():
        reads.append(read_table(spark, data_dir, "observations"))
        return trim_published_fields(reads[-1])

    def apply_response(reply_id, fetched_us):
        schema = f"reply_id bigint, fetched_us bigint, data {arrivals.RECORDS_TYPE}"
        response = (reply_id, fetched_us, [("nation", 2015, float(reply_id))])
        job.apply(spark.createDataFrame([response], schema), reply_id)

    job = arrivals.ReportRefresh(
        spark,
        f"{tmp_path}/job",
        load_observations,
        database,
        version=lambda: get_table_fingerprint(spark, data_dir, "observations"),
    )
    apply_response(1, fetched_us=10)
    apply_response(2, fetched_us=30)
    assert len(reads) == 1
    assert_rows(
        spark.table(f"{database}.series_with_population").select("population"), [(2.0,)]
    )

    write_dataset(
        tmp_path / "data",
        observations=[*rows, ("B", 2000, "Q01", 1.0, None, timestamp_at(0))],
    )
    apply_response(3, fetched_us=20)
    assert len(reads) == 2
    assert_rows(
        job.result().select("reply_id", "best_year_rows"), [(1, 1), (2, 1), (3, 2)]
    )
    assert_rows(spark.table(f"{database}.population_stats"), [(2.0, None)])


def test_data_file_batch_replay_is_idempotent(spark, tmp_path):
    content = b"header\nA\t2000\tQ01\t1.5\t\nA\tsoon\tQ02\t2\t\n"
    batch = make_df(
        spark,
        "folder string, name string, content binary",
        [("a/", "pr.data.1", content)],
    )
    loader = DataFileLoader(spark, str(tmp_path))
    assert_rows(loader.observations(), [])
    loader.apply(batch, 0)
    loader.apply(batch, 0)
    assert_rows(loader.result(), [("a/", "pr.data.1", 1, 1, 1.5)])
    assert_rows(loader.observations().select("line_no", "period"), [(2, "Q01")])
    assert_rows(loader.quarantine().select("line_no", "problem"), [(3, "bad_year")])
