"""Tests that jobs on large tables keep shuffle volume low and per-task input bounded."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.ingest import profiling
from quartermill.ingest.raw_tables import publish_raw_tables
from quartermill.quality.validation import with_rejection_reason
from quartermill.sinks.keyed_table import KeyedTable
from quartermill.sources.datasets import read_table
from tests.support import assert_rows, timestamp_at, make_df, session_settings

STORED_ROWS = 20_000


@pytest.fixture
def no_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total shuffle records written for a DataFrame that has already been collected."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    return sum(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


@pytest.fixture
def revised(spark, tmp_path):
    """Return a keyed table with every hundredth row updated by an upsert."""
    table = KeyedTable(spark, str(tmp_path), "id int, value string", ["id"])
    table.replace(spark.range(STORED_ROWS).withColumn("value", F.lit("base")))
    table.merge(spark.range(0, STORED_ROWS, 100).withColumn("value", F.lit("new")))
    return table


def test_key_lookup_avoids_full_table_shuffle(spark, revised, no_broadcasts):
    result = revised.read(matching=spark.range(0, 2 * STORED_ROWS, 50))
    assert_rows(
        result, [(n, "base" if n % 100 else "new") for n in range(0, STORED_ROWS, 50)]
    )
    assert count_shuffled_rows(result) < STORED_ROWS / 4


def test_full_scan_does_not_shuffle_unchanged_rows(revised, no_broadcasts):
    result = revised.read()
    assert_rows(result, [(n, "base" if n % 100 else "new") for n in range(STORED_ROWS)])
    assert count_shuffled_rows(result) < STORED_ROWS / 4


@pytest.mark.parametrize(
    ("table", "megabytes"), [("observations", 4), ("revisions", 16)]
)
def test_read_table_limits_partition_size(spark, tmp_path, table, megabytes):
    max_rows = megabytes * 1024**2 // 8
    values = pa.table({"value": np.random.default_rng(0).random(3 * max_rows)})
    pq.write_table(
        values, tmp_path / f"{table}.parquet", max_rows // 8, use_dictionary=False
    )
    settings = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.maxPartitionBytes": "1g",
    }
    with session_settings(spark, settings):
        df = read_table(spark, str(tmp_path), table)
        sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert df.sparkSession is spark is SparkSession.active()
    assert sum(sizes) == len(values) and max(sizes) <= max_rows


def test_large_bucket_is_sorted_and_written_in_parallel(spark, tmp_path):
    schema = "id bigint, digest string"
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], bucket_by="id", buckets=1)
    digest = F.sha2(F.col("id").cast("string"), 512)
    table.replace(spark.range(300_000, numPartitions=8).withColumn("digest", digest))
    assert table.read().count() == 300_000 and len(table.read().inputFiles()) > 1


def test_files_of_single_table_are_profiled_in_parallel(spark, database, monkeypatch):
    profile_columns = profiling.profile_columns
    partition_ids = set()

    def profile_columns_spy(blocks, *args):
        partition_ids.update(blocks.select(F.spark_partition_id()).collect())
        return profile_columns(blocks, *args)

    monkeypatch.setattr(profiling, "profile_columns", profile_columns_spy)
    files = [(f"{n}/", "pr.class", b"code\n%d\n" % n) for n in range(40)]
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        schema = "folder string, name string, content binary"
        publish_raw_tables(make_df(spark, schema, files), database)
    assert len(partition_ids) > 1
    assert_rows(spark.table(f"{database}.pr_class"), [(n, f"{n}/") for n in range(40)])


def test_validation_against_large_catalog_does_not_shuffle_observations(
    spark, no_broadcasts
):
    reasons = {"A ": None, "a": "unknown_series", " ": "no_series", None: "no_series"}
    known_ids = [f"S{n}" for n in range(500)]
    reasons |= dict.fromkeys(known_ids)
    rows = [(series, 2000, "Q01", 1.0, None, timestamp_at(0)) for series in reasons] * 2
    catalog = make_df(
        spark,
        "series_id string",
        [(series,) for series in ("A", "B", None, *known_ids)],
    )
    validated = with_rejection_reason(make_df(spark, "observations", rows), catalog)
    assert_rows(validated, [(*row, reasons[row[0]]) for row in rows])
    assert count_shuffled_rows(validated) == 0
