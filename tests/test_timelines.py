"""Timeline operators must match standard window functions partitioned only by key."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quartermill.operators.running import aggregate_preceding
from quartermill.operators.timelines import Timeline
from tests.support import timestamp_at, make_df, rows, session_settings


@pytest.fixture(scope="module")
def events(spark):
    rng = Random(3)
    records = [
        (
            event_id,
            rng.choice(["hot"] * 8 + ["cool", None, f"single{event_id}"]),
            timestamp_at(rng.choice([rng.randrange(-20, 20), rng.randrange(600)])),
            rng.choice([None, None, None, rng.randrange(100)]),
        )
        for event_id in range(600)
    ]
    return make_df(spark, "id int, key string, time timestamp_ntz, value int", records)


@pytest.mark.parametrize("method", ["previous", "following", "next_known"])
def test_lookups_match_window_across_time_buckets(events, method):
    key_window = Window.partitionBy("key").orderBy("time", "id")
    following_window = key_window.rowsBetween(1, Window.unboundedFollowing)
    expected_exprs = {
        "previous": F.lag("value").over(key_window),
        "following": F.lead("value").over(key_window),
        "next_known": F.first("value", ignorenulls=True).over(following_window),
    }
    actual = getattr(Timeline(["key"], "time", ["id"]), method)(
        events, "value", "found"
    )
    assert rows(actual) == rows(events.withColumn("found", expected_exprs[method]))


def test_running_totals_work_without_partition_key(spark, events):
    preceding_window = Window.orderBy("time", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals = aggregate_preceding(
            events, [], ["time", "id"], {"sum": F.col("value")}
        )
    assert rows(totals) == rows(
        events.select("*", F.sum("value").over(preceding_window))
    )


def test_running_aggregates_match_window_across_range_partitions(spark):
    events = spark.range(600).selectExpr(
        "id", "if(id % 3 = 0, id % 7, 9) AS key", "hash(id) AS x"
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = aggregate_preceding(
            events, ["key"], ["id"], {"sum": F.col("x")}, {"max": F.col("x")}
        )
    expected = events.select(
        "*", F.sum("x").over(preceding_window), F.max("x").over(preceding_window)
    )
    assert rows(actual) == rows(expected)
