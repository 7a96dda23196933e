"""Test the physical plan properties that queries need to run at scale."""

from itertools import takewhile

import pytest

from quartermill.operators.lookups import join_wide
from quartermill.registry import get_all_queries, get_package_queries
from quartermill.sources.datasets import read_table
from tests.support import get_physical_plan, rows, session_settings

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
PER_SERIES_QUERIES = sorted(
    get_package_queries("series").keys() - {"diffusion_index", "headline_lead_lag"}
)


@pytest.fixture
def plan(spark, sample):
    """Yield a function that returns a query's physical plan with auto-broadcast disabled."""
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        yield lambda name: get_physical_plan(get_all_queries()[name](spark, sample))


@pytest.mark.parametrize("name", PER_SERIES_QUERIES)
def test_per_series_queries_scan_observations_once_and_shuffle_them_twice(plan, name):
    plan_text = plan(name)
    assert plan_text.count("observations.parquet") == 1
    assert plan_text.count("Exchange hashpartitioning") == 2 + plan_text.count(
        "series_catalog.parquet"
    )
    for operator in (
        "Python",
        "Arrow",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "Broadcast",
    ):
        assert operator not in plan_text


def test_best_year_prunes_columns_and_partially_aggregates_before_shuffle(plan):
    plan_text = plan("best_year")
    assert "ReadSchema: struct<series_id:string,year:int,value:double>" in plan_text
    assert plan_text.rindex("partial_sum") > plan_text.rindex("Exchange")


def test_cutoff_filter_is_pushed_down_to_both_scans(plan):
    assert plan("observations_as_of").count("LessThan(released_at") == 2


def test_rankings_apply_group_limit_before_shuffle(plan):
    assert "row_number(), 3, Partial" in plan("top_series_per_sector")


@pytest.mark.parametrize(
    "name", ["mirror_content_audit", "fetch_listed_files", "schema_drift"]
)
def test_content_column_is_dropped_before_join(plan, name):
    final_stage = plan(name).split("Exchange")[0]
    assert "Join" in final_stage and "content#" not in final_stage


def get_broadcast_subplans(plan_text: str) -> list[str]:
    """Return the subplan under each BroadcastExchange node."""
    lines, subplans = plan_text.splitlines(), []
    for index, line in enumerate(lines):
        if (depth := line.find("BroadcastExchange")) >= 0:
            subplan_lines = takewhile(
                lambda next_line: not next_line[:depth].strip(" :"), lines[index + 1 :]
            )
            subplans.append("\n".join(subplan_lines))
    return subplans


@pytest.mark.parametrize("threshold", ["-1", "1g"])
@pytest.mark.parametrize("max_bytes", [0, 10**9])
def test_join_wide_prefilters_content_without_broadcasting_it(
    spark, sample, threshold, max_bytes
):
    files = read_table(spark, sample, "remote_files").select("url", "content")
    lookup_keys = files.select("url").filter("hash(url) % 5 = 0")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined = join_wide(lookup_keys, files, ["url"], max_bytes)
        plan_text = get_physical_plan(joined)
    assert get_broadcast_subplans(plan_text) and not any(
        "content#" in subplan for subplan in get_broadcast_subplans(plan_text)
    )
    assert ("ShuffledHashJoin" in plan_text) == (max_bytes == 0)
    assert rows(joined.select("url")) == rows(lookup_keys)
