from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quartermill.operators import cleaning, lookups, relational
from quartermill.operators.sampling import stratified_sample
from tests.support import (
    assert_rows,
    make_df,
    get_physical_plan,
    rows,
    session_settings,
)

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_column_names_are_normalized(spark):
    df = spark.createDataFrame([(1, 2)], [" base-year code ", "Series_ID   "])
    assert cleaning.normalize_columns(df).columns == ["base_year_code", "Series_ID"]
    assert (
        cleaning.normalize_columns(df, underscores=False).columns[0] == "base-year code"
    )
    with pytest.raises(ValueError, match="repeated"):
        cleaning.normalize_columns(df.toDF("unit-code", "Unit code"))


def test_trim_strings_removes_only_leading_and_trailing_spaces(spark):
    df = make_df(
        spark, "`a.b` string, n int", [(" x y ", 1), ("\tx", 2), (" ", 3), (None, None)]
    )
    assert_rows(
        cleaning.trim_strings(df), [("x y", 1), ("\tx", 2), ("", 3), (None, None)]
    )
    assert (None, 3) in rows(cleaning.trim_strings(df, blank_as_null=True))
    assert relational.project_columns(df, ["n", "a.b"]).columns == ["n", "a.b"]


def test_explode_and_flatten_preserve_column_order(spark):
    schema = "data array<struct<a: int, b: int>>, id int"
    df = make_df(spark, schema, [([(1, 2), None], 1), ([], 2), (None, 3)])
    flattened = cleaning.flatten_struct(cleaning.explode_records(df, "data"), "data")
    assert flattened.columns == ["a", "b", "id"]
    assert_rows(flattened, [(1, 2, 1), (None, None, 1)])


def test_range_and_equality_filters(spark):
    df = make_df(
        spark,
        "id string, year int",
        [("a", 1), ("a", 2), ("A", 3), ("a", 4), ("a", None)],
    )
    assert_rows(relational.filter_range(df, "year", 2, 3), [("a", 2), ("A", 3)])
    assert_rows(relational.filter_equals(df, {"id": "A", "year": 3}), [("A", 3)])


def test_grouped_sum_is_exact_by_default(spark):
    df = make_df(spark, "k int, v double", [(1, 0.1), (1, 0.2), (2, None)])
    assert_rows(
        relational.grouped_sum(df, ["k"], "v", "s"), [(1, Decimal("0.3")), (2, None)]
    )
    assert (1, 0.1 + 0.2) in rows(
        relational.grouped_sum(df, ["k"], "v", "s", exact=False)
    )


def test_argmax_matches_top_ranked_row(spark):
    measure = F.nullif(F.pmod(F.xxhash64("id"), F.lit(4)) - 2, F.lit(1))
    df = spark.range(300).select(
        (F.col("id") % 100).alias("k"), "id", measure.alias("m")
    )
    ranked = relational.top_per_group(df, ["k"], [F.desc_nulls_last("m"), "id"])
    assert rows(relational.grouped_argmax(df, ["k"], "id", "m")) == rows(ranked)


@pytest.fixture
def skewed(spark):
    """Return fact and dimension tables; a hot key and the null key each cover a third of the facts."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 7).when(bucket == 1, F.col("id"))
    facts = spark.range(30_000, numPartitions=8).select(
        "id", key.cast("int").alias("key")
    )
    dimension = spark.range(20_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )
    return facts, dimension.union(
        make_df(spark, "key bigint, label bigint", [(7, 1), (None, 2)])
    )


def test_skewed_join_spreads_hot_key_across_tasks(spark, skewed):
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        enriched = lookups.enrich_skewed(*skewed, ["key"], ["label"])
        max_rows_per_task = (
            enriched.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        assert rows(enriched) == rows(
            relational.left_enrich(*skewed, ["key"], ["label"])
        )
    assert max_rows_per_task < 5_000


def test_broadcast_depends_on_estimated_size(spark, skewed):
    facts, dimension = skewed
    assert lookups.estimate_size_bytes(dimension) == 16 * 20_002
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        assert "Broadcast" in get_physical_plan(
            facts.join(lookups.broadcast_if_small(dimension), "key")
        )
        too_large = lookups.broadcast_if_small(dimension, max_bytes=1000)
        assert "Broadcast" not in get_physical_plan(facts.join(too_large, "key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2MB"}):
        assert lookups.broadcast_limit(spark) == 2 * 1024**2


def test_stratified_sample_selects_lowest_hashes_per_stratum(spark):
    sizes = {1: 1, 2: 10, 3: 11, None: 25, 5: 9000}
    units = [
        (stratum, f"{stratum}-{i}")
        for stratum, size in sizes.items()
        for i in range(size)
    ]
    df = make_df(spark, "stratum int, unit string", units)
    sorted_by_hash = df.orderBy(F.xxhash64("unit", F.lit(0))).collect()
    expected = []
    for stratum, size in sizes.items():
        sample_size = -(-size // 10)
        sampled_units = [row.unit for row in sorted_by_hash if row.stratum == stratum][
            :sample_size
        ]
        expected += [(stratum, unit, size / sample_size) for unit in sampled_units]
    assert_rows(
        stratified_sample(df.repartition(5), "stratum", "unit", one_in=10), expected
    )
