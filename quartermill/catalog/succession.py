"""Lineage and splice factors for discontinued series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.numbers import exact_sum
from quartermill.operators.graphs import resolve_chains
from quartermill.operators.lookups import enrich_skewed
from quartermill.series import points as pts
from quartermill.workspace import materialize


def get_successor_links(catalog: DataFrame) -> DataFrame:
    """Return `node, successor` edges for series whose successor is also in `catalog`."""
    known_ids = catalog.select(F.col("series_id").alias("successor"))
    links = catalog.select("series_id", "replaced_by").toDF("node", "successor")
    return links.filter(F.isnotnull("successor")).join(
        known_ids, "successor", "left_semi"
    )


def trace_lineage(catalog: DataFrame) -> DataFrame:
    """Resolve each series to its `final_series_id` and count the `hops`.

    The `status` is `current`, `replaced`, `dangling` if the last referenced successor is missing
    from the catalog, or `loop` if the chain contains a cycle.
    """
    links = materialize(get_successor_links(catalog))
    paths = resolve_chains(links.withColumn("ratio", F.lit(1.0)))
    is_terminal = F.isnull("successor")
    dangling_series = (
        catalog.filter(F.isnotnull("replaced_by"))
        .join(links, F.col("series_id") == F.col("node"), "left_anti")
        .select(
            F.col("series_id").alias("final_series_id"), F.lit(True).alias("dangling")
        )
    )
    lineage = (
        catalog.select(F.col("series_id").alias("node"))
        .join(links, "node", "left")
        .join(paths, "node", "left")
        .withColumn(
            "final_series_id",
            F.when(is_terminal, F.col("node")).otherwise(F.col("end")),
        )
    )
    status = (
        F.when(F.isnull("final_series_id"), "loop")
        .when(F.col("dangling"), "dangling")
        .when(is_terminal, "current")
        .otherwise("replaced")
    )
    return enrich_skewed(
        lineage, dangling_series, ["final_series_id"], ["dangling"]
    ).select(
        F.col("node").alias("series_id"),
        status.alias("status"),
        "final_series_id",
        F.when(is_terminal, 0).otherwise(F.col("hops")).cast("int").alias("hops"),
    )


def compute_splice_factors(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the `factor` that rescales each replaced index to its final successor.

    Each link's ratio uses the quarters in which both series have a positive value. A chain ends
    where there is no such overlap; cyclic chains are excluded.
    """
    links = get_successor_links(pts.filter_series_by_units(catalog, "index"))
    linked_ids = links.select(
        F.explode(F.array("node", "successor")).alias("series_id")
    ).distinct()
    points = pts.explode_points(
        materialize(pts.build_yearly_points(observations, linked_ids))
    )
    positive_points = points.filter(F.col("value") > 0).select(
        "series_id", "quarter", "value"
    )
    ratios = (
        links.join(positive_points.toDF("node", "quarter", "own"), "node")
        .join(
            positive_points.toDF("successor", "quarter", "next"),
            ["successor", "quarter"],
        )
        .groupBy("node", "successor")
        .agg(
            (exact_sum("next").cast("double") / exact_sum("own").cast("double")).alias(
                "ratio"
            )
        )
    )
    return resolve_chains(ratios).select(
        F.col("node").alias("series_id"),
        F.col("end").alias("final_series_id"),
        F.col("hops").cast("int").alias("links"),
        "factor",
    )
