"""Graph traversal and connected components using iterative joins.

The number of iterations is logarithmic in the longest path length. Each iteration is materialized
to shared storage, which truncates lineage and lets the job survive executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.operators.lookups import enrich_skewed
from quartermill.workspace import materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow `node, successor, ratio` edges, at most one per node, to a terminal node.

    Returns `node, end, hops, factor`, where `factor` is the product of the ratios along the path.
    Nodes whose path leads into a cycle are excluded.
    """
    paths = materialize(
        edges.select(
            "node",
            F.col("successor").alias("end"),
            F.lit(1).cast("bigint").alias("hops"),
            F.col("ratio").alias("factor"),
            F.lit(False).alias("ended"),
        )
    )
    # Each iteration resolves at least one path, unless all remaining paths lead into cycles.
    previous_count = None
    while True:
        paths = materialize(_extend_paths(paths))
        unresolved_count = paths.filter(~F.col("ended")).count()
        if unresolved_count in (0, previous_count):
            return paths.filter("ended").drop("ended")
        previous_count = unresolved_count


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Return the transitive closure of `node, parent` rows as distinct `node, ancestor` pairs.

    Each node is also paired with itself. A null or unknown parent ends a path; cycles are allowed.
    """
    self_pairs = parents.select("node", F.col("node").alias("ancestor"))
    edges = parents.toDF("node", "ancestor").join(
        self_pairs.drop("node"), "ancestor", "left_semi"
    )
    pairs = materialize(self_pairs.unionByName(edges).distinct())
    pair_count = None
    while pair_count != (pair_count := pairs.count()):
        transitive_pairs = pairs.toDF("node", "via").join(
            pairs.toDF("via", "ancestor"), "via"
        )
        pairs = materialize(transitive_pairs.drop("via").distinct())
    return pairs


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the minimum node in its component.

    Returns `node, component` for every node except each component's minimum. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never increase the number of edges.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_forest_of_stars(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "component")


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path starting at its end node (pointer jumping)."""
    next_paths = paths.select(F.col("node").alias("end"), F.struct("*").alias("onward"))
    extended = enrich_skewed(
        paths.filter(~F.col("ended")), next_paths, ["end"], ["onward"]
    ).select(
        "node",
        F.coalesce("onward.end", "end").alias("end"),
        (F.col("hops") + F.zeroifnull("onward.hops")).alias("hops"),
        (F.col("factor") * F.coalesce("onward.factor", F.lit(1.0))).alias("factor"),
        F.coalesce("onward.ended", F.lit(True)).alias("ended"),
    )
    return paths.filter("ended").unionByName(extended)


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add the minimum lower neighbour of each edge's `endpoint_col` as `least`, or null if none."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "least")
    return enrich_skewed(edges, min_neighbours, [endpoint_col], ["least"])


def _large_star(edges: DataFrame) -> DataFrame:
    joined = _with_min_neighbour(edges, "low")
    return materialize(
        joined.select("high", F.coalesce("least", "low").alias("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined = _with_min_neighbour(edges, "high")
    return materialize(joined.select(high, "least").toDF("high", "low").distinct())


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_inner = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
