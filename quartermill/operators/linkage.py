"""Exact single-linkage clustering of unit vectors, without materializing all similar pairs.

Identical vectors are deduplicated first. Each large block is then partitioned on a grid coarse
enough that similar vectors always fall in the same or adjacent cells, and each cell is split along
additional axes into compact tiles of bounded size. Tile pairs whose bounding boxes are too far
apart are pruned. A task compares each remaining pair with one matrix product and emits only a
spanning forest of the matches.

Oversized cells take two passes. The first compares each tile with a fixed number of others, which
is enough to connect the dense components. The second covers all remaining comparisons, but skips
those within a dense component, as they cannot connect anything new.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.operators.batches import to_record_batches
from quartermill.operators.graphs import connected_components
from quartermill.operators.lookups import enrich_skewed
from quartermill.operators.matrices import to_matrix
from quartermill.operators.running import aggregate_preceding
from quartermill.session import get_target_parallelism
from quartermill.workspace import materialize

# A cell with more tiles than this is oversized and triggers the second pass.
CROWDED_TILES = 8
# Number of axes used for the grid. A cell's neighbourhood has 3 ** GRID_AXES cells.
GRID_AXES = 3

_NO_CLUMP = ""
_EDGES = pa.schema([("id", pa.string()), ("other", pa.string())])


def group_by_similarity(
    vectors: DataFrame, min_similarity: float, axes: np.ndarray, tile_size: int = 2048
) -> DataFrame:
    """Cluster `id, block, vector` rows and return each `id` with its cluster's min id as `group_id`.

    Two vectors in the same non-null block are linked if their dot product is at least
    `min_similarity`, and links are transitive. `axes` holds orthonormal directions along which the
    data varies, highest variance first. The choice of axes affects only performance.
    """
    vectors = materialize(vectors.select("id", "block", "vector"))
    distinct_vectors = materialize(
        vectors.filter(F.isnotnull("block"))
        .groupBy("block", "vector")
        .agg(F.min("id").alias("id"), (F.count("*") > 1).alias("copied"))
    )
    canonical_ids = distinct_vectors.filter("copied").withColumnRenamed("id", "other")
    duplicates = enrich_skewed(
        vectors, canonical_ids, ["block", "vector"], ["other"]
    ).dropna()

    radius = math.sqrt(2 - 2 * min_similarity) + 1e-6
    blocks = distinct_vectors.groupBy("block").agg(
        (F.count("*") > tile_size).alias("large")
    )
    projected = materialize(
        enrich_skewed(distinct_vectors, blocks, ["block"], ["large"])
        .withColumn(
            "place",
            F.when(F.col("large"), _project_onto_axes(axes, radius)).otherwise(
                F.array()
            ),
        )
        .withColumn(
            "cell", F.transform(F.slice("place", 1, GRID_AXES), lambda x: F.floor(x))
        )
    )

    tiles = _build_tiles(
        projected.withColumn("clump", F.lit(_NO_CLUMP)), len(axes), tile_size
    )
    needs_second_pass = not tiles.filter(F.col("part") >= CROWDED_TILES).isEmpty()
    in_first_pass = (F.abs(F.col("this.part") - F.col("that.part")) <= 1) | F.lit(
        not needs_second_pass
    )
    edges = _link_tiles(
        _adjacent_tile_pairs(tiles, len(axes), in_first_pass), min_similarity
    )
    components = connected_components(edges.union(duplicates.select("id", "other")))

    if needs_second_pass:
        labelled = materialize(
            _with_dense_components(projected.filter("large"), components, tile_size)
        )
        tiles = _build_tiles(labelled, len(axes), tile_size)
        in_second_pass = (F.col("this.clump") != F.col("that.clump")) | (
            F.col("this.clump") == _NO_CLUMP
        )
        edges = _link_tiles(
            _adjacent_tile_pairs(tiles, len(axes), in_second_pass), min_similarity
        )
        components = connected_components(edges.union(components))

    return vectors.join(components.toDF("id", "component"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("group_id")
    )


def _project_onto_axes(axes: np.ndarray, radius: float) -> Column:
    """Project `vector` onto the axes, in units of `radius`, the maximum distance of a linked pair."""

    def project(axis: Column) -> Column:
        products = F.zip_with("vector", axis, lambda a, b: a * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x) / radius

    return F.transform(F.array([F.lit(axis) for axis in axes]), project)


def _with_dense_components(
    vectors: DataFrame, components: DataFrame, tile_size: int
) -> DataFrame:
    """Add each vector's component as `clump` if the component exceeds half a tile in that cell."""
    keys = ["block", "cell", "component"]
    vectors = materialize(
        vectors.join(components.toDF("id", "component"), "id", "left")
    )
    dense_components = (
        vectors.groupBy(keys).count().filter(F.col("count") > tile_size / 2)
    )
    dense_components = dense_components.withColumn("clump", F.col("component"))
    return enrich_skewed(vectors, dense_components, keys, ["clump"]).fillna(
        {"clump": _NO_CLUMP}
    )


def _build_tiles(vectors: DataFrame, n_axes: int, tile_size: int) -> DataFrame:
    """Split the vectors of each `cell` and `clump` into numbered tiles bounded by `low` and `high`.

    Vectors are sorted by successively finer grids, so denser cells get tighter bounding boxes.
    """

    def quantize(resolution: int) -> Column:
        return F.transform("place", lambda x: F.floor(x * resolution))

    keys = ["block", "cell", "clump"]
    coords = [F.get("place", axis) for axis in range(n_axes)]
    with_sort_key = vectors.withColumn("order", F.concat(*map(quantize, (1, 2, 4))))
    return materialize(
        aggregate_preceding(
            with_sort_key, keys, ["order", "id"], sums={"rank": F.lit(1)}
        )
        .groupBy(*keys, F.floor(F.zeroifnull("rank") / tile_size).alias("part"))
        .agg(
            F.min("id").alias("tile"),
            F.array(*map(F.min, coords)).alias("low"),
            F.array(*map(F.max, coords)).alias("high"),
            F.collect_list(F.struct("id", "vector")).alias("members"),
        )
    )


def _adjacent_tile_pairs(tiles: DataFrame, n_axes: int, condition: Column) -> DataFrame:
    """Return the tile pairs within linking distance that satisfy `condition`.

    `condition` refers to the tiles as `this` and `that`. Their members are in `these` and `those`.
    """

    def axis_gap(axis: int) -> Column:
        gap_after = F.get("that.low", axis) - F.get("this.high", axis)
        gap_before = F.get("this.low", axis) - F.get("that.high", axis)
        return F.greatest(gap_after, gap_before, F.lit(0.0))

    condition &= sum(axis_gap(axis) ** 2 for axis in range(n_axes)) <= 1
    grid_dims = min(n_axes, GRID_AXES)
    offsets = F.lit(
        [list(offset) for offset in itertools.product((-1, 0, 1), repeat=grid_dims)]
    )
    neighbours = F.transform(
        offsets, lambda offset: F.transform("cell", lambda x, i: x + offset[i])
    )
    metadata = F.struct("tile", "clump", "part", "low", "high")
    tile_metadata = tiles.select("block", "cell", metadata.alias("that"))
    exploded = tile_metadata.withColumn("cell", F.explode(F.array_distinct(neighbours)))
    pairs = (
        exploded.withColumnRenamed("that", "this")
        .join(tile_metadata, ["block", "cell"])
        .filter((F.col("this.tile") <= F.col("that.tile")) & condition)
        .select("this.tile", F.col("that.tile").alias("other"))
    )
    members = tiles.select("tile", "members")
    left_members = pairs.join(members.toDF("tile", "these"), "tile")
    left_members = left_members.repartition(
        get_target_parallelism(tiles.sparkSession), "other"
    )
    return left_members.join(members.toDF("other", "those"), "other")


def _link_tiles(pairs: DataFrame, min_similarity: float) -> DataFrame:
    def iter_spanning_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, str]]:
        for batch in batches:
            for left_members, right_members in zip(batch["these"], batch["those"]):
                left_ids, left_vectors = left_members.values.flatten()
                right_ids, right_vectors = right_members.values.flatten()
                adjacency = (
                    to_matrix(left_vectors) @ to_matrix(right_vectors).T
                    >= min_similarity
                )
                left_ids, right_ids = left_ids.to_pylist(), right_ids.to_pylist()
                for rows, columns in _bipartite_components(adjacency):
                    min_id, *other_ids = sorted(
                        {left_ids[i] for i in rows} | {right_ids[i] for i in columns}
                    )
                    yield from ((member_id, min_id) for member_id in other_ids)

    return pairs.select("these", "those").mapInArrow(
        lambda batches: to_record_batches(iter_spanning_edges(batches), _EDGES),
        "id string, other string",
    )


def _bipartite_components(
    adjacency: np.ndarray,
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield the row and column indices of each connected component, using breadth-first search."""
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    while unvisited_rows.any():
        rows = []
        columns = []
        frontier = [unvisited_rows.argmax()]
        while len(frontier):
            unvisited_rows[frontier] = False
            new_columns = np.flatnonzero(
                adjacency[frontier].any(axis=0) & unvisited_columns
            )
            unvisited_columns[new_columns] = False
            rows.extend(frontier)
            columns.extend(new_columns)
            frontier = np.flatnonzero(
                adjacency[:, new_columns].any(axis=1) & unvisited_rows
            )
        yield rows, columns
