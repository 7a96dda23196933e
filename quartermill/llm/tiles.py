"""Find connected components of similar members within groups of any size.

Each group is hash-partitioned into tiles of bounded size, and its most central member (the pivot)
is replicated to every tile. Members connected to the pivot already share a component and are never
compared with each other across tiles, so a large cluster of near-duplicates takes linear work. Only
the remaining *unmatched* members are compared against the other tiles. No edge that could merge
two components is skipped, and a tile emits at most one edge per member rather than all pairs.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import run_starts
from quartermill.operators.batches import spread
from quartermill.operators.graphs import connected_components
from quartermill.operators.lookups import broadcast_if_small
from quartermill.workspace import materialize

TILE_ROWS = 512
EDGES_PER_TASK = 1_000_000

# Takes a tile's payloads and returns a function that flags which candidate rows match a given row.
PairMatcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def build_component_edges(
    members: DataFrame, matcher: PairMatcher, estimated_rows: int
) -> DataFrame:
    """Return `doc_id, root` edges with the same connectivity as all matching pairs within groups.

    `members` has `doc_id`, `centrality`, the `payload` passed to `matcher`, and `group` with its
    `size` and number of `tiles`. Materialize it first; `estimated_rows` is its approximate size.
    """
    multi_tile = members.filter("tiles > 1")
    pivot = F.max_by(F.struct("*"), F.struct("centrality", "doc_id")).alias("pivot")
    pivots = multi_tile.groupBy("group").agg(pivot).select("pivot.*")
    assignments = members.withColumns(
        {"tile": _hash_partition_id("tiles"), "is_pivot": F.lit(False)}
    ).unionByName(
        pivots.withColumns(
            {"tile": F.explode(_all_partition_ids("tiles")), "is_pivot": F.lit(True)}
        )
    )
    tile_components = materialize(
        _find_tile_components(assignments, matcher), estimated_rows
    )
    edges = tile_components.select("doc_id", "root")
    unmatched = tile_components.filter(F.isnotnull("payload"))
    if unmatched.isEmpty():
        return edges

    # Fragment-and-replicate join: replicate unmatched members across the columns of their grid row,
    # and all members across the rows of their grid column.
    n_rows = F.ceil(F.count("*") * F.max("tiles") / F.max("size")).alias("rows")
    grid_sizes = broadcast_if_small(
        materialize(unmatched.groupBy("group").agg(n_rows), estimated_rows)
    )
    left = (
        unmatched.select(members.columns)
        .join(grid_sizes, "group")
        .withColumn("row", _hash_partition_id("rows"))
    )
    left = left.withColumn(
        "column",
        F.explode(
            F.array_remove(_all_partition_ids("tiles"), _hash_partition_id("tiles"))
        ),
    )
    right = multi_tile.join(grid_sizes, "group").withColumn(
        "column", _hash_partition_id("tiles")
    )
    grid = left.unionByName(
        right.withColumn("row", F.explode(_all_partition_ids("rows")))
    )
    tile = F.col("row") * F.col("tiles") + F.col("column")
    tile_components = _find_tile_components(
        grid.withColumns({"tile": tile, "is_pivot": F.lit(False)}), matcher
    )
    return edges.union(
        materialize(tile_components.select("doc_id", "root"), estimated_rows)
    )


def components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return `node, component` for every node except the smallest in each component.

    `edges` should be materialized. Each task first contracts a bounded partition of the edges into
    star graphs, which reduces the number of passes over them.
    """

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = np.hstack(
            [np.zeros((2, 0), np.int64), *(batch.columns for batch in batches)]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        parents = np.arange(len(nodes))
        while ((roots := parents[endpoints])[0] != roots[1]).any():
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
        yield pa.record_batch({"node": nodes, "least": nodes[parents]})

    partitioned = edges.repartition(edges.count() // edges_per_task + 1)
    return connected_components(
        partitioned.mapInArrow(contract_to_stars, "node bigint, least bigint")
    )


def _hash_partition_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(count_col))


def _all_partition_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1)


def _find_tile_components(assignments: DataFrame, matcher: PairMatcher) -> DataFrame:
    """Return non-root and unmatched rows with their `root`. Only unmatched rows keep a payload."""

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_tile(batches):
            payloads, indices = batch["payload"], np.arange(len(batch))
            tiles = ((start, payloads[start:end]) for start, end in pairwise(offsets))
            roots = np.hstack(
                [
                    start + _find_component_roots(matcher(tile), len(tile))
                    for start, tile in tiles
                ]
            )
            tile_starts = np.repeat(offsets[:-1], np.diff(offsets))
            is_unmatched = batch["is_pivot"].to_numpy(zero_copy_only=False)[
                tile_starts
            ] & (roots != tile_starts)
            payloads = payloads.take(pa.array(indices, mask=~is_unmatched))
            batch = batch.set_column(
                batch.schema.get_field_index("payload"), "payload", payloads
            )
            batch = batch.append_column("root", batch["doc_id"].take(roots))
            yield batch.filter(is_unmatched | (roots != indices))

    sort_keys = ["group", "tile", F.desc("is_pivot"), "doc_id"]
    sorted_assignments = spread(assignments, "group", "tile").sortWithinPartitions(
        *sort_keys
    )
    return sorted_assignments.mapInArrow(
        assign_roots, assignments.schema.toNullable().add("root", "long")
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Align sorted batches to tile boundaries and yield each batch with its tile offsets."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch]) if pending else batch
        is_tile_start = run_starts(batch["group"].to_numpy()) | run_starts(
            batch["tile"].to_numpy()
        )
        offsets = np.flatnonzero(is_tile_start).tolist()
        if len(offsets) > 1:
            yield batch.slice(0, offsets[-1]), offsets
        pending = [batch.slice(offsets[-1])]
    for batch in pending:
        yield batch, [0, len(batch)]


def _find_component_roots(
    is_match: Callable[[int, np.ndarray], np.ndarray], n_rows: int
) -> np.ndarray:
    """Return the lowest row index in each row's component, searching only unvisited rows."""
    roots = np.arange(n_rows)
    unvisited = np.arange(n_rows)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            matched = is_match(frontier.pop(), unvisited)
            roots[unvisited[matched]] = root
            frontier.extend(unvisited[matched])
            unvisited = unvisited[~matched]
    return roots
