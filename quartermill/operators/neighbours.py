"""Scalable approximate nearest neighbour search with measured recall.

Vectors are partitioned into cells around pivots sampled from the data, and oversized cells are
split recursively until all are within the size limit. Each vector is indexed in one cell and also
probes the few cells with the nearest pivots. The work per vector is therefore constant at each
level, and the number of levels is logarithmic in the number of vectors.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.operators.lookups import enrich_skewed
from quartermill.operators.matrices import sample_by_hash, to_matrix
from quartermill.operators.relational import top_per_group
from quartermill.session import get_target_parallelism
from quartermill.workspace import materialize

MAX_PIVOTS = 512
# An oversized cell is split into cells of about this fraction of the size limit.
CELL_FILL_FACTOR = 1 / 8
QUERIES_PER_TASK = 4096
TIE_TOLERANCE = 1e-9


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    min_recall: float = 0.95,
    cell_size: int = 1024,
    sample_size: int = 400,
) -> DataFrame:
    """Find the `k` nearest neighbours of each `id, vector` row, as `id, match, distance`.

    Distances are exact squared Euclidean; only the choice of neighbours is approximate. Input of
    any size is split into cells of at most `cell_size` vectors. Recall is estimated against a
    brute-force search for `sample_size` vectors, and the number of probed cells is doubled until
    recall reaches `min_recall`. In the worst case, every cell is probed.
    """
    if cell_size <= k or min_recall > 1:
        raise ValueError("cell_size must be greater than k, and min_recall at most 1")
    vectors = materialize(vectors.select("id", "vector"))
    n_probes = 2 * (k + 1)
    while True:
        matches = materialize(_search(vectors, k, cell_size, n_probes))
        if _estimate_recall(matches, vectors, k, sample_size) >= min_recall:
            return matches
        n_probes *= 2


def _estimate_recall(
    matches: DataFrame, vectors: DataFrame, k: int, sample_size: int
) -> float:
    """Return the fraction of a sample's matches within the true k-th nearest neighbour distance."""
    ids, sample = sample_by_hash(vectors, sample_size)

    def find_nearest_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = np.sort(_squared_distances(sample, to_matrix(batch["vector"])))[
                :, : k + 1
            ]
            yield pa.record_batch(
                {"id": np.repeat(ids, nearest.shape[1]), "gap": nearest.ravel()}
            )

    exact_distances = vectors.mapInArrow(
        find_nearest_per_batch, "id string, gap double"
    )
    # At most `sample_size` rows. Take k + 1 because each vector also matches itself.
    thresholds = (
        top_per_group(exact_distances, ["id"], ["gap"], k + 1).groupBy("id").max("gap")
    )
    is_hit = F.col("distance") <= F.col("limit") + TIE_TOLERANCE
    sampled_matches = matches.join(F.broadcast(thresholds.toDF("id", "limit")), "id")
    (recall,) = sampled_matches.agg(F.avg(is_hit.cast("int"))).first()
    return 1.0 if recall is None else recall


def _search(vectors: DataFrame, k: int, cell_size: int, n_probes: int) -> DataFrame:
    # Splitting never separates identical vectors, so index only k + 1: enough for any query.
    indexed_ids = top_per_group(vectors, ["vector"], ["id"], k + 1).select(
        "id", F.lit(True)
    )
    probes = vectors.join(indexed_ids.toDF("id", "home"), "id", "left").select(
        "id",
        F.lit("").alias("cell"),
        F.lit(0.0).alias("distance"),
        F.isnotnull("home").alias("home"),
    )
    for level in itertools.count():
        probes = materialize(probes)
        cell_stats = materialize(
            probes.groupBy("cell").agg(
                F.count_if("home").alias("residents"),
                F.ceil(F.count("*") / QUERIES_PER_TASK).alias("parts"),
            )
        )
        queries = enrich_skewed(
            probes, cell_stats, ["cell"], ["residents", "parts"]
        ).join(vectors, "id")
        needs_split = F.col("residents") > (cell_size if level else 0)
        if cell_stats.filter(needs_split).isEmpty():
            break
        reassigned = _split_oversized_cells(
            queries.filter(needs_split), level, cell_size, n_probes
        )
        all_probes = (
            queries.filter(~needs_split).select(probes.columns).unionByName(reassigned)
        )
        probes = top_per_group(
            all_probes, ["id"], [F.desc("home"), "distance", "cell"], n_probes
        )

    matches = _match_nearest_candidates(queries, queries.filter("home"), k + 1).filter(
        F.col("id") != F.col("match")
    )
    return top_per_group(matches.drop("home"), ["id"], ["distance", "match"], k)


def _split_oversized_cells(
    queries: DataFrame, level: int, cell_size: int, n_probes: int
) -> DataFrame:
    """Reassign the queries of oversized cells to new cells, each keyed by its pivot's id."""
    hash_order = [F.xxhash64("id", F.lit(level)), "id"]
    pivots = top_per_group(
        queries.filter("home"), ["cell"], hash_order, MAX_PIVOTS, rank_as="drawn"
    )
    n_pivots = F.greatest(
        F.col("residents") / (cell_size * CELL_FILL_FACTOR), F.lit(n_probes)
    )
    pivots = pivots.filter(F.col("drawn") <= n_pivots)
    return _match_nearest_candidates(queries, pivots, n_probes).withColumnRenamed(
        "match", "cell"
    )


def _match_nearest_candidates(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Match each query to the `k` nearest candidates in its cell; only the nearest inherits `home`.

    A cell has few candidates but may have any number of queries, so the queries are salted and
    the candidates are replicated for every salt value.
    """

    def match_group(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.sort_by("match")
        distances = _squared_distances(
            to_matrix(query_table["vector"]), to_matrix(candidate_table["target"])
        )
        # Rank self-matches first, even on ties, so that no pivot's cell ends up empty.
        self_index = (
            pc.index_in(query_table["id"], candidate_table["match"])
            .fill_null(-1)
            .to_numpy()
        )
        sort_keys = np.where(
            self_index[:, None] == np.arange(len(candidate_table)), -1, distances
        )
        nearest = np.argpartition(
            sort_keys, range(min(k, len(candidate_table))), axis=1
        )[:, :k]
        query_index, rank = np.indices(nearest.shape).reshape(2, -1)
        return pa.table(
            {
                "id": query_table["id"].take(query_index),
                "match": candidate_table["match"].take(nearest.ravel()),
                "distance": distances[query_index, nearest.ravel()],
                "home": query_table["home"].to_numpy()[query_index] & (rank == 0),
            }
        )

    salt = F.pmod(F.xxhash64("id"), F.col("parts"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = queries.select("cell", salt.alias("part"), "id", "vector", "home")
    right = candidates.select("cell", all_salts, "id", "vector").toDF(
        "cell", "part", "match", "target"
    )
    n_partitions = get_target_parallelism(queries.sparkSession)
    keys = ("cell", "part")
    left, right = (
        side.repartition(n_partitions, *keys).groupBy(*keys) for side in (left, right)
    )
    schema = "id string, match string, distance double, home boolean"
    return left.cogroup(right).applyInArrow(match_group, schema)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Centre on one of the points to preserve the precision needed to split a tight cluster.
    left, right = left - right[0], right - right[0]
    squared_norms = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
    return np.maximum(squared_norms - 2 * left @ right.T, 0)
