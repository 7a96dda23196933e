"""Compare neighbour search and linkage with brute force, using low limits to force splitting."""

import numpy as np
import pytest

from quartermill.operators import linkage
from quartermill.operators.linkage import group_by_similarity
from quartermill.operators.neighbours import nearest_neighbours
from tests.support import assert_rows, make_df, brute_force_connected_components


def random_walks(count: int) -> np.ndarray:
    """Generate unit vectors, of which a third are exact duplicates and a sixth near-duplicates."""
    rng = np.random.default_rng(2)
    walks = rng.normal(size=(count, 12)).cumsum(axis=1)
    walks[::3] = walks[0]
    walks[1::6] = walks[1] + rng.normal(scale=1e-9, size=walks[1::6].shape)
    return walks / np.linalg.norm(walks, axis=1, keepdims=True)


def make_vector_df(spark, vectors, blocks=None):
    blocks = blocks or [None] * len(vectors)
    records = [
        (f"{i:05d}", block, list(row))
        for i, (block, row) in enumerate(zip(blocks, vectors))
    ]
    return make_df(spark, "id string, block int, vector array<double>", records)


@pytest.mark.parametrize(
    ("cell_size", "min_recall", "recall"), [(128, 0.95, 0.97), (24, 1, 0.99)]
)
def test_neighbour_search_meets_recall_with_nested_cells(
    spark, cell_size, min_recall, recall
):
    vectors = random_walks(3000)
    neighbours = nearest_neighbours(
        make_vector_df(spark, vectors), 5, min_recall, cell_size
    ).toPandas()
    ids = neighbours["id"].astype(int)
    matches = neighbours["match"].astype(int)
    distances = 2 - 2 * vectors @ vectors.T
    np.fill_diagonal(distances, np.inf)

    assert (neighbours.groupby("id")["match"].nunique() == 5).all() and len(
        neighbours
    ) == 5 * len(vectors)
    np.testing.assert_allclose(
        neighbours["distance"], distances[ids, matches], atol=1e-12
    )
    fifth_nearest = np.sort(distances, axis=1)[:, 4]
    assert (neighbours["distance"] <= fifth_nearest[ids] + 1e-9).mean() > recall


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_other_vectors_when_fewer_than_k(spark, count):
    neighbours = nearest_neighbours(make_vector_df(spark, np.eye(3)[:count]), k=5)
    assert neighbours.count() == count * (count - 1)


@pytest.mark.parametrize("tile_size", [16, 4], ids=["one_pass", "crowded"])
def test_linkage_is_exact_across_cells_and_tiles(spark, tile_size):
    vectors = random_walks(600)
    blocks = [[1, 1, 1, 1, 2, None, 100 + i][i % 7] for i in range(len(vectors))]
    edges = [
        (f"{i:05d}", f"{j:05d}")
        for i, j in np.argwhere(vectors @ vectors.T >= 0.96)
        if i == j or blocks[i] == blocks[j] is not None
    ]
    axes = np.eye(12)[[3, 11]]
    groups = group_by_similarity(
        make_vector_df(spark, vectors, blocks), 0.96, axes, tile_size
    )
    assert_rows(groups, brute_force_connected_components(edges).items())


def test_tile_comparisons_scale_subquadratically(spark, monkeypatch):
    link_tiles = linkage._link_tiles
    comparison_counts = []

    def count_comparisons(pairs, min_similarity):
        comparison_counts[-1] += pairs.count()
        return link_tiles(pairs.limit(0), min_similarity)

    monkeypatch.setattr(linkage, "_link_tiles", count_comparisons)
    for count in (300, 3000):
        # All vectors fall in the same grid cell and differ only along the remaining axes.
        vectors = np.random.default_rng(0).normal(size=(count, 7)) * [
            0,
            0,
            0,
            1,
            1,
            1,
            1,
        ]
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        comparison_counts.append(0)
        group_by_similarity(
            make_vector_df(spark, vectors, [1] * count), 0.995, np.eye(7), tile_size=16
        )
    assert comparison_counts[1] < 30 * comparison_counts[0]
