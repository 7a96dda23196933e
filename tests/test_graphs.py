from random import Random

from quartermill.operators import graphs
from tests.support import assert_rows, make_df, brute_force_connected_components

EDGE_SCHEMA = "node int, successor int, ratio double"


def test_resolve_chains_handles_any_depth_and_excludes_cycles(spark):
    chain = [(node, node + 1, 2.0) for node in range(40)]
    branch = [(100, 38, 0.5)]
    cycles = [
        (200, 201, 2.0),
        (201, 202, 2.0),
        (202, 200, 2.0),
        (203, 200, 2.0),
        (300, 300, 2.0),
    ]
    expected = [(node, 40, 40 - node, 2.0 ** (40 - node)) for node in range(40)]
    paths = graphs.resolve_chains(make_df(spark, EDGE_SCHEMA, chain + branch + cycles))
    assert_rows(paths, [*expected, (100, 40, 3, 2.0)])


def test_resolve_chains_handles_empty_input(spark):
    assert_rows(graphs.resolve_chains(make_df(spark, EDGE_SCHEMA, [])), [])


def test_find_ancestors_stops_at_unknown_parents_and_handles_cycles(spark):
    parents = [(0, None), *((node, node - 1) for node in range(1, 12))]
    parents += [(20, 21), (21, 20), (30, 99)]
    expected = [(node, ancestor) for node in range(12) for ancestor in range(node + 1)]
    expected += [(20, 20), (20, 21), (21, 20), (21, 21), (30, 30)]
    assert_rows(
        graphs.find_ancestors(make_df(spark, "node int, parent int", parents)), expected
    )


def test_connected_components_match_brute_force(spark):
    rng = Random(5)
    path = rng.sample(range(1000, 1040), 40)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    edges += [
        *zip(path, path[1:]),
        (7, 7),
        *((2000, leaf) for leaf in range(1900, 1950)),
    ]
    expected = [
        pair
        for pair in brute_force_connected_components(edges).items()
        if pair[0] != pair[1]
    ]
    assert_rows(
        graphs.connected_components(make_df(spark, "a int, b int", edges)), expected
    )
