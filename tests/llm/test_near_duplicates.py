import itertools
import random
import re

import pytest

from quartermill.llm import queries
from quartermill.llm.near_duplicates import find_near_duplicates
from quartermill.llm.tiles import components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    prose,
    split_words,
)
from tests.support import assert_rows, make_df, brute_force_connected_components


def brute_force_near_duplicates(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = split_words(
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        )
        return {
            tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)
        } - {()}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    component_ids = brute_force_connected_components(
        (a, b)
        for (a, left), (b, right) in itertools.combinations(shingle_sets, 2)
        if None not in (a, b) and (overlap := len(left & right))
        if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    )
    return [
        (n, len(shingles), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, shingles in shingle_sets
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("width, percent, tile_rows", [(3, 85, 8), (5, 80, 1000)])
def test_near_duplicate_components_match_brute_force(spark, width, percent, tile_rows):
    unique_words = [f"w{n}" for n in range(400)]
    base_text = prose(0, 150)
    long_text = prose(1, 20_000)
    variants = [apply_random_edits(base_text, n, n % 7) for n in range(70)]
    chain = [
        " ".join(unique_words[start : start + 100]) for start in range(100, 300, 6)
    ]
    at_threshold = [" ".join(unique_words[:length]) for length in (102, 87, 74, 72)]
    texts = [
        *variants,
        *(apply_random_edits(text, -1, 2) for text in variants[5::7]),
        *chain,
        *at_threshold,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  B",
        "a b",
        "É",
        "é",
        long_text,
        apply_random_edits(long_text, 0, 99),
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (None, base_text),
        (500, base_text),
        (500, base_text),
    ]
    result_df = find_near_duplicates(
        documents(spark, rows), width, percent, tile_rows=tile_rows
    )
    assert_rows(result_df, brute_force_near_duplicates(rows, width, percent))


def test_job_matches_brute_force_on_sample(spark, sample):
    rows = list(read_column_by_id(sample, "documents", "text").items())
    assert_rows(
        queries.near_duplicates(spark, sample), brute_force_near_duplicates(rows, 3, 85)
    )


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    result_df = components(
        make_df(spark, "a bigint, b bigint", edges), edges_per_task=60
    )
    assert_rows(
        result_df,
        [
            pair
            for pair in brute_force_connected_components(edges).items()
            if pair[0] != pair[1]
        ],
    )
