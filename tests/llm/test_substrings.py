from collections import Counter

import pytest

from quartermill.llm import queries, sql
from quartermill.llm.substrings import deduplicate_substrings
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, run_sql, split_words
from tests.support import assert_rows, assert_same_table


def brute_force_substring_dedup(rows: list[tuple], width: int) -> Counter:
    ranked = [(n, 2**63 if n is None else n, split_words(text)) for n, text in rows]
    first_seen, results = {}, Counter()
    for doc_id, rank, words in sorted(ranked, key=lambda row: row[1]):
        removed = set()
        for start in range(len(words) - width + 1):
            if first_seen.setdefault(tuple(words[start : start + width]), rank) < rank:
                removed.update(range(start, start + width))
        remaining = tuple(word for i, word in enumerate(words) if i not in removed)
        results[doc_id, len(words), len(removed), remaining] += 1
    return results


@pytest.mark.parametrize("width, block_bytes", [(13, 20_000), (3, 10**7)])
def test_substring_dedup_matches_brute_force(spark, width, block_bytes):
    passage = prose(0, 60).split()
    texts = [
        f"{prose(n, n % 7)} {' '.join(passage[n % 20 : n % 20 + n])}\n{prose(-n, n % 5)}"
        for n in range(1, 45)
    ]
    periodic = ["a " * 40, "b " + "a " * 13, "a b " * 20, "b a " * 7]
    texts += [*EDGE_CASE_TEXTS, *periodic, prose(7, 20_000)] * 2
    rows = [(100 - 3 * n, text) for n, text in enumerate(texts)]
    rows += [rows[30], (None, texts[40]), (None, prose(99, 30)), (None, prose(99, 30))]
    result = deduplicate_substrings(
        documents(spark, rows), width, block_bytes, fan_out=6
    ).collect()
    actual = Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in result
    )
    assert actual == brute_force_substring_dedup(rows, width)


def test_preserves_whitespace_and_reports_removed_spans(spark):
    rows = [(1, "a b c x y z x y z"), (2, "one\n\na  b c two\tthree x y z"), (3, "a b")]
    result = (
        deduplicate_substrings(documents(spark, rows), width=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, list(map(tuple, row.removed))) for row in result] == [
        ("a b c x y z x y z", []),
        ("one\n\ntwo\tthree ", [(1, 4), (6, 9)]),
        ("a b", []),
    ]


def test_handles_input_with_only_null_and_empty_text(spark):
    result = deduplicate_substrings(documents(spark, [(1, None), (2, "")]))
    assert_rows(result.drop("removed"), [(1, "", 0, 0), (2, "", 0, 0)])


def test_substring_dedup_query_matches_reference_sql(spark, sample):
    assert_same_table(
        queries.substring_dedup(spark, sample), run_sql(sample, sql.SUBSTRING_DEDUP)
    )
