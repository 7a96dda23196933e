"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

import zlib

from quartermill.llm import queries
from quartermill.llm.abuse_grammar import PRIOR_WEIGHTS
from quartermill.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    prose,
    write_corpus,
)
from tests.support import make_df

CLAUSES = {
    "You are an IDIOT.": [["insult", "target"]],
    "What a moron": [["insult"]],
    "I’ll hurt you!": [["threat", "target"]],
    "He said hello. You loser.": [["insult", "target"]],
    "No, you idiot": [["insult", "target"]],
    "Not a moron but a jerk": [["insult", "negated"], ["insult"]],
    'An open " quote\nyou idiot': [["insult", "target"]],
}
HARMLESS = {
    "You are not an idiot.": [["insult", "negated", "target"]],
    "They called the referee a moron.": [["insult", "reported"]],
    'The note read "Go away. I will kill you" in red.': [
        ["threat", "reported", "target"]
    ],
    "I will never hurt you": [["threat", "negated", "target"]],
    "This will kill the process": [["threat"]],
    "Thank you for the punch": [],
}


def test_grammar_scores_clauses_rather_than_words(spark):
    expected = CLAUSES | HARMLESS | dict.fromkeys(EDGE_CASE_TEXTS, [])
    texts = list(expected)
    for row in score_toxicity(documents(spark, enumerate(texts))).collect():
        assert row.clauses == expected[texts[row.doc_id]]
        assert 0 < row.score < 1 and (row.score >= 0.7) == (
            texts[row.doc_id] in CLAUSES
        )


def test_scoring_does_not_truncate_long_text_or_drop_rows(spark):
    rows = [
        (None, prose(0, 50_000) + ". You idiot."),
        (1, "You idiot."),
        (1, "You idiot."),
    ]
    scores = [row.score for row in score_toxicity(documents(spark, rows)).collect()]
    assert len(scores) == 3 and len(set(scores)) == 1


def test_fit_learns_insults_and_ignores_cooccurring_words_in_near_duplicates(spark):
    texts = [
        f"{prose(n, 30)} zorg{suffix}"
        for n, suffix in enumerate(["le", "les", "ling"] * 2)
    ]
    texts += [f"the quince zorgle {prose(n, 3)}" for n in range(10)]
    texts += [f"the {prose(n, 30)}" for n in range(60)] + EDGE_CASE_TEXTS
    labels = [(n, int(n < 16)) for n in range(len(texts))] + [
        (0, 0),
        (20, None),
        (None, 1),
    ]
    docs = documents(spark, enumerate(texts))
    model = fit_toxicity(docs, make_df(spark, "doc_id bigint, toxic int", labels))
    assert (
        model.insults == ["zorg-"] and model.weights["insult"] > PRIOR_WEIGHTS["insult"]
    )
    scored = score_toxicity(
        documents(spark, [(0, "a quince"), (1, "a zorgish one")]), model
    )
    assert {(row.doc_id, row.score >= 0.7) for row in scored.collect()} == {
        (0, False),
        (1, True),
    }


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = {n: zlib.crc32(str(n).encode()) % 3 == 1 for n in range(60)}
    texts = [
        (n, prose(n, 9) + " zorgle" * is_held_out)
        for n, is_held_out in held_out.items()
    ]
    labels = [(n, 1, int(is_held_out)) for n, is_held_out in held_out.items()]
    data_dir = write_corpus(tmp_path, documents=texts, labels=labels)
    result = queries.toxicity(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == held_out
    assert not any(row.predicted for row in result)


def test_recall_and_precision_on_held_out_labels(spark, sample):
    labels = read_column_by_id(sample, "labels", "toxic")
    held_out = queries.toxicity(spark, sample).filter("held_out").collect()
    pairs = [
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) >= 0.75
        and true_pos / (true_pos + false_pos) >= 0.9
    )
