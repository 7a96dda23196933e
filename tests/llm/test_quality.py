"""Test the Kneser-Ney model against a reference, and the perplexity and rule-based filters."""

import math
from collections import Counter, defaultdict
from contextlib import closing
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest

from quartermill.llm import kneser_ney, quality, queries
from quartermill.llm.host_rules import (
    METRIC_COLUMNS,
    apply_quality_rules,
    fit_beta_prior,
)
from quartermill.llm.kneser_ney import BEGIN, END
from quartermill.llm.quality import classify_quality, compute_perplexities
from quartermill.workspace import get_shared_folder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    prose,
    split_words,
)
from tests.support import assert_rows, make_df


def ngrams(tokens: list[int], order: int) -> list[tuple]:
    padded = [BEGIN] * (order - 1) + tokens
    return [tuple(padded[start : start + order]) for start in range(len(tokens))]


def fit_reference_model(
    texts: list[list[int]], order: int, vocabulary_size: int, base_weight=lambda _: 1
):
    counts = {order: Counter(gram for text in texts for gram in ngrams(text, order))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(gram[1:] for gram in counts[length + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for length, table in counts.items():
        n = Counter(table.values())
        discounts[length] = [
            0,
            *kneser_ney.estimate_discounts(np.array([n[1], n[2], n[3], n[4]])),
        ]
        for gram, count in table.items():
            counts_by_context[gram[:-1]].append(count)

    def probability(gram: tuple) -> float:
        lower_order_prob = (
            probability(gram[1:])
            if gram[1:]
            else base_weight(gram[0]) / (vocabulary_size - END)
        )
        if not (context_counts := counts_by_context[gram[:-1]]):
            return lower_order_prob
        count = counts[len(gram)][gram]
        discount = discounts[len(gram)]
        backoff_mass = sum(discount[min(c, 3)] for c in context_counts)
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(context_counts)

    return probability


def test_discounts_follow_chen_and_goodman():
    discounts = kneser_ney.estimate_discounts(np.array([100, 50, 20, 10]))
    assert discounts == pytest.approx((0.5, 1.4, 2))
    assert (
        kneser_ney.estimate_discounts(np.array([9, 3, 0, 0]))
        == kneser_ney.FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order, fan_out", [(1, 2), (3, 3), (4, 5)])
def test_sharded_scores_match_reference_model(spark, order, fan_out):
    rng = np.random.default_rng(0)
    texts = [
        [*(2 + np.minimum(rng.zipf(1.4, n), 297)).tolist(), END] for n in range(90)
    ]
    streams = [
        (n, kneser_ney.pack_stream(np.concatenate(texts[n::6]))) for n in range(6)
    ]
    blocks_df = make_df(spark, "block bigint, stream binary", streams).coalesce(2)
    model = kneser_ney.train(
        blocks_df.filter("block < 4"), 300, order, shards=5, fan_out=fan_out
    )
    probability = fit_reference_model(
        [text for n in range(4) for text in texts[n::6]], order, 300
    )
    assert sum(
        probability((3,) * (order - 1) + (w,)) for w in range(END, 300)
    ) == pytest.approx(1)
    for row in kneser_ney.score(model, blocks_df).collect():
        block_texts = texts[row.block :: 6]
        expected = [
            -sum(math.log(probability(gram)) for gram in ngrams(t, order))
            for t in block_texts
        ]
        assert row.n_tokens == list(
            map(len, block_texts)
        ) and row.surprise == pytest.approx(expected)


def test_large_counts_are_stored_exactly(spark):
    texts = [[3] * 70_000 + [END], [*range(3, 400), END], [4, 3] * 300 + [END]]
    streams = [
        (n, kneser_ney.pack_stream(np.array(text))) for n, text in enumerate(texts)
    ]
    blocks_df = make_df(spark, "block bigint, stream binary", streams).coalesce(2)
    probability = fit_reference_model(texts, 3, 1000)
    with closing(kneser_ney.train(blocks_df, 1000, 3, shards=3)) as model:
        scored_df = kneser_ney.score(model, blocks_df)
        neg_log_probs = {row.block: row.surprise for row in scored_df.collect()}
    for n, text in enumerate(texts):
        expected = -sum(math.log(probability(gram)) for gram in ngrams(text, 3))
        assert neg_log_probs[n] == pytest.approx([expected])


def stored_files(spark) -> set[Path]:
    folders = get_shared_folder(spark), spark.conf.get("spark.sql.warehouse.dir")
    paths = (
        path for folder in folders for path in Path(urlsplit(folder).path).rglob("*")
    )
    return {path for path in paths if path.is_file()}


def test_multi_pass_scoring_bounds_disk_usage_and_preserves_scores(spark, monkeypatch):
    # The synthetic words are all unique, so the tokenized data is larger than the raw text.
    texts = [" ".join(f"w{1000 * n + k}" for k in range(1000)) for n in range(200)]
    text_bytes = sum(map(len, texts))
    docs_df = documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, "w1 w2"), (None, None)]
    )
    trusted_df = make_df(spark, "doc_id bigint", [(n,) for n in range(12)])
    single_pass = Counter(compute_perplexities(docs_df, trusted_df).collect())
    existing_files = stored_files(spark)
    disk_usage = []
    original_score = kneser_ney.score

    def count_new_bytes() -> int:
        return sum(path.stat().st_size for path in stored_files(spark) - existing_files)

    def measure_and_score(*args):
        disk_usage.append(count_new_bytes())
        return original_score(*args)

    monkeypatch.setattr(quality, "TURN_BYTES", text_bytes // 2)
    monkeypatch.setattr(kneser_ney, "score", measure_and_score)
    assert (
        Counter(compute_perplexities(docs_df, trusted_df).collect()) == single_pass
        and single_pass.total() == 203
    )
    assert max(disk_usage) < text_bytes and len(disk_usage) == 3
    assert count_new_bytes() < text_bytes / 20


def test_drops_temporary_tables_on_failure(spark, monkeypatch):
    def fail(*_):
        raise RuntimeError("Scoring failed")

    tables_before = spark.sql("SHOW TABLES").collect()
    monkeypatch.setattr(kneser_ney, "score", fail)
    with pytest.raises(RuntimeError, match="Scoring failed"):
        compute_perplexities(
            documents(spark, [(0, "a b")]),
            make_df(spark, "doc_id bigint", [(0,)]),
            order=1,
        )
    assert spark.sql("SHOW TABLES").collect() == tables_before


def test_large_training_vocabulary_is_not_truncated(spark):
    # Each text has 1,000 synthetic words unique to it. All but the last text are trusted.
    texts = [list(range(1000 * n + 10, 1000 * n + 1010)) for n in range(121)]
    docs_df = documents(
        spark, enumerate(" ".join(f"w{word}" for word in text) for text in texts)
    )
    trusted_df = make_df(spark, "doc_id bigint", [(n,) for n in range(120)])
    rows = compute_perplexities(docs_df, trusted_df, block_bytes=200_000).collect()
    training_texts = [
        [*texts[row.doc_id], END]
        for row in rows
        if row.doc_id < 120 and not row.held_out
    ]
    n_distinct_tokens = len({token for text in training_texts for token in text})
    assert n_distinct_tokens > 2**16 and len(rows) == len(texts)

    def base_weight(token: int) -> float:
        return (len(training_texts) * (1 if token == END else 1000) + 1) / (
            len(training_texts) * 1001 + 256
        )

    probability = fit_reference_model(
        training_texts, 3, END + n_distinct_tokens + 1, base_weight
    )
    row_by_split = {(row.held_out, row.doc_id == 120): row for row in rows}
    for row in row_by_split.values():
        grams = ngrams([*texts[row.doc_id], END], 3)
        # All words from the third on are equally likely.
        neg_log_probs = [
            -math.log(probability(grams[index])) for index in (0, 1, 2, -1)
        ]
        expected = math.exp(np.average(neg_log_probs, weights=[1, 1, 998, 1]))
        assert row.perplexity == pytest.approx(expected)


def test_rejects_low_quality_text_with_per_language_thresholds(spark):
    # Generate low-quality text by corrupting clean text.
    words = prose(-1, 60).split()
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(np.repeat(words, 9)),
        None,
        " ",
    ]
    rows = [(n, prose(n, 60), "aa") for n in range(300)]
    rows += [(n, prose(n, 60)[::-1], "bb") for n in range(300, 500)]
    rows += [(500 + n, text, "aa") for n, text in enumerate(corrupted_texts)]
    clean_rows = [
        (600, prose(600, 30_000), "aa"),
        (601, prose(601, 60)),
        (602, prose(602, 2), "cc"),
    ]
    rows += [*clean_rows, clean_rows[1], (None, prose(603, 60), "aa")]
    trusted_df = make_df(spark, "doc_id bigint", [(n,) for n in [*range(500), 0, None]])
    result = classify_quality(
        documents(spark, rows), trusted_df, block_bytes=100_000
    ).collect()
    assert len(result) == len(rows)
    assert {row.doc_id for row in result if not row.kept} == set(range(500, 505))
    assert (
        len(
            {
                row.max_perplexity
                for row in result
                if row.doc_id in (0, 1, 300, 301, 601)
            }
        )
        == 3
    )


@pytest.mark.parametrize("n_held_out", [1, 8])
def test_small_held_out_set_gives_threshold_for_every_language(spark, n_held_out):
    rows = [(n, prose(n, 60), "aa") for n in range(60)]
    held_out_candidates = (
        documents(spark, rows).filter("pmod(xxhash64(text), 4) = 0").collect()
    )
    untrusted_ids = sorted(row.doc_id for row in held_out_candidates)[n_held_out:]
    trusted_df = make_df(
        spark, "doc_id bigint", [(n,) for n in range(60) if n not in untrusted_ids]
    )
    # Generate low-quality text by corrupting clean text.
    corrupted_text = "!! ".join(prose(-1, 60).split()).upper()
    rows += [
        (100, corrupted_text, "aa"),
        (101, corrupted_text, "bb"),
        (102, corrupted_text, None),
    ]
    result = classify_quality(documents(spark, rows), trusted_df).collect()
    assert {row.doc_id for row in result if not row.kept} == {100, 101, 102}


def test_language_with_few_held_out_texts_gets_distinct_threshold(spark):
    rows = [(n, prose(n, 60), "aa") for n in range(120)]
    rows += [(n, prose(n, 60)[::-1], "bb") for n in range(120, 160)]
    trusted_df = make_df(spark, "doc_id bigint", [(n,) for n in range(160)])
    result = classify_quality(
        documents(spark, [*rows, (160, prose(160, 60))]), trusted_df
    ).collect()
    assert len({row.max_perplexity for row in result}) == 3


def test_rejects_only_empty_documents_when_no_text_is_trusted(spark):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    result_df = classify_quality(docs_df, make_df(spark, "doc_id bigint", [])).select(
        "doc_id", "kept"
    )
    assert_rows(
        result_df,
        [(n, bool(split_words(text))) for n, text in enumerate(EDGE_CASE_TEXTS)],
    )


def test_classifier_agrees_with_labels(spark, sample):
    labels = read_column_by_id(sample, "labels", "quality")
    predictions = {
        row.doc_id: row.kept
        for row in queries.quality_classifier(spark, sample).collect()
    }
    assert np.mean([predictions[n] for n in labels if labels[n]]) >= 0.98
    assert np.mean([predictions[n] for n in labels if not labels[n]]) <= 0.1


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_quality_metrics_match_reference(spark, sample):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\r\n \n \na\n a\na",
        "a a a a",
        "a b c",
        "a b c",
        prose(0, 30_000),
    ]
    texts += [
        " ".join(words)
        for words in (unique_words, unique_words[1:], unique_words[:25] + ["a"] * 25)
    ]
    texts += read_column_by_id(sample, "documents", "text").values()
    rows = [*enumerate(texts), (3, texts[3]), (None, "#<é>")]
    result_df = apply_quality_rules(documents(spark, rows)).select(
        "doc_id", *METRIC_COLUMNS, "base_failed"
    )
    assert_rows(result_df, [(n, *reference_quality_metrics(text)) for n, text in rows])


def test_rejects_passing_pages_from_low_quality_hosts_but_not_small_hosts(spark):
    page_counts = {f"site{n}.example": (40 - n % 9, n % 9) for n in range(30)}
    page_counts |= {"HTTP://www.Spam.example/a": (2, 20), "spam.example": (2, 16)}
    page_counts |= {"new.example": (1, 2), None: (1, 30)}
    pages = [
        (text, None, source)
        for source, (n_passing, n_failing) in page_counts.items()
        for text in [prose(0, 80)] * n_passing + ["too short"] * n_failing
    ]
    docs_df = documents(spark, [(n, *page) for n, page in enumerate(pages)])
    passing_rows = apply_quality_rules(docs_df).filter("not base_failed").collect()
    assert Counter(row.host for row in passing_rows if not row.kept) == {
        "spam.example": 4
    }


def test_recovers_beta_prior_from_host_counts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 3000)
    host_stats = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 18, len(doc_counts))).tolist(),
    )
    prior = fit_beta_prior(
        make_df(spark, "documents bigint, failures bigint", host_stats)
    )
    assert prior == pytest.approx((2, 18), rel=0.15)
