import random

from pyspark import TaskContext

from quartermill.llm import cgk, queries
from quartermill.llm.corpus import SCHEMAS
from quartermill.llm.decontamination import find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    prose,
    split_words,
)
from tests.support import assert_rows, make_df

# A synthetic 15-word benchmark question, which allows an edit distance of up to 3.
QUESTION = "Which of these five rivers flows through more countries than any other one on earth?"


def test_returns_verified_matches_with_edit_distance_and_span(spark):
    words = QUESTION.split()
    texts = [
        f"Quiz time: {QUESTION.upper()} Guess!",
        " ".join(["so", *words[:4], "big", *words[4:9], *words[10:]]),
        " ".join(word if n % 5 != 2 else "x" for n, word in enumerate(words)),
        " ".join(word if n % 4 != 1 else "x" for n, word in enumerate(words)),
        " ".join(words[:8]),
        " ".join(words[8:]),
        f"{prose(0, 50_000)} {QUESTION}",
        "yes or no",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, QUESTION)])
    items = [(7, QUESTION), (7, QUESTION), (8, None), (9, ""), (10, "yes or no")]
    matches_df = find_contamination(
        docs_df, make_df(spark, SCHEMAS["benchmark"], items), index_bytes=40
    )
    expected = [
        (0, 0, 2, 17),
        (0, 0, 2, 17),
        (1, 2, 1, 16),
        (2, 3, 0, 15),
        (6, 0, 50_000, 50_015),
    ]
    assert_rows(
        matches_df, [(n, 7, *match) for n, *match in [*expected, (None, 0, 0, 15)]]
    )


def test_short_and_unspaced_items_use_exact_matching(spark):
    # The questions are synthetic.
    short = "Who painted the blue mill?"
    unspaced = "这五条河流中哪一条流经的国家最多"
    comma_separated = "甲河, 乙河, 丙河, 丁河, 戊河, 己河, 庚河, 哪条最长"
    texts = [
        "Quiz:  WHO painted\nthe blue mill",
        f"题目 请回答{unspaced}谢谢",
        f"{prose(0, 250_000)} {short}",
        f"请问{comma_separated}呢",
        "who painted the red mill",
        "who painted the blue millstone",
        "who painted the",
        "blue mill",
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = make_df(
        spark,
        SCHEMAS["benchmark"],
        [(7, short), (8, unspaced), (9, comma_separated), (6, "ba")],
    )
    matches_df = find_contamination(documents(spark, enumerate(texts)), benchmark_df)
    expected = [(0, 7, 1, 6), (1, 8, 1, 2), (2, 7, 250_000, 250_005), (3, 9, 0, 8)]
    assert_rows(
        matches_df, [(n, item, 0, start, end) for n, item, start, end in expected]
    )


def test_builds_indexes_on_executors_and_scans_documents_once(spark, monkeypatch):
    rows = [(n, prose(n, 20)) for n in range(6)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def build_on_executor_only(*args, build=cgk.build_indexes):
        if TaskContext.get() is None:
            raise RuntimeError("Items were indexed outside a task")
        return build(*args)

    monkeypatch.setattr(cgk, "build_indexes", build_on_executor_only)
    docs_df = documents(spark, rows)
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], rows)
    matches_df = find_contamination(
        docs_df.mapInArrow(count_rows, docs_df.schema), benchmark_df, index_bytes=200
    )
    assert_rows(matches_df, [(n, n, 0, 0, 20) for n in range(6)])
    assert rows_read.value == len(rows)


def test_empty_benchmark_returns_no_matches(spark):
    docs_df = documents(spark, [(0, QUESTION)])
    assert_rows(
        find_contamination(docs_df, make_df(spark, SCHEMAS["benchmark"], [])), []
    )


def test_detects_partial_copy_of_long_item(spark):
    item = prose(1, 6401)
    texts = [item, " ".join(item.split()[-130:]), prose(2, 500)]
    matches_df = find_contamination(
        documents(spark, enumerate(texts)),
        make_df(spark, SCHEMAS["benchmark"], [(7, item)]),
    )
    assert_rows(matches_df.drop("start", "end"), [(0, 7, 0), (1, 7, 0)])


def test_recall_meets_target_at_max_edit_distance(spark):
    rng = random.Random(0)
    items = [(n, prose(n, 10 + 3 * n)) for n in range(30)]
    rows = []
    for doc_id in range(600):
        words = items[doc_id % 30][1].split()
        for _ in range(len(words) // 5):
            index = rng.randrange(len(words))
            words[index : index + 1] = rng.choice(
                [[], ["edit"], ["edit", words[index]]]
            )
        rows.append(
            (
                doc_id,
                " ".join([prose(100 + doc_id, 40), *words, prose(999, doc_id % 3)]),
            )
        )
    rows += [(doc_id, prose(doc_id, 200)) for doc_id in range(1000, 1200)]
    matches_df = find_contamination(
        documents(spark, rows), make_df(spark, SCHEMAS["benchmark"], items)
    )
    pairs = {(row.doc_id, row.item_id) for row in matches_df.collect()}
    assert (
        pairs <= {(doc_id, doc_id % 30) for doc_id in range(600)}
        and len(pairs) >= 0.975 * 600
    )


def test_job_finds_all_exact_copies(spark, sample):
    def read_normalized_texts(table_name: str) -> dict:
        texts = read_column_by_id(sample, table_name, "text")
        return {n: f" {' '.join(split_words(text))} " for n, text in texts.items()}

    texts = read_normalized_texts("documents")
    items = read_normalized_texts("benchmark")
    exact_copies = {
        (n, item) for n in texts for item in items if items[item] in texts[n]
    }
    matches = {
        (row.doc_id, row.item_id)
        for row in queries.decontamination(spark, sample).collect()
    }
    assert (
        exact_copies
        and exact_copies <= matches
        and len(matches) <= 1.2 * len(exact_copies)
    )
