import inspect

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quartermill.llm import queries
from quartermill.llm.bpe import tokenizer_path
from quartermill.llm.corpus import DOCUMENT_COLUMNS, TOKENIZER
from tests.llm.support import documents, prose, write_corpus

JOBS = [
    job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
]


def test_each_stage_produces_expected_output(spark, tmp_path):
    # The low-quality text, benchmark item and email address are synthetic.
    item, original = prose(-1, 20), prose(7, 100)
    texts = {n: prose(n, 100) for n in range(2, 200)}
    texts |= {
        200: "### | " * 50,
        201: None,
        202: "",
        203: original,
        204: f"{original} baba",
    }
    texts |= {
        205: f"{prose(205, 80)} {item}",
        206: f"{prose(206, 100)} user@example.org",
    }
    texts |= {207: prose(207, 20_000), None: prose(208, 100)}
    labels = [(n, 1, 0) for n in range(200)]
    data_dir = write_corpus(tmp_path, labels=labels, benchmark=[(0, item)])
    docs_df, dropped_ids = documents(spark, [*texts.items(), (9, texts[9])]), []
    for name, stage in corpus_pipeline.STAGES:
        input_ids = {row.doc_id for row in docs_df.collect()}
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        dropped_ids.append(input_ids - {row.doc_id for row in docs_df.collect()})
        assert name == "packing" or docs_df.columns == list(DOCUMENT_COLUMNS)
    assert dropped_ids == [{200, 201, 202}, {203, 204}, {205}, set(), set()]

    def decode_packed_text(doc_id: int) -> str:
        chunks = docs_df.filter(docs_df.doc_id == doc_id).orderBy("start").collect()
        token_ids = np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4")
        return Tokenizer.from_file(tokenizer_path(TOKENIZER)).decode(token_ids[:-1])

    assert (
        decode_packed_text(206) == f"{prose(206, 100)} [EMAIL]"
        and decode_packed_text(9) == texts[9]
    )


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
