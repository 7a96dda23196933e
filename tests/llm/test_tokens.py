"""Tests for token counting and sequence packing, using the tokenizers library as the reference."""

import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from quartermill.llm import queries
from quartermill.llm.bpe import tokenizer_path
from quartermill.llm.corpus import TOKENIZER
from quartermill.llm.packing import assemble_sequences, pack_documents
from quartermill.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, read_column_by_id, documents, prose
from tests.support import assert_rows, get_physical_plan, rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    "it's <|endoftext|> over",
    prose(0, 9000),
    *(prose(n, n) for n in range(40)),
]
ROWS = [*enumerate(TEXTS), (6, TEXTS[6]), (None, "no id"), (99, TEXTS[20])]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def pieces(spark):
    packed = pack_documents(
        documents(spark, ROWS), tokenizer_path(TOKENIZER), 70_000, 64
    ).persist()
    yield packed
    packed.unpersist()


def test_token_counts_match_reference_without_shuffle(spark, encode):
    counts = count_tokens(documents(spark, ROWS), tokenizer_path(TOKENIZER))
    assert_rows(
        counts, [(n, len((text or "").encode()), len(encode(text))) for n, text in ROWS]
    )
    assert "Exchange" not in get_physical_plan(counts)


def test_token_counts_query_flags_long_documents(spark, sample, encode):
    texts = read_column_by_id(sample, "documents", "text")
    counts = [(n, len(text.encode()), len(encode(text))) for n, text in texts.items()]
    assert_rows(
        queries.token_counts(spark, sample), [(*row, row[2] > 512) for row in counts]
    )


def test_sequences_are_full_and_contain_each_document_once(pieces, encode):
    sequences = assemble_sequences(pieces).orderBy("sequence_id").collect()
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {len(row.ids) for row in sequences[:-1]} == {4 * 64}
    stream = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    *docs, remainder = np.split(stream, np.flatnonzero(stream == 70_000) + 1)
    assert not len(remainder)
    assert Counter(tuple(ids[:-1]) for ids in docs) == Counter(
        tuple(encode(t)) for _, t in ROWS
    )


def test_pieces_are_contiguous_and_sorted_by_curve_key(pieces):
    ordered = pieces.orderBy("sequence_id", "offset").collect()
    for previous, current in pairwise(ordered):
        assert previous.curve_key <= current.curve_key
        assert current.offset == (previous.offset + previous.length) % 64


def test_packing_is_independent_of_partitioning(spark, pieces):
    shuffled = documents(spark, ROWS[::-1]).repartition(5)
    assert rows(
        pack_documents(shuffled, tokenizer_path(TOKENIZER), 70_000, 64)
    ) == rows(pieces)


def test_packing_query_has_valid_checksums_and_clusters_by_language(
    spark, sample, encode
):
    ids = {
        n: [*encode(text), 1]
        for n, text in read_column_by_id(sample, "documents", "text").items()
    }
    ordered = queries.packing(spark, sample).orderBy("sequence_id", "offset").collect()
    assert sum(piece.length for piece in ordered) == sum(map(len, ids.values()))
    for piece in ordered:
        tokens = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(tokens),
            len(ids[piece.doc_id]),
        )
    language_by_id = read_column_by_id(sample, "documents", "lang")
    languages = [language_by_id[piece.doc_id] for piece in ordered if piece.start == 0]
    random_baseline = sum(
        (count / len(languages)) ** 2 for count in Counter(languages).values()
    )
    assert np.mean([a == b for a, b in pairwise(languages)]) > random_baseline + 0.25
