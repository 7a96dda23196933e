"""Pack documents into training sequences in Hilbert curve order.

Each text is tokenized once and materialized. Only keys and lengths are range-sorted; a cumulative
sum then gives each document's offset in a global token stream, which is split into sequences. Every
sequence except the last is full, and the result is independent of the input partitioning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    pack,
    concat_ranges,
    unpack,
)
from quartermill.llm.bpe import BATCH_BYTES, Encoder, Vocabulary, load_vocabulary
from quartermill.llm.hilbert import HilbertKeyEncoder
from quartermill.llm.words import binary_array, text_chunks, select_texts
from quartermill.operators.running import aggregate_preceding
from quartermill.workspace import materialize

_PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, curve_key bigint, ids binary"""


def pack_documents(
    docs: DataFrame, tokenizer: str, eos_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces at sequence boundaries.

    Returns one row per piece with `doc_id, start, length, doc_tokens`, its `sequence_id` and
    `offset` in that sequence, the document's `curve_key`, and the token `ids` as little-endian
    32-bit integers. Sequence IDs start at 0. Ties on `curve_key` are broken by `doc_id`, nulls
    first. A null or empty text yields only the EOS token. Input rows are not deduplicated.
    """
    if sequence_length < 1:
        raise ValueError("A sequence needs at least one token")
    vocabulary = load_vocabulary(tokenizer)
    id_dtype = np.min_scalar_type(max(vocabulary.size - 1, eos_id))
    bundles = _tokenize(select_texts(docs), vocabulary, eos_id, id_dtype)
    bundles = materialize(bundles.withColumn("bundle", F.monotonically_increasing_id()))
    documents = bundles.select(
        "bundle", F.posexplode("documents").alias("row", "document")
    )
    sort_columns = ["curve_key", "doc_id", "doc_tokens", "bundle", "row"]
    documents = documents.select("bundle", "row", "document.*")
    positions_df = aggregate_preceding(
        documents, [], sort_columns, sums={"position": F.col("doc_tokens")}
    )

    def split_bundle(bundle: pa.Table, positions: pa.Table) -> pa.Table:
        token_ids = unpack(bundle["ids"][0].as_py(), id_dtype)[0].astype("<u4")
        return _split_at_sequence_boundaries(
            token_ids, positions.sort_by("row"), sequence_length
        )

    tokens_by_bundle = bundles.select(F.col("bundle").alias("number"), "ids").groupBy(
        "number"
    )
    return tokens_by_bundle.cogroup(positions_df.groupBy("bundle")).applyInArrow(
        split_bundle, _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one `sequence_id, ids, doc_ids, offsets` row per sequence."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _tokenize(
    texts: DataFrame, vocabulary: Vocabulary, eos_id: int, id_dtype: type
) -> DataFrame:
    """Tokenize texts into one row (bundle) per batch: `documents` metadata and packed `ids`."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        key_encoder = HilbertKeyEncoder(vocabulary.size)
        for chunk in text_chunks(batches, BATCH_BYTES):
            cursor = 0
            for token_ids, offsets in encoder.encode(chunk):
                doc_ids = chunk["doc_id"][
                    cursor : (cursor := cursor + len(offsets) - 1)
                ]
                documents = pa.StructArray.from_arrays(
                    [doc_ids, key_encoder(token_ids, offsets), np.diff(offsets) + 1],
                    ["doc_id", "curve_key", "doc_tokens"],
                )
                documents = pa.ListArray.from_arrays([0, len(documents)], documents)
                packed = pack(
                    np.insert(token_ids.astype(id_dtype), offsets[1:], eos_id)
                )
                yield pa.record_batch({"documents": documents, "ids": [packed]})

    document_type = "struct<doc_id: bigint, curve_key: bigint, doc_tokens: bigint>"
    return texts.mapInArrow(
        tokenize_batches, f"documents array<{document_type}>, ids binary"
    )


def _split_at_sequence_boundaries(
    token_ids: np.ndarray, documents: pa.Table, sequence_length: int
) -> pa.Table:
    """Split documents at sequence boundaries, given their concatenated token IDs."""
    sizes = documents["doc_tokens"].to_numpy()
    positions = documents["position"].fill_null(0).to_numpy()
    first_sequence_ids = positions // sequence_length
    piece_counts = (positions + sizes - 1) // sequence_length - first_sequence_ids + 1
    sequence_ids = concat_ranges(first_sequence_ids, piece_counts)
    rows = segment_ids(lengths_to_offsets(piece_counts))
    starts = np.maximum(positions[rows], sequence_ids * sequence_length)
    lengths = (
        np.minimum((positions + sizes)[rows], (sequence_ids + 1) * sequence_length)
        - starts
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"].take(rows),
            "start": starts - positions[rows],
            "length": lengths,
            "doc_tokens": sizes[rows],
            "sequence_id": sequence_ids,
            "offset": starts % sequence_length,
            "curve_key": documents["curve_key"].take(rows),
            "ids": binary_array(token_ids, lengths_to_offsets(lengths)),
        }
    )
