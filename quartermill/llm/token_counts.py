"""Count tokens per document without a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quartermill.llm.bpe import BATCH_BYTES, Encoder, load_vocabulary
from quartermill.llm.words import text_chunks, select_texts


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id, n_bytes, n_tokens` for each row, using a byte-level BPE tokenizer file.

    Texts are not truncated, and no BOS or EOS token is added. Null and empty texts have zero
    tokens. Duplicate rows and null ids are preserved. Only the driver needs access to the file.
    """
    vocabulary = load_vocabulary(tokenizer_path)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for chunk in text_chunks(batches, BATCH_BYTES):
            byte_lengths = pc.binary_length(chunk["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": byte_lengths,
                    "n_tokens": encoder.count(chunk),
                }
            )

    return select_texts(docs).mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
