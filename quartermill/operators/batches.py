"""Helpers for steps that run I/O or linear algebra in Python tasks."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.columns import ColumnLike
from quartermill.session import get_target_parallelism

BATCH_ROWS = 10_000
BATCH_BYTES = 16 * 1024**2


def spread(df: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Repartition across the whole cluster, keeping rows with equal keys in the same partition.

    Spark sizes partitions by bytes and would put many small rows into one task, however expensive
    they are to process. Hashing the keys first prevents the optimizer from eliminating this
    repartition after a shuffle on the same keys.
    """
    return df.repartition(get_target_parallelism(df.sparkSession), F.xxhash64(*keys))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_record_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow batches, flushing on row count or binary payload size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if len(buffer) >= BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
