"""Convert fixed-length array columns to and from NumPy, one Arrow batch at a time."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow list array to a matrix, one row per list; null elements become NaN."""
    return (
        pc.list_flatten(list_array)
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array, one list per row; NaN becomes null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def sample_by_hash(
    vectors: DataFrame, sample_size: int
) -> tuple[list[str], np.ndarray]:
    """Collect a deterministic sample of up to `sample_size` `id, vector` rows as ids and a matrix."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_size).collect()
    return [row["id"] for row in sample], np.array([row["vector"] for row in sample])


def sum_batch_summaries(
    df: DataFrame,
    column: str,
    summarise: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
    whole_numbers: bool = False,
) -> np.ndarray:
    """Summarise each batch of a column as a fixed-shape array and return the element-wise sum.

    The sum runs in Spark, so only one array of that shape is collected to the driver. With
    `whole_numbers`, summaries are cast to integers, so the sum is exact regardless of partitioning.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summary = summarise(to_matrix(batch[column])).ravel()
            yield pa.record_batch(
                {
                    "position": np.arange(summary.size),
                    "part": summary.astype(np.int64 if whole_numbers else np.float64),
                }
            )

    partial_type, sum_type = (
        ("bigint", "decimal(20,0)") if whole_numbers else ("double", "double")
    )
    sums = (
        df.select(column)
        .mapInArrow(summarise_partition, f"position bigint, part {partial_type}")
        .groupBy("position")
        .agg(F.sum(F.col("part").cast(sum_type)))
    )
    total = np.zeros(shape)
    for position, value in sums.collect():
        total.flat[position] = value
    return total
