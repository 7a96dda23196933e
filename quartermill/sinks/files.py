"""Write and delete individual files in parallel.

Both operations run eagerly and return materialized results, so actions on the results never
repeat the work. Both are safe to retry after the loss of an executor.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.operators.batches import iter_rows
from quartermill.sources.file_store import FileStore
from quartermill.workspace import materialize


def put_files(files: DataFrame, store: FileStore) -> DataFrame:
    """Write each row's raw `content` to `folder` + `name`, with mtime `modified_ms` if given.

    Returns the rows without `content` and with an `error` column. One failure does not stop the
    other writes. Rows that already have an error, such as failed downloads, keep it and are skipped.
    """
    mtime_cols = ["modified_ms"] if "modified_ms" in files.columns else []
    return _apply_file_operation(
        files, store.write, ["folder", "name", "content", *mtime_cols]
    )


def delete_files(files: DataFrame, store: FileStore) -> DataFrame:
    """Delete each row's `folder` + `name` from the store. Returns the rows with any `error`."""
    return _apply_file_operation(files, store.delete, ["folder", "name"])


def raise_on_errors(results: DataFrame) -> DataFrame:
    """Raise OSError if any row has an `error`; otherwise return the rows without that column."""
    failures = results.filter(F.isnotnull("error"))
    failure = failures.first()
    if failure is not None:
        raise OSError(
            f"{failures.count()} file(s) failed, "
            f"such as {failure['folder']}{failure['name']}: {failure['error']}"
        )
    return results.drop("error")


def _apply_file_operation(
    files: DataFrame, operation: Callable, arg_cols: Sequence[str]
) -> DataFrame:
    if "error" not in files.columns:
        files = files.withColumn("error", F.lit(None).cast("string"))
    output_schema = files.drop("content").schema.toNullable()
    output_cols = output_schema.names

    def try_operation(upstream_error: str | None, *args: object) -> str | None:
        if upstream_error is None:
            try:
                operation(*args)
            except (OSError, ValueError, TypeError) as exc:
                return str(exc)
        return upstream_error

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = [
                try_operation(*row)
                for row in iter_rows([batch.select(["error", *arg_cols])])
            ]
            yield batch.select(output_cols).set_column(
                output_cols.index("error"), "error", pa.array(errors, pa.string())
            )

    return materialize(files.mapInArrow(process_batches, output_schema))
