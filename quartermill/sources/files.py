"""List and read the files of a store in parallel."""

import hashlib
import io
from collections import deque
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quartermill.operators.batches import to_record_batches, iter_rows, spread
from quartermill.sources.file_store import FileStore
from quartermill.workspace import materialize

PART_BYTES = 4 * 1024**2
# Number of subfolders a task visits before returning the rest to be redistributed.
FOLDERS_PER_WALK = 500

_PATH_FIELDS = [("folder", pa.string()), ("name", pa.string())]
_MANIFEST_SCHEMA = pa.schema(
    [*_PATH_FIELDS, ("size_bytes", pa.int64()), ("modified_ms", pa.int64())]
)
_DIGEST_SCHEMA = pa.schema(
    [*_PATH_FIELDS, ("size_bytes", pa.int64()), ("md5", pa.string())]
)
_CONTENT_SCHEMA = pa.schema([*_PATH_FIELDS, ("content", pa.binary())])
_PART_SCHEMA = pa.schema(
    [*_PATH_FIELDS, ("start", pa.int64()), ("content", pa.binary())]
)


def scan_manifest(
    folders_df: DataFrame, store: FileStore, deleted: bool = False
) -> DataFrame:
    """List the files in each distinct `folder` as `folder, name, size_bytes, modified_ms`.

    Empty and hidden files are included. A missing folder yields no rows; any other listing error
    fails the job, because a folder mistaken for empty would be downloaded again in full.
    With `deleted`, list soft-deleted files instead, so that their space can be reclaimed.
    """

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            (folder, *file)
            for (folder,) in iter_rows(batches)
            for file in store.files(folder, deleted)
        )
        return to_record_batches(files, _MANIFEST_SCHEMA)

    distinct_df = spread(folders_df.select("folder").distinct(), "folder")
    return distinct_df.mapInArrow(list_files, from_arrow_schema(_MANIFEST_SCHEMA))


def scan_tree(
    spark: SparkSession, store: FileStore, per_walk: int = FOLDERS_PER_WALK
) -> DataFrame:
    """Build a manifest by recursively listing a store's folders, including hidden ones.

    Listing runs on the executors. Unvisited folders are repartitioned for the next iteration.
    """

    def walk(folders: Iterator[tuple[str]]) -> Iterator[tuple]:
        queue = deque(folder for (folder,) in folders)
        remaining_visits = len(queue) + per_walk
        while queue and remaining_visits:
            folder, remaining_visits = queue.popleft(), remaining_visits - 1
            yield from ((folder, *file) for file in store.files(folder))
            queue.extend(store.folders(folder))
        yield from ((folder, None, None, None) for folder in queue)

    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(walk(iter_rows(batches)), _MANIFEST_SCHEMA)

    unvisited_df = spark.range(1, numPartitions=1).select(F.lit("").alias("folder"))
    manifests = []
    while True:
        listing_df = materialize(
            unvisited_df.mapInArrow(walk_partition, from_arrow_schema(_MANIFEST_SCHEMA))
        )
        manifests.append(listing_df.where(F.isnotnull("name")))
        remaining_df = listing_df.where(F.isnull("name")).select("folder")
        if remaining_df.isEmpty():
            return reduce(DataFrame.union, manifests)
        unvisited_df = spread(remaining_df, "folder")


def read_files(manifest_df: DataFrame, store: FileStore) -> DataFrame:
    """Read each file in a manifest in full as `folder, name, content`, including hidden files."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = ((*path, store.read(*path)) for path in iter_rows(batches))
        return to_record_batches(files, _CONTENT_SCHEMA)

    return manifest_df.select("folder", "name").mapInArrow(
        read_partition, from_arrow_schema(_CONTENT_SCHEMA)
    )


def digest_files(manifest_df: DataFrame, store: FileStore) -> DataFrame:
    """Checksum each file in a manifest in chunks, returning `folder, name, size_bytes, md5`."""

    def digest_file(folder: str, name: str) -> tuple[str, str, int, str]:
        with store.open(folder, name) as file:
            return (
                folder,
                name,
                file.size(),
                hashlib.file_digest(file, "md5").hexdigest(),
            )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            (digest_file(*path) for path in iter_rows(batches)), _DIGEST_SCHEMA
        )

    paths_df = spread(manifest_df.select("folder", "name"), "folder", "name")
    return paths_df.mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))


def read_table_parts(
    manifest_df: DataFrame,
    store: FileStore,
    part_bytes: int = PART_BYTES,
    skip_blank: bool = True,
) -> DataFrame:
    """Read text files that start with a header line as `folder, name, start, content`.

    Large files are split on line boundaries into parts of about `part_bytes` and read in parallel.
    Every part begins with the file's header, so each can be parsed independently. The header
    is the first non-blank line, or the first line if `skip_blank` is false.
    """

    def read_part(folder: str, name: str, start: int) -> tuple[str, str, int, bytes]:
        content = _read_part(
            store.open(folder, name), start, start + part_bytes, skip_blank
        )
        return folder, name, start, content

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            (read_part(*part) for part in iter_rows(batches)), _PART_SCHEMA
        )

    last_byte = F.greatest(F.col("size_bytes") - 1, F.lit(0))
    offsets = F.explode(F.sequence(F.lit(0), last_byte, F.lit(part_bytes))).alias(
        "start"
    )
    ranges_df = spread(
        manifest_df.select("folder", "name", offsets), "folder", "name", "start"
    )
    return ranges_df.mapInArrow(read_parts, from_arrow_schema(_PART_SCHEMA))


def _read_part(file: pa.NativeFile, start: int, end: int, skip_blank: bool) -> bytes:
    """Return the header followed by the data lines that begin in the byte range [start, end)."""
    with io.BufferedReader(file) as reader:
        header = next(
            (line for line in reader if line.strip(b" \t\r\n") or not skip_blank), b""
        )
        if start > reader.tell():
            reader.seek(start - 1)
            reader.readline()
        if reader.tell() >= end:
            return header
        return header + reader.read(end - 1 - reader.tell()) + reader.readline()
