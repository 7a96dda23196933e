"""Store each area's latest valid API response as a JSON snapshot for downstream reports."""

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quartermill.functions.json_text import valid_json
from quartermill.functions.text import UTF_8, decode_content
from quartermill.functions.times import epoch_micros
from quartermill.operators.batches import to_record_batches, iter_rows, spread
from quartermill.operators.cleaning import explode_records, flatten_struct
from quartermill.population.replies import parse_replies
from quartermill.sources.file_store import VERSION_METADATA_PREFIX, FileStore
from quartermill.sources.files import read_files
from quartermill.workspace import materialize

SNAPSHOT_SUFFIX = "_data.json"

_OUTCOME_SCHEMA = pa.schema(
    [
        ("area", pa.string()),
        ("file_name", pa.string()),
        ("reply_id", pa.int64()),
        ("size_bytes", pa.int64()),
        ("md5", pa.string()),
        ("rejected", pa.int64()),
    ]
)


def snapshot_name(area: str) -> str:
    """Return an area's snapshot file name, with percent signs and slashes URL-encoded."""
    return area.replace("%", "%25").replace("/", "%2F") + SNAPSHOT_SUFFIX


def store_snapshots(responses: DataFrame, folder: str) -> DataFrame:
    """Write each area's latest valid response byte for byte, unless the existing snapshot is newer.

    Returns one row per area: `area, file_name`, the `reply_id, size_bytes, md5` of its current
    snapshot, and the number of `rejected` responses.
    """
    store = FileStore(folder)
    is_valid = F.col("valid")
    store.create()

    def upsert_snapshot(area: str, response: dict | None, rejected_count: int) -> tuple:
        name, metadata = snapshot_name(area), None
        if store.exists(VERSION_METADATA_PREFIX, name):
            metadata = json.loads(store.read(VERSION_METADATA_PREFIX, name))
        if response and (
            metadata is None
            or [response["fetched_us"], response["reply_id"]] >= metadata[:2]
        ):
            *version, content = response.values()
            metadata = [*version, len(content), hashlib.md5(content).hexdigest()]
            # Write metadata first so an older response cannot overwrite this one after a crash.
            store.write(VERSION_METADATA_PREFIX, name, json.dumps(metadata).encode())
            store.write("", name, content)
        return (
            area,
            area + SNAPSHOT_SUFFIX,
            *(metadata[1:] if metadata else [None] * 3),
            rejected_count,
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            (upsert_snapshot(*row) for row in iter_rows(batches)), _OUTCOME_SCHEMA
        )

    fetched_us = epoch_micros("fetched_at").alias("fetched_us")
    response_struct = F.struct(
        fetched_us, "reply_id", F.col("body").cast("binary").alias("content")
    )
    latest_by_area = (
        responses.withColumn("valid", valid_json("body"))
        .groupBy("area")
        .agg(
            F.max(F.when(is_valid, response_struct)).alias("reply"),
            F.count_distinct(F.when(~is_valid, F.col("reply_id"))).alias("rejected"),
        )
    )
    return materialize(
        spread(latest_by_area, "area").mapInArrow(
            write_partition, from_arrow_schema(_OUTCOME_SCHEMA)
        )
    )


def read_documents(manifest: DataFrame, store: FileStore) -> DataFrame:
    """Read the single-line or multiline JSON files in a manifest as `folder, name, data`."""
    files = read_files(manifest, store).withColumn(
        "body", decode_content("content", UTF_8)
    )
    return parse_replies(files.drop("content"))


def scan_snapshot(spark: SparkSession, folder: str, area: str) -> DataFrame:
    """Read an area's snapshot as `area_name, year, population`. Return no rows if it is missing."""
    store = FileStore(folder)
    name = snapshot_name(area)
    files = spark.range(int(store.exists(name=name)), numPartitions=1)
    document = read_documents(
        files.withColumns({"folder": F.lit(""), "name": F.lit(name)}), store
    )
    return flatten_struct(explode_records(document.select("data"), "data"), "data")
