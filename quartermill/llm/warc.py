"""Write pages to WARC 1.1 archives and fetch individual records with range reads.

Each record is a separate gzip member, so it can be read given only its offset and length. A
*capture* is an index row that holds a record's location.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quartermill.operators.batches import to_record_batches, iter_rows, spread
from quartermill.operators.lookups import enrich_skewed
from quartermill.sources.file_store import FileStore
from quartermill.workspace import materialize

ARCHIVE_PREFIX = "archives/"
FILE_BYTES = 64 * 1024**2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LOCATION_COLUMNS = ("file", "offset", "length")
ORIGIN_COLUMNS = ("origin_file", "origin_offset", "origin_length")

# Archives are split into chunks of this many bytes so that one task reads adjacent records.
_CHUNK_BYTES = 64 * 1024
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

_CAPTURE_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("digest", pa.string()),
        ("is_revisit", pa.bool_()),
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def write_archives(
    pages: DataFrame,
    store: FileStore,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a WARC record for each `page_id, url, html` row and return the captures.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id gets a
    response record and the others get revisit records. Captures contain `page_id, url, digest`, the
    record's location as `file, offset, length`, and, for revisits, the original response's location
    as `origin_...`.

    Null `html` and `url` values are treated as empty. Pages with a null id always get a response
    record, and duplicate rows each get their own record. Files are written atomically under unique
    names, so output from failed tasks is never read.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    originals = materialize(
        pages.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_capture(date, *page) for page in iter_rows(_slice_batches(batches))
        )
        files = write_members(store, ARCHIVE_PREFIX, ".warc.gz", records, file_bytes)
        captures = (
            (*metadata, name, *location)
            for name, members in files
            for metadata, *location in members
        )
        return to_record_batches(captures, _CAPTURE_SCHEMA)

    pages = enrich_skewed(pages, originals, ["digest"], ["original"])
    captures = materialize(
        pages.mapInArrow(write_partition, from_arrow_schema(_CAPTURE_SCHEMA))
    )
    origins = (
        captures.join(
            originals.select("digest", "original.page_id"), ["digest", "page_id"]
        )
        .groupBy("digest")
        .agg(F.min(F.struct(*LOCATION_COLUMNS)).alias("origin"))
    )
    with_origins = enrich_skewed(captures, materialize(origins), ["digest"], ["origin"])
    origin = F.when(F.col("is_revisit"), F.col("origin"))
    origin_columns = (
        origin[field].alias(name)
        for field, name in zip(LOCATION_COLUMNS, ORIGIN_COLUMNS)
    )
    return with_origins.select(
        "page_id", "url", "digest", *LOCATION_COLUMNS, *origin_columns
    )


def read_records(captures: DataFrame, store: FileStore) -> DataFrame:
    """Read each capture's record as `page_id, url, record_type, refers_to, payload`.

    A revisit gets the payload of the response it `refers_to`. Characters that are invalid in a URL
    are returned percent-encoded. The job fails if a payload does not match its record's digest.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with MemberReader(store, ARCHIVE_PREFIX) as reader, MemberReader(
            store, ARCHIVE_PREFIX
        ) as origin_reader:
            records = (
                _resolve_record(
                    reader.read(*row[:3]),
                    origin_reader.read(*row[3:]) if row[3] else None,
                )
                for row in iter_rows(batches)
            )
            yield from to_record_batches(records, _RECORD_SCHEMA)

    chunk_id = F.floor(F.col("offset") / _CHUNK_BYTES)
    locations = spread(
        captures.select(*LOCATION_COLUMNS, *ORIGIN_COLUMNS), "file", chunk_id
    )
    return locations.sortWithinPartitions(*LOCATION_COLUMNS).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def write_members(
    store: FileStore,
    folder: str,
    suffix: str,
    members: Iterable[tuple],
    file_bytes: int,
) -> Iterator[tuple[str, list[tuple]]]:
    """Write `(metadata, content)` pairs as gzip members to new files of about `file_bytes` each.

    Yields each completed file's name and the `(metadata, offset, length)` of its members.
    """

    def flush() -> tuple[str, list[tuple]]:
        name = uuid.uuid4().hex + suffix
        store.write(folder, name, buffer)
        return name, index_entries

    buffer, index_entries = bytearray(), []
    for metadata, member in members:
        member = zlib.compress(member, 3, _GZIP_WBITS)
        index_entries.append((metadata, len(buffer), len(member)))
        buffer += member
        if len(buffer) >= file_bytes:
            yield flush()
            buffer, index_entries = bytearray(), []
    if index_entries:
        yield flush()


class MemberReader:
    """Reads gzip members from files in a folder, caching the most recent file handle and member."""

    def __init__(self, store: FileStore, folder: str):
        self._store, self._folder = store, folder
        self._name = self._file = self._offset = self._member = None

    def __enter__(self) -> "MemberReader":
        return self

    def __exit__(self, *_: object) -> None:
        if self._file is not None:
            self._file.close()

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Read and decompress the given byte range of a file."""
        if name != self._name:
            self.__exit__()
            self._name, self._file, self._offset = (
                name,
                self._store.open(self._folder, name),
                None,
            )
        if offset != self._offset:
            self._member = zlib.decompress(
                self._file.read_at(length, offset), _GZIP_WBITS
            )
            self._offset = offset
        return self._member


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and HTTP response body."""
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("Not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines)
    return fields, rest[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int = 256
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _record_id(date: str, page_id: int | None, url: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {digest}').urn}>"


def _build_capture(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original: Mapping | None,
) -> tuple[tuple, bytes]:
    """Return a page's index metadata and serialized WARC record."""
    is_revisit = original is not None and page_id not in (None, original["page_id"])
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    block = (
        f"{http_header}{len(payload)}".encode()
        + _BLANK_LINE
        + (b"" if is_revisit else payload)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URL_SAFE_CHARS),
            "WARC-Refers-To-Date": date,
        }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    warc_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return (
        page_id,
        url,
        digest,
        is_revisit,
    ), warc_header + _BLANK_LINE + block + _BLANK_LINE


def _resolve_record(record: bytes, origin_record: bytes | None) -> tuple:
    (fields, payload), refers_to = parse_record(record), None
    if origin_record is not None:
        origin_fields, payload = parse_record(origin_record)
        refers_to = int(origin_fields["Page-ID"])
    if fields["WARC-Payload-Digest"] != f"sha256:{hashlib.sha256(payload).hexdigest()}":
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not fit its digest"
        )
    page_id = int(fields["Page-ID"]) if "Page-ID" in fields else None
    return page_id, fields["WARC-Target-URI"], fields["WARC-Type"], refers_to, payload
