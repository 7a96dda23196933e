"""A two-level index from URLs to their records in web archives.

Captures are sorted by a key that starts with the reversed host, so a site's pages are contiguous,
and written as compressed blocks of JSON lines. Each file has a sidecar sparse index with the first
and last key of every block. A manifest stores the key range of each file. A lookup is a binary
search at both levels, followed by one range read per block that may contain the key.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quartermill.llm.warc import (
    FILE_BYTES,
    ORIGIN_COLUMNS,
    LOCATION_COLUMNS,
    MemberReader,
    write_members,
)
from quartermill.operators.batches import to_record_batches, iter_rows, spread
from quartermill.sources.file_store import FileStore

INDEX_PREFIX = "index/"
MANIFEST_FILE = "manifest.json"
BLOCK_LINES = 128

_CAPTURE_SCHEMA = """page_id bigint, url string, digest string, file string, offset bigint, length bigint,
    origin_file string, origin_offset bigint, origin_length bigint"""
# Skips the scheme and user, and captures the host, the port, and the path with its query.
_URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)([^/?#]*)([^#]*)"


def url_key(url: Column) -> Column:
    """The sort key of a URL: `https://www.Example.org/a?z=1&b=2#c` gives `org,example)/a?b=2&z=1`.

    The scheme, user, default port and fragment are dropped. Any string has a key, null as if empty.
    """
    url = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]", "%20")
    host, port, path_and_query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    labels = F.split(F.regexp_replace(F.lower(host), r"^www[0-9]*\.|\.$", ""), r"\.")
    parts = F.split(path_and_query, r"\?", 2)
    query = F.array_join(F.sort_array(F.split(F.get(parts, 1), "&")), "&")
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.concat_ws("?", F.coalesce(F.nullif(parts[0], F.lit("")), F.lit("/")), query),
    )


def write_index(
    captures: DataFrame,
    store: FileStore,
    block_lines: int = BLOCK_LINES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Index the captures. The manifest is written last, so readers see either the old or new index.

    Captures with the same key may be split across files, so a hot URL does not cause task skew.
    """

    def iter_blocks(
        lines: Iterator[tuple[str, str]],
    ) -> Iterator[tuple[tuple[str, str], bytes]]:
        while block := list(islice(lines, block_lines)):
            content = "".join(f"{key} {capture}\n" for key, capture in block)
            yield (block[0][0], block[-1][0]), content.encode()

    def write_partition(
        lines: Iterator[tuple[str, str]],
    ) -> Iterator[tuple[str, str, str]]:
        for name, members in write_members(
            store, INDEX_PREFIX, ".cdxj.gz", iter_blocks(lines), file_bytes
        ):
            block_index = [
                (*key_range, offset, length) for key_range, offset, length in members
            ]
            store.write(
                INDEX_PREFIX, _block_index_name(name), json.dumps(block_index).encode()
            )
            yield block_index[0][0], block_index[-1][1], name

    capture = F.to_json(
        F.struct("page_id", "url", "digest", *LOCATION_COLUMNS, *ORIGIN_COLUMNS)
    )
    lines = captures.select(
        url_key(F.col("url")).alias("key"), capture.alias("capture")
    )
    lines = lines.repartitionByRange("key", "capture").sortWithinPartitions(
        "key", "capture"
    )
    files = _map_partitions(
        lines, write_partition, "first string, last string, file string"
    ).collect()
    store.write(INDEX_PREFIX, MANIFEST_FILE, json.dumps(sorted(files)).encode())


def lookup_captures(urls: DataFrame, store: FileStore) -> DataFrame:
    """Return the captures matching the key of any `url`, once each. Unknown URLs produce no rows."""
    manifest = _read_json(store, MANIFEST_FILE)

    def find_blocks(keys: Iterator[tuple[str]]) -> Iterator[tuple]:
        cached_name = block_index = None
        for (key,) in keys:
            for _, _, name in _find_covering_entries(manifest, key):
                if name != cached_name:
                    cached_name, block_index = name, _read_json(
                        store, _block_index_name(name)
                    )
                yield from (
                    (name, *block[2:], key)
                    for block in _find_covering_entries(block_index, key)
                )

    def read_matching_lines(block_requests: Iterator[tuple]) -> Iterator[tuple[str]]:
        with MemberReader(store, INDEX_PREFIX) as reader:
            for block, rows in groupby(block_requests, itemgetter(0, 1, 2)):
                keys = {row[3] for row in rows}
                lines = (
                    line.partition(" ")
                    for line in reader.read(*block).decode().split("\n")
                )
                yield from ((capture,) for key, _, capture in lines if key in keys)

    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
    keys = keys.repartitionByRange("key").sortWithinPartitions("key")
    block_requests = _map_partitions(
        keys, find_blocks, "file string, offset bigint, length bigint, key string"
    )
    block_requests = spread(block_requests, "file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    lines = _map_partitions(block_requests, read_matching_lines, "line string")
    return lines.select(F.inline(F.array(F.from_json("line", _CAPTURE_SCHEMA))))


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply a generator function to the row tuples of each partition."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: to_record_batches(func(iter_rows(batches)), arrow_schema),
        schema,
    )


def _find_covering_entries(entries: Sequence[Sequence], key: str) -> Sequence[Sequence]:
    """Binary search sorted `(first, last, ...)` entries for those whose range contains the key."""
    start = bisect_left(entries, key, key=itemgetter(1))
    return entries[start : bisect_right(entries, key, key=itemgetter(0))]


def _block_index_name(name: str) -> str:
    return name.replace(".cdxj.gz", ".blocks.json")


def _read_json(store: FileStore, name: str) -> list:
    with store.open(INDEX_PREFIX, name) as file:
        return json.loads(file.read())
