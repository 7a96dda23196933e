import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quartermill.llm import queries, sql
from quartermill.llm.capture_index import lookup_captures, url_key, write_index
from quartermill.llm.corpus import SCHEMAS
from quartermill.llm.warc import parse_record, read_records, write_archives
from quartermill.sources.file_store import FileStore
from tests.llm.support import run_sql, write_corpus
from tests.support import assert_rows, assert_same_table, make_df

# Synthetic pages. One payload looks like a WARC record, and one URL attempts header injection.
SHARED = "é" * 50
NESTED = "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
PAGES = [
    (5, "https://www.example.org/a?z=1&b=2", SHARED),
    (3, "http://example.org/other", SHARED),
    (7, "http://example.com/", "y" * 99),
    (8, "http://example.com/", "y" * 99),
    (9, None, None),
    (10, "not a url\r\nWARC-Type: revisit", NESTED),
    (11, "http://büro.example/😀 ", "z" * 2_000_000),
    *((100 + n, "http://hot.example/", f"{n % 5}" * 200) for n in range(40)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("crawl")
    rows = [*PAGES, PAGES[0], (None, "http://anonymous.example/", SHARED)]
    pages = (
        make_df(spark, SCHEMAS["pages"], rows)
        .coalesce(2)
        .withColumn("digest", F.lit("extra"))
    )
    captures = write_archives(pages, FileStore(str(folder)), file_bytes=4000)
    write_index(captures, FileStore(str(folder)), block_lines=2, file_bytes=500)
    return folder


def fetch(spark, archive: Path, *urls: str):
    store = FileStore(str(archive))
    urls_df = make_df(spark, "url string", [(url,) for url in urls])
    return read_records(lookup_captures(urls_df, store), store).drop("url")


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected = {
        "https://me@WWW.Example.org:443/A?z=1&b=2#top": "org,example)/A?b=2&z=1",
        "http://a.b.example:8080": "example,b,a:8080)/",
        "example.org?q": "org,example)/?q",
        "two words": "two%20words)/",
        None: ")/",
    }
    urls_df = make_df(spark, "url string", [(url,) for url in expected])
    assert_rows(urls_df.withColumn("key", url_key(F.col("url"))), expected.items())


def test_lookup_resolves_revisits_and_ignores_unknown_urls(spark, archive):
    urls = (
        "http://example.org/a?b=2&z=1",
        "http://anonymous.example",
        "a.a",
        "zz.zz",
        "example.org",
    )
    revisit_row = (5, "revisit", 3, SHARED.encode())
    null_id_row = (None, "response", None, SHARED.encode())
    assert_rows(fetch(spark, archive, *urls), [revisit_row, revisit_row, null_id_row])


def test_lookup_handles_url_spanning_multiple_index_blocks_and_files(spark, archive):
    assert len(list(archive.glob("index/*.cdxj.gz"))) > 3
    result = fetch(spark, archive, "http://hot.example/", "https://hot.example")
    assert_rows(result.select("page_id"), [(100 + n,) for n in range(40)])


def test_archives_can_be_read_sequentially(archive):
    records = []
    for path in archive.glob("archives/*.warc.gz"):
        buffer = gzip.decompress(path.read_bytes())
        while buffer:
            headers, payload = parse_record(buffer)
            buffer = buffer[
                buffer.index(b"\r\n\r\n") + 4 + int(headers["Content-Length"]) :
            ]
            assert buffer.startswith(b"\r\n\r\n")
            records.append(
                headers | {"found": f"sha256:{hashlib.sha256(payload).hexdigest()}"}
            )
            buffer = buffer[4:]
    digests = {
        r["WARC-Record-ID"]: r["found"] for r in records if r["WARC-Type"] == "response"
    }
    assert len(records) == len(PAGES) + 2
    for record in records:
        response_id = record.get("WARC-Refers-To", record["WARC-Record-ID"])
        assert digests[response_id] == record["WARC-Payload-Digest"]


def test_warc_round_trip_query_matches_reference_sql(spark, tmp_path):
    folder = write_corpus(tmp_path, pages=PAGES)
    assert_same_table(
        queries.warc_round_trip(spark, folder), run_sql(folder, sql.WARC_ROUND_TRIP)
    )
