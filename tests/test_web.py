"""Test the web client with local files and stubbed responses, without network access."""

import http.client
import io
import os
import socket
import urllib.error
import urllib.response

import pytest
from pyspark.sql import functions as F

from quartermill.sources.web import HttpResponse, WebClient, fetch_urls
from tests.support import make_df

CONTACT = "tests (nobody@example.org)"


class StubServer:
    """Record requests and respond with the given bodies or exceptions in order."""

    def __init__(self, *responses):
        self.answers, self.requests = list(responses), []
        self.client = WebClient(CONTACT, backoff_seconds=0, open_url=self.open_url)

    def open_url(self, request, timeout):
        self.requests.append(request)
        response = self.answers.pop(0)
        if isinstance(response, Exception):
            raise response
        return urllib.response.addinfourl(
            io.BytesIO(response), {"Last-Modified": "then"}, ""
        )


def status(code):
    return urllib.error.HTTPError("https://host.example/", code, "", {}, None)


def test_requests_set_user_agent_and_percent_encode_urls():
    server = StubServer(b"body", b"unread")
    assert server.client.request("https://host.example/pr.é x?a=%2C") == HttpResponse(
        b"body", "then"
    )
    assert server.client.request(
        "https://host.example/", headers_only=True
    ) == HttpResponse(None, "then")
    assert server.requests[0].full_url == "https://host.example/pr.%C3%A9%20x?a=%2C"
    assert [(r.method, r.get_header("User-agent")) for r in server.requests] == [
        ("GET", CONTACT),
        ("HEAD", CONTACT),
    ]


@pytest.mark.parametrize(
    ("answers", "error"),
    [
        ([status(503), http.client.IncompleteRead(b"bo"), b"body"], None),
        ([TimeoutError(), ConnectionResetError(), status(429)], "status 429"),
        ([status(404)], "status 404"),
        ([urllib.error.URLError(socket.gaierror("unknown host"))], "unknown host"),
    ],
)
def test_retries_only_transient_failures(answers, error):
    server = StubServer(*answers)
    assert server.client.request("https://host.example/").error == error
    assert len(server.requests) == len(answers)


def test_client_rejects_blank_contact():
    with pytest.raises(ValueError, match="contact"):
        WebClient(" ")


def test_fetch_urls_returns_content_or_error_per_row(spark, tmp_path):
    (tmp_path / "a b").write_bytes(b"\x00\xff")
    os.utime(tmp_path / "a b", (60, 60))
    urls = [
        (1, f"file://{tmp_path}/a b"),
        (2, f"file://{tmp_path}/none"),
        (3, None),
        (4, "junk"),
    ]
    fetched_df = fetch_urls(
        make_df(spark, "id int, url string", urls), WebClient(CONTACT)
    )
    succeeded, *failed = sorted(fetched_df.collect())
    assert succeeded[2:] == (b"\x00\xff", "Thu, 01 Jan 1970 00:01:00 GMT", None)
    assert all(row.error and row.content is None for row in failed) and len(failed) == 3


def test_tasks_per_host_do_not_exceed_connection_limit(spark):
    def fail_request(request, timeout):
        raise ValueError("offline")

    urls = [(host, f"https://{host}.example/{i}") for host in "ab" for i in range(200)]
    client = WebClient(CONTACT, connections=3, open_url=fail_request)
    fetched_df = fetch_urls(make_df(spark, "host string, url string", urls), client)
    tasks_per_host = (
        fetched_df.select("host", F.spark_partition_id())
        .distinct()
        .groupBy("host")
        .count()
    )
    assert all(1 < row["count"] <= 3 for row in tasks_per_host.collect())
