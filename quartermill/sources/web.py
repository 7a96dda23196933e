"""HTTP downloads from Spark tasks, with retries and per-host concurrency limits."""

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quartermill.operators.batches import to_record_batches, iter_rows, spread

# Characters that have special meaning in a URL and must not be percent-encoded.
URL_SAFE_CHARS = "%/:?=&+,;@!$'()*[]~"
# HTTP status codes that usually indicate a transient failure.
RETRYABLE_STATUSES = frozenset({408, 429, 500, 502, 503, 504})

RESPONSE_SCHEMA = "content binary, last_modified string, error string"


class HttpResponse(NamedTuple):
    """The result of an HTTP request."""

    content: bytes | None = None
    last_modified: str | None = None
    error: str | None = None


@dataclass(frozen=True)
class WebClient:
    """HTTP client for downloading from data publishers.

    `user_agent` should include the operator's contact details, as publishers block anonymous bots.
    `connections` limits concurrent requests per host across the whole cluster.
    `open_url` replaces `urllib.request.urlopen`, for example to add a proxy or authentication.
    """

    user_agent: str
    connections: int = 5
    attempts: int = 3
    timeout_seconds: float = 60
    backoff_seconds: float = 1
    open_url: Callable = urllib.request.urlopen

    def __post_init__(self):
        if not self.user_agent.strip():
            raise ValueError("user_agent must name a contact")
        if self.connections < 1 or self.attempts < 1:
            raise ValueError("connections and attempts must be at least 1")

    def request(self, url: str | None, headers_only: bool = False) -> HttpResponse:
        """Request a URL, retrying transient failures. Errors are returned rather than raised."""
        if not url:
            return HttpResponse(error="no address")
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                return self._send(url, headers_only)
            except urllib.error.HTTPError as http_error:
                error, is_retryable = (
                    f"status {http_error.code}",
                    http_error.code in RETRYABLE_STATUSES,
                )
            except (OSError, ValueError, http.client.HTTPException) as exc:
                cause = exc.reason if isinstance(exc, urllib.error.URLError) else exc
                error = str(cause) or type(exc).__name__
                is_retryable = isinstance(
                    cause, (TimeoutError, ConnectionError, http.client.IncompleteRead)
                )
            if not is_retryable:
                break
        return HttpResponse(error=error)

    def _send(self, url: str, headers_only: bool) -> HttpResponse:
        request = urllib.request.Request(
            urllib.parse.quote(url, safe=URL_SAFE_CHARS),
            headers={"User-Agent": self.user_agent},
            method="HEAD" if headers_only else "GET",
        )
        with self.open_url(request, timeout=self.timeout_seconds) as response:
            return HttpResponse(
                None if headers_only else response.read(),
                response.headers["Last-Modified"],
            )


def fetch_urls(
    df: DataFrame, client: WebClient, url_col: str = "url", headers_only: bool = False
) -> DataFrame:
    """Fetch each row's URL and append `content, last_modified, error` columns.

    Each host's URLs are hashed into `client.connections` buckets, each fetched sequentially by one
    task; different hosts run in parallel. A failed request sets `error` instead of failing the job.
    Every evaluation downloads again, so materialize the result before reusing it.
    """
    schema = StructType([*df.schema, *StructType.fromDDL(RESPONSE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    url_index = df.columns.index(url_col)

    def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            row + client.request(row[url_index], headers_only)
            for row in iter_rows(batches)
        )
        return to_record_batches(results, arrow_schema)

    host = F.lower(F.regexp_extract(url_col, "://([^/?]*)", 1))
    bucket = F.pmod(F.xxhash64(url_col), F.lit(client.connections))
    return spread(df, host, bucket).mapInArrow(download, schema)
