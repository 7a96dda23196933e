"""File sources for a sync: live web servers, or responses replayed from a recorded crawl."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.text import UTF_8, decode_content
from quartermill.functions.times import http_date_millis, moment
from quartermill.operators.lookups import join_wide
from quartermill.sources.web import WebClient, fetch_urls
from quartermill.workspace import materialize


class Server(Protocol):
    """Interface for fetching the files in a DataFrame with columns `folder, name, url`."""

    def headers(self, files: DataFrame) -> DataFrame:
        """Append `last_modified` without transferring any content."""

    def download(self, files: DataFrame) -> DataFrame:
        """Append `content, last_modified, error`. Content is valid only if `error` is null."""

    def describe(self, files: DataFrame) -> DataFrame:
        """Append `size_bytes, md5, modified_ms` (all null on failure) and `error`."""


@dataclass(frozen=True)
class LiveServer:
    """Fetches files from the publishers' web servers."""

    client: WebClient

    def crawl(self, sources: DataFrame) -> DataFrame:
        """Eagerly fetch the listing page for each `folder, url`. `html` is null on failure."""
        pages = fetch_urls(
            sources.select("folder", "url").distinct(), self.client
        ).select(
            "folder",
            "url",
            moment(datetime.now(UTC)).alias("crawled_at"),
            decode_content("content", UTF_8).alias("html"),
            "error",
        )
        return materialize(pages)

    def headers(self, files: DataFrame) -> DataFrame:
        return self._fetch(files, headers_only=True).drop("content", "error")

    def download(self, files: DataFrame) -> DataFrame:
        return self._fetch(files, headers_only=False)

    def describe(self, files: DataFrame) -> DataFrame:
        return _summarise_responses(self.download(files))

    def _fetch(self, files: DataFrame, headers_only: bool) -> DataFrame:
        # The URL ends in the raw file name. Encode it so "?", "#" and "%" are treated literally.
        base_url = F.left("url", F.length("url") - F.length("name"))
        encoded_name = F.replace(F.url_encode("name"), F.lit("+"), F.lit("%20"))
        requests = files.withColumn("request", F.concat(base_url, encoded_name))
        return fetch_urls(requests, self.client, "request", headers_only).drop(
            "request"
        )


class RecordedServer:
    """Replays responses from a recorded crawl, using the `match_on` columns as the join key."""

    def __init__(
        self, remote_files: DataFrame, match_on: Sequence[str] = ("folder", "name")
    ):
        error = F.coalesce("error", F.when(F.isnull("content"), "no content")).alias(
            "error"
        )
        self._keys = list(match_on)
        self.answers = remote_files.select(*match_on, "content", "last_modified", error)

    def headers(self, files: DataFrame) -> DataFrame:
        return files.join(self.answers.drop("content", "error"), self._keys, "left")

    def download(self, files: DataFrame) -> DataFrame:
        missing = files.join(self.answers.select(self._keys), self._keys, "left_anti")
        return join_wide(files, self.answers, self._keys).unionByName(
            missing.withColumn("error", F.lit("not found")), allowMissingColumns=True
        )

    def describe(self, files: DataFrame) -> DataFrame:
        summaries = _summarise_responses(self.answers).withColumn("found", F.lit(True))
        error = F.when(F.col("found"), F.col("error")).otherwise("not found")
        return files.join(summaries, self._keys, "left").select(
            *files.columns, "size_bytes", "md5", "modified_ms", error.alias("error")
        )


def _summarise_responses(responses: DataFrame) -> DataFrame:
    is_success = F.isnull("error")
    return responses.select(
        *responses.drop("content", "last_modified", "error").columns,
        F.when(is_success, F.octet_length("content").cast("bigint")).alias(
            "size_bytes"
        ),
        F.when(is_success, F.md5("content")).alias("md5"),
        F.when(is_success, http_date_millis("last_modified")).alias("modified_ms"),
        "error",
    )
