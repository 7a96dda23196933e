"""Snapshot the current contents of the live sources as a dataset.

The snapshot can be audited against the mirror, previewed, or used as a sync source without further
requests to the publishers' servers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.mirror.listings import latest_listings, listed_files
from quartermill.mirror.servers import LiveServer
from quartermill.population.replies import fetch_replies
from quartermill.sources.web import WebClient


def download_sources(
    sources: DataFrame, endpoints: DataFrame, client: WebClient, data_dir: str
) -> DataFrame:
    """Download each `folder, url` source's page and files, and each `area, url` endpoint's response.

    Writes `listing_pages`, `remote_files` and `population_replies` to `data_dir`, where they must
    not already exist. Returns one row per request: `kind, url, size_bytes, md5, error`.
    """

    def write_and_summarise(
        responses: DataFrame, table: str, kind: str, payload_column: str
    ) -> DataFrame:
        path = f"{data_dir}/{table}.parquet"
        responses.write.parquet(path)
        stored = responses.sparkSession.read.schema(responses.schema).parquet(path)
        size_bytes = F.octet_length(payload_column).cast("bigint")
        return stored.select(
            F.lit(kind).alias("kind"),
            "url",
            size_bytes.alias("size_bytes"),
            F.md5(payload_column).alias("md5"),
            "error",
        )

    server = LiveServer(client)
    pages = server.crawl(sources)
    files = server.download(listed_files(latest_listings(pages)))
    return (
        write_and_summarise(pages, "listing_pages", "listing", "html")
        .union(write_and_summarise(files, "remote_files", "file", "content"))
        .union(
            write_and_summarise(
                fetch_replies(endpoints, client), "population_replies", "reply", "body"
            )
        )
    )
