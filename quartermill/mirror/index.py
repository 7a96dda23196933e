"""Build and publish the HTML index page for each mirrored folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.text import escape_html
from quartermill.operators.batches import spread
from quartermill.sinks.files import put_files
from quartermill.sources.file_store import FileStore

# Index file name, page template and per-file link template.
INDEX_PAGE = "index.html"
PAGE_FORMAT = "<html><body><ul>%s</ul></body></html>"
LINK_FORMAT = "<li><a href='%1$s'>%1$s</a></li>"


def build_index_pages(manifest: DataFrame) -> DataFrame:
    """Build `folder, files, html` with sorted, escaped links to all files except the index page."""
    names = F.sort_array(F.collect_list(F.nullif("name", F.lit(INDEX_PAGE))))
    links = F.transform(
        "names", lambda name: F.format_string(LINK_FORMAT, escape_html(name))
    )
    return (
        manifest.groupBy("folder")
        .agg(names.alias("names"))
        .select(
            "folder",
            F.size("names").cast("bigint").alias("files"),
            F.format_string(PAGE_FORMAT, F.array_join(links, "")).alias("html"),
        )
    )


def publish_index_pages(manifest: DataFrame, store: FileStore) -> DataFrame:
    """Write or overwrite each folder's index page and return `folder, files, html, name, error`."""
    pages = spread(build_index_pages(manifest), "folder").withColumns(
        {"name": F.lit(INDEX_PAGE), "content": F.col("html").cast("binary")}
    )
    return put_files(pages, store)
