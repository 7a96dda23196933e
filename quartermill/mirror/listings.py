"""Parse a source's HTML directory listings to discover the available files."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.functions.columns import ColumnLike
from quartermill.functions.names import is_file_name
from quartermill.operators.cleaning import explode_records
from quartermill.operators.timelines import Timeline

# Case-insensitive prefix of published file names.
FILE_PREFIX = "pr"
# Matches a link to a published file. The file name comes from the anchor text, not the href.
LINK_PATTERN = '<a[^>]*href="[^"]*">({prefix}[^<]+)</a>'


def extract_link_names(html: ColumnLike, prefix: str = FILE_PREFIX) -> Column:
    """Extract the raw anchor text of every matching link on a page, including duplicates."""
    pattern = "(?i)" + LINK_PATTERN.format(prefix=re.escape(prefix))
    return F.regexp_extract_all(html, F.lit(pattern), 1)


def extract_file_names(html: ColumnLike, prefix: str = FILE_PREFIX) -> Column:
    """Extract the distinct, safe file names on a page, or an empty array if the page is null."""
    names = F.array_distinct(F.filter(extract_link_names(html, prefix), is_file_name))
    return F.coalesce(names, F.array())


def extract_links(
    pages: DataFrame, html_col: str = "html", prefix: str = FILE_PREFIX
) -> DataFrame:
    """Explode pages to one row per link, with the anchor text as `name`, and drop the HTML."""
    return pages.withColumn(
        "name", F.explode(extract_link_names(html_col, prefix))
    ).drop(html_col)


def filter_file_names(files: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Keep the rows whose `name` is a safe file name and is not excluded."""
    return files.filter(is_file_name("name") & ~F.col("name").isin(*exclude))


def distinct_files(files: DataFrame) -> DataFrame:
    """Return the distinct `folder, name` pairs."""
    return files.select("folder", "name").distinct()


def file_paths(
    files: DataFrame, base_url_col: str = "url", folder_col: str = "folder"
) -> DataFrame:
    """Set `url` to each file's source URL and `path` to its path in the mirror."""
    return files.withColumns(
        {"url": F.concat(base_url_col, "name"), "path": F.concat(folder_col, "name")}
    )


def latest_listings(
    pages: DataFrame, prefix: str = FILE_PREFIX, allow_empty: bool = False
) -> DataFrame:
    """Return the latest listing for each folder as `folder, url, names, refused`.

    An empty listing is far more likely to be an outage than a publisher removing every file,
    so it is marked `refused` unless `allow_empty` is set. A failed crawl is always refused.
    """
    latest_page = F.max_by(F.struct("url", "html"), "crawled_at").alias("page")
    is_refused = F.isnull("page.html") if allow_empty else F.size("names") == 0
    return (
        pages.groupBy("folder")
        .agg(latest_page)
        .withColumn("names", extract_file_names("page.html", prefix))
        .select("folder", "page.url", "names", is_refused.alias("refused"))
    )


def listed_files(listings: DataFrame) -> DataFrame:
    """Explode listings to one `folder, name, url` row per file."""
    files = explode_records(listings, "names").withColumnRenamed("names", "name")
    return file_paths(files).select("folder", "name", "url")


def classify_links(pages: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """Count each page's links by name and classify them as file, URL, directory or unsafe."""
    name = F.col("name")
    link_type = (
        F.when(is_file_name(name), "file")
        .when(name.contains("://"), "url")
        .when(name.endswith("/"), "directory")
        .otherwise("unsafe")
    )
    return (
        extract_links(pages, prefix=prefix)
        .groupBy("folder", "crawled_at", "name", "url")
        .agg(F.count("*").alias("links"))
        .withColumn("verdict", link_type)
        .withColumn("file_url", F.when(is_file_name(name), F.concat("url", name)))
        .drop("url")
    )


def detect_listing_changes(pages: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """List the files that were `added`, `removed` or `returned` between consecutive crawls.

    An empty listing is treated as an outage, not as the removal of every file.
    """
    crawls = pages.select(
        "folder", "crawled_at", extract_file_names("html", prefix).alias("names")
    )
    crawls = Timeline(["folder"], "crawled_at").previous(
        crawls.filter(F.size("names") > 0), "names", "before"
    )
    changed_names = F.concat(
        F.array_except("names", "before"), F.array_except("before", "names")
    )
    changes = crawls.select(
        "folder",
        "crawled_at",
        F.size(F.array_except("names", "before")).alias("appeared"),
        F.posexplode(changed_names).alias("position", "name"),
    )
    # A file's additions and removals alternate, so appearing after a prior change means `returned`.
    changes = Timeline(["folder", "name"], "crawled_at").previous(
        changes, F.lit(True), "known"
    )
    change_type = (
        F.when(F.col("position") >= F.col("appeared"), "removed")
        .when(F.col("known"), "returned")
        .otherwise("added")
    )
    return changes.select(
        "folder", "crawled_at", "name", change_type.alias("change_type")
    )
