"""Incrementally refresh the published table of all data lines, preserving last known good rows.

A failed download leaves that file's rows unchanged, and an interrupted write leaves the whole
table unchanged. Digests of the published files are stored as metadata and updated with the table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.ingest.data_files import DATA_FILE_PREFIX, parse_data_files
from quartermill.mirror.planning import FILE_KEY
from quartermill.operators.lookups import enrich_skewed, join_wide
from quartermill.sinks.tables import open_table, read_table_metadata, write_table
from quartermill.workspace import materialize

TABLE = "data_lines"


def refresh_data_lines(
    downloads: DataFrame,
    database: str,
    format: str = "parquet",
    vet: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Load new and changed data files from the `folder, name, content, error` downloads.

    Returns an `outcome` for each published or incoming file: `not_offered`, `failed`, `unchanged`
    or `loaded`. The first call creates the table; later calls skip the write if nothing is loaded.
    `vet` is a validation hook applied to all rows before writing. Validation and write errors propagate.
    """
    spark = downloads.sparkSession
    downloads = downloads.filter(F.col("name").startswith(DATA_FILE_PREFIX))
    digest = F.when(F.isnull("error"), F.sha2("content", 256))
    incoming_digests = downloads.select(
        *FILE_KEY, digest.alias("new"), F.lit(True).alias("offered")
    )
    published = open_table(spark, database, TABLE)
    if published is None:
        published_digests = incoming_digests.select(
            *FILE_KEY, F.col("new").alias("digest")
        ).limit(0)
    else:
        published_digests = read_table_metadata(spark, database, TABLE)
    outcome = (
        F.when(F.isnull("offered"), "not_offered")
        .when(F.isnull("new"), "failed")
        .when(F.col("new") == F.col("digest"), "unchanged")
        .otherwise("loaded")
    )
    files = materialize(
        published_digests.join(incoming_digests, FILE_KEY, "full").select(
            *FILE_KEY,
            F.coalesce("new", "digest").alias("digest"),
            outcome.alias("outcome")
        )
    )

    changed_files = files.filter(F.col("outcome") == "loaded")
    if published is None or not changed_files.isEmpty():
        contents = join_wide(
            changed_files.select(FILE_KEY),
            downloads.select(*FILE_KEY, "content"),
            FILE_KEY,
        )
        rows = parse_data_files(contents).drop("raw_text")
        if published is not None:
            with_outcome = enrich_skewed(
                published, changed_files, FILE_KEY, ["outcome"]
            )
            rows = (
                with_outcome.filter(F.isnull("outcome"))
                .drop("outcome")
                .unionByName(rows)
            )
        write_table(
            vet(rows), database, TABLE, format, notes=files.drop("outcome").dropna()
        )
    return files.drop("digest")
