"""TSV and JSON readers for ad hoc inspection of published statistics files.

Spark's readers skip hidden files and tolerate malformed input, so jobs read from a manifest
instead; see `sources.files`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quartermill.functions.json_text import STRICT_JSON_OPTIONS
from quartermill.functions.text import LATIN_1
from quartermill.session import default_settings, get_target_parallelism


def get_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that cap file listing parallelism to avoid launching one task per folder."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_target_parallelism(
            spark
        )
    }


def scan_tsv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    trim: bool = False,
    **options: object,
) -> DataFrame:
    """Read Latin-1, tab-separated files with a header line and no quoting.

    Without a schema, column names come from the header and types are inferred in an extra pass.
    With `trim`, the parser strips surrounding whitespace, which allows filter pushdown. Additional
    options are passed to Spark's CSV reader and override these defaults.
    """
    reader = spark.read.options(
        sep="\t",
        header=True,
        quote="",
        encoding=LATIN_1,
        inferSchema=schema is None,
        ignoreLeadingWhiteSpace=trim,
        ignoreTrailingWhiteSpace=trim,
    )
    with default_settings(spark, get_listing_settings(spark)):
        return reader.options(**options).csv(path, schema)


def scan_json_document(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read files that each contain one JSON object, possibly multiline, as one row per file."""
    return spark.read.options(multiLine=True, **STRICT_JSON_OPTIONS).json(path, schema)
