"""A dataset is a folder with one `<table>.parquet` file or directory per table in `SCHEMAS`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.session import clone_session, get_conf_bytes

_NOTICE_SCHEMA = """revision_id bigint, series_id string, year int, period string, value double,
    footnote_codes string, withdrawn boolean, released_at timestamp_ntz,
    received_at timestamp_ntz"""

SCHEMAS = {
    "observations": """series_id string, year int, period string, value double,
        footnote_codes string, released_at timestamp_ntz""",
    "revisions": _NOTICE_SCHEMA,
    "later_revisions": _NOTICE_SCHEMA,
    "series_catalog": """series_id string, family_id bigint, unit string, sector_id bigint,
        measure_code string, area string, seasonal string, base_year int, begin_year int,
        end_year int, replaced_by string, title string""",
    "sectors": "sector_id bigint, parent_id bigint, sector_name string",
    "code_labels": "kind string, code string, label string",
    "listing_pages": "folder string, url string, crawled_at timestamp_ntz, html string",
    "remote_files": """url string, folder string, name string, content binary,
        last_modified string, error string""",
    "stored_files": "folder string, name string, modified_ms bigint, content binary",
    "transfer_log": """attempt_id bigint, run_id bigint, host string, folder string, name string,
        phase string, started_at timestamp_ntz, duration_ms bigint, bytes_copied bigint,
        source_ms bigint, error string""",
    "population_docs": """area string, saved_at timestamp_ntz,
        data array<struct<area_name: string, year: bigint, population: double>>""",
    "population_replies": "reply_id bigint, area string, fetched_at timestamp_ntz, body string",
}

SERIES_TABLES = ("observations", "series_catalog")
MIRROR_TABLES = ("listing_pages", "remote_files", "stored_files")

BATCH_BYTES = 8 * 1024**3

# Spark sizes input splits by bytes on disk, but these rows take only a few bytes on disk and over
# a hundred during a sort. Cap the split size so that each task reads about a million rows at most.
SPLIT_BYTES = {"observations": 4 * 1024**2, "revisions": 16 * 1024**2}
FILES_PER_TASK = 32
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table with its declared schema and a bounded input split size."""

    def scan(session: SparkSession) -> DataFrame:
        return session.read.schema(SCHEMAS[table]).parquet(
            f"{data_dir}/{table}.parquet"
        )

    split_bytes = SPLIT_BYTES.get(table)
    if (
        split_bytes is None
        or get_conf_bytes(spark, _MAX_PARTITION_BYTES_KEY) <= split_bytes
    ):
        return scan(spark)
    # A scan uses its own session's split settings, so cloning leaves the caller's config unchanged.
    # The union binds the result to the caller's session, and its empty side is optimised away.
    scan_session = clone_session(
        spark,
        {
            _MAX_PARTITION_BYTES_KEY: split_bytes,
            _OPEN_COST_KEY: split_bytes // FILES_PER_TASK,
        },
    )
    return scan(spark).limit(0).unionByName(scan(scan_session))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several dataset tables in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def get_table_fingerprint(spark: SparkSession, data_dir: str, table: str) -> int | None:
    """Hash the paths, sizes and modification times of a table's files for change detection."""
    files_df = spark.read.load(
        f"{data_dir}/{table}.parquet", "binaryFile", recursiveFileLookup=True
    )
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def stream_table(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a dataset table as a stream, with about `batch_bytes` of files per micro-batch."""
    # The file stream source rejects a single-file path but accepts a glob matching only that file.
    pattern = f"{data_dir}/{table}[.]parquet"
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(pattern)
