"""Idempotent operations on catalog tables.

A table is replaced by writing a new version to its own folder and then pointing the catalog at it.
A failed write therefore leaves the last committed version readable, and readers of the old version
are unaffected. A pointer file next to the version folders records the current version, so a session
that starts with an empty catalog can still find it. Earlier versions are never removed.
"""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartermill.functions.columns import quote_identifier
from quartermill.sinks.versions import (
    read_current_version,
    commit_version,
    get_next_version_folder,
)
from quartermill.sources.file_store import FileStore
from quartermill.workspace import get_shared_folder, make_unique_name

CONCURRENT_WRITES = 8


def ensure_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, at `location` or by default in the warehouse."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}"
    if location:
        statement += f" LOCATION {_string_literal(location)}"
    spark.sql(statement)


def create_run_database(spark: SparkSession, label: str) -> str:
    """Create a new database on shared storage for the tables of one run, and return its name."""
    database = make_unique_name(label)
    ensure_database(spark, database, f"{get_shared_folder(spark)}/{database}")
    return database


def ensure_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    format: str = "parquet",
) -> str:
    """Create the database and an empty table if missing, and return the qualified table name."""
    name = _qualified_table_name(database, table)
    if open_table(spark, database, table) is None and not spark.catalog.tableExists(
        name
    ):
        write_table(spark.createDataFrame([], schema).limit(0), database, table, format)
    return name


def replace_rows(
    df: DataFrame, database: str, table: str, format: str = "parquet"
) -> DataFrame:
    """Replace a table's rows, preserving its definition, including any grants and comments."""
    spark = df.sparkSession
    schema = spark.table(ensure_table(spark, database, table, df.schema, format)).schema
    typed_df = df.select(
        [F.col(quote_identifier(field.name)).cast(field.dataType) for field in schema]
    )
    return write_table(typed_df, database, table, format)


def write_table(
    df: DataFrame,
    database: str,
    table: str,
    format: str = "parquet",
    notes: DataFrame | None = None,
) -> DataFrame:
    """Replace a table's data and schema, creating its database if needed, and return the table.

    `notes` holds metadata for this version, such as its sources, and is committed with the data.
    """
    return _publish(
        df,
        database,
        table,
        _get_database_location(df.sparkSession, database),
        format,
        notes,
    )


def write_tables(
    tables: Mapping[str, DataFrame], database: str, format: str = "parquet"
) -> dict[str, DataFrame]:
    """Replace several tables concurrently, so that small writes do not leave the cluster idle.

    Every write is attempted before the first failure is raised. Returns the tables by name.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    location = _get_database_location(spark, database)

    def write(table: str) -> DataFrame:
        return _publish(tables[table], database, table, location, format)

    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = {
            table: pool.submit(inheritable_thread_target(spark)(write), table)
            for table in tables
        }
    return {table: future.result() for table, future in futures.items()}


def open_table(spark: SparkSession, database: str, table: str) -> DataFrame | None:
    """Return a table, registering it in the catalog if needed, or None if it is unpublished."""
    store = _get_table_store(_get_database_location(spark, database), table)
    if (version := read_current_version(store)) is None:
        return None
    if spark.catalog.tableExists(name := _qualified_table_name(database, table)):
        return spark.table(name)
    return _register_table(spark, name, store, version)


def register_published_tables(spark: SparkSession, database: str) -> None:
    """Register all tables that earlier sessions published to a database."""
    for folder in FileStore(_get_database_location(spark, database)).folders():
        open_table(spark, database, folder.rstrip("/"))


def read_table_metadata(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read the metadata (`notes`) written with the current version of a table."""
    store = _get_table_store(_get_database_location(spark, database), table)
    if (version := read_current_version(store)) is None:
        raise FileNotFoundError(f"{database}.{table} has not been published")
    return spark.read.parquet(store.address(f"{version['folder']}_notes"))


def write_with_quarantine(
    df: DataFrame,
    reason_col: str,
    database: str,
    table: str,
    evidence: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Replace `table` with rows where `reason_col` is null, and `<table>_quarantine` with the rest.

    The `evidence` columns appear only in the quarantine table. A single write produces both
    tables, so together they contain exactly the input rows, and a failed write changes neither.
    Returns the valid and quarantine tables, in that order.
    """
    spark = df.sparkSession
    output_df = df.withColumns(
        {name: F.when(F.isnotnull(reason_col), F.col(name)) for name in evidence}
    )
    store = FileStore(
        f"{_get_database_location(spark, database)}/{table.lower()}_judged"
    )
    folder = get_next_version_folder(store)
    output_df.withColumn("_rejected", F.isnotnull(reason_col)).write.parquet(
        store.address(folder), partitionBy="_rejected"
    )
    commit_version(store, {"folder": folder})

    def register(name: str, partition: str, schema: StructType) -> DataFrame:
        store.create(partition)
        name = _qualified_table_name(database, name)
        _unregister_table(spark, name)
        return spark.catalog.createTable(
            name, store.address(partition), "parquet", schema
        )

    return (
        register(
            table, f"{folder}/_rejected=false/", df.drop(reason_col, *evidence).schema
        ),
        register(f"{table}_quarantine", f"{folder}/_rejected=true/", df.schema),
    )


def _publish(
    df: DataFrame,
    database: str,
    table: str,
    location: str,
    format: str,
    notes: DataFrame | None = None,
) -> DataFrame:
    spark = df.sparkSession
    store = _get_table_store(location, table)
    name = _qualified_table_name(database, table)
    folder = get_next_version_folder(store)
    table_exists = spark.catalog.tableExists(name)
    if table_exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise FileExistsError(
            f"Not replacing {name}, whose files belong to the catalog"
        )
    schema = df.schema.toNullable()
    df.write.save(store.address(folder), format)
    if notes is not None:
        notes.write.parquet(store.address(f"{folder}_notes"))
    prev_version = read_current_version(store) or {}
    version = {"folder": folder, "format": format, "schema": schema.jsonValue()}
    commit_version(store, version)

    # If the format and schema are unchanged, switch to the new version atomically.
    if (
        table_exists
        and prev_version.get("format") == format
        and spark.table(name).schema == schema
    ):
        spark.sql(
            f"ALTER TABLE {name} SET LOCATION {_string_literal(store.address(folder))}"
        )
        return spark.table(name)
    if table_exists:
        _unregister_table(spark, name)
    return _register_table(spark, name, store, version)


def _register_table(
    spark: SparkSession, name: str, store: FileStore, version: Mapping
) -> DataFrame:
    path = store.address(version["folder"])
    schema = StructType.fromJson(version["schema"])
    return spark.catalog.createTable(name, path, version["format"], schema)


def _unregister_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog, leaving its files in place."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "EXTERNAL"
    ):
        spark.sql(f"DROP TABLE {name}")


def _get_table_store(location: str, table: str) -> FileStore:
    return FileStore(f"{location}/{table.lower()}")


def _string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _get_database_location(spark: SparkSession, database: str) -> str:
    ensure_database(spark, database)
    return unquote(spark.catalog.getDatabase(quote_identifier(database)).locationUri)


def _qualified_table_name(database: str, table: str) -> str:
    return f"{quote_identifier(database)}.{quote_identifier(table)}"
