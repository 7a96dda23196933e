"""Publish mirrored files as raw tables: one table per file name, with rows from all folders.

The number of Spark jobs scales with the number of distinct file names, not the number of files.
"""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.names import table_name
from quartermill.functions.text import fully_matches, split_fields
from quartermill.ingest import profiling
from quartermill.ingest.cell_types import STABLE_TYPES, preferred_type, cast_cell
from quartermill.mirror.listings import FILE_PREFIX
from quartermill.mirror.planning import FILE_KEY
from quartermill.operators.batches import spread
from quartermill.operators.cleaning import normalize_columns
from quartermill.sinks.tables import (
    ensure_database,
    open_table,
    register_published_tables,
    write_table,
    write_tables,
)
from quartermill.sources.file_store import FileStore
from quartermill.sources.files import read_table_parts
from quartermill.sources.formats import scan_tsv
from quartermill.workspace import ROWS_PER_TASK, materialize, new_run_folder

FOLDER_COLUMN = "_folder"
LEDGER_TABLE = "load_ledger"
# Maximum number of tables whose schemas and query plans are held in memory at once.
TABLES_PER_BATCH = 64


def publish_file(
    spark: SparkSession, path: str, database: str, table: str
) -> DataFrame:
    """Overwrite a table from a single TSV file, using Spark's schema inference."""
    return write_table(normalize_columns(scan_tsv(spark, path)), database, table)


def refresh_raw_tables(
    manifest: DataFrame, store: FileStore, database: str, format: str = "parquet"
) -> DataFrame:
    """Reload tables with files added, removed or modified since the last completed load.

    Changes are detected by file size and modification time. Returns the load ledger for all
    files, which is written last.
    """
    spark = manifest.sparkSession
    state_cols = [*FILE_KEY, "size_bytes", "modified_ms"]
    register_published_tables(spark, database)
    prev_ledger = open_table(spark, database, LEDGER_TABLE)
    table_key = F.lower(table_name("name"))
    if prev_ledger is not None:
        file_states = manifest.select(state_cols).union(prev_ledger.select(state_cols))
        changed_files = file_states.groupBy(state_cols).count().filter("count = 1")
        stale_tables = materialize(
            changed_files.select(table_key.alias("table")).distinct()
        )
        if stale_tables.isEmpty():
            return prev_ledger
        manifest = manifest.join(stale_tables, table_key == F.col("table"), "left_semi")
        prev_ledger = prev_ledger.join(
            stale_tables, table_key == F.col("table"), "left_anti"
        )
    ledger = publish_raw_tables(
        read_table_parts(manifest, store), database, format=format
    )
    ledger = ledger.join(manifest.select(state_cols), FILE_KEY)
    return write_table(
        ledger.unionByName(prev_ledger) if prev_ledger else ledger,
        database,
        LEDGER_TABLE,
        format,
    )


def publish_raw_tables(
    files: DataFrame,
    database: str,
    prefix: str = FILE_PREFIX,
    skip: Sequence[str] = profiling.PROSE_FILES,
    format: str = "parquet",
) -> DataFrame:
    """Overwrite the raw tables from `folder, name, content` and return a per-file load ledger.

    A file may span several input rows, each starting with its header. Its ledger status is
    `skipped` if its name marks it as non-tabular, `rejected` if its table name or header is
    invalid, and `loaded` otherwise. Each table has the union of its files' columns, with types
    inferred from all cells. Strings are not trimmed, and `_folder` records each row's source
    folder. A table is truncated if all its files are rejected, and unchanged if it has no input files.
    """
    spark = files.sparkSession
    ensure_database(spark, database)
    staged = _stage_by_table(files, profiling.is_published_table(prefix, skip))
    ledger = materialize(_ledger(staged))

    # Staging does not check for table name collisions within a folder, so exclude those files here.
    is_collision = (F.col("status") == "rejected") & F.isnotnull("table")
    loaded = staged.join(
        ledger.filter(is_collision).select(FILE_KEY), FILE_KEY, "left_anti"
    )
    table_stats = (
        ledger.filter(
            (F.col("status") != "skipped") & fully_matches("table_name", r"\w+")
        )
        .groupBy(F.lower("table_name").alias("table"))
        .agg(F.bool_or(is_collision), F.sum("row_count"))
        .withColumn("shelf", _staging_partition())
    )
    schemas = _merge_table_schemas(loaded.filter(F.isnotnull("table")))
    schemas = table_stats.join(schemas, "table", "left").toLocalIterator()
    while batch := list(islice(schemas, TABLES_PER_BATCH)):
        tables = {}
        for table, has_collisions, row_count, partition_key, columns in batch:
            if columns:
                table_filter = (F.col("shelf") == partition_key) & (
                    F.col("table") == table
                )
                blocks = (loaded if has_collisions else staged).filter(table_filter)
                tables[table] = _align_and_cast_rows(blocks, columns).coalesce(
                    row_count // ROWS_PER_TASK + 1
                )
            elif (existing_df := open_table(spark, database, table)) is not None:
                tables[table] = existing_df.limit(0)
        write_tables(tables, database, format)
    return ledger.drop("table")


def _staging_partition() -> Column:
    """Hash `table` into a staging partition key, as the name may be too long for a directory."""
    return F.xxhash64("table")


def _stage_by_table(files: DataFrame, is_table: Column) -> DataFrame:
    """Parse all files once and stage them by `table`, so each table scans only its own partition.

    `table` is null for files that cannot be loaded regardless of name collisions with other files.
    """
    spark = files.sparkSession
    parsed = profiling.split_tables(
        files.select(
            "folder",
            "name",
            is_table.alias("wanted"),
            F.when(is_table, F.col("content")).alias("content"),
        )
    )
    lowercase_names = _lower_case("columns")
    is_valid = (
        fully_matches(table_name("name"), r"\w+")
        & ~F.array_contains("columns", "")
        & (F.size(F.array_distinct(lowercase_names)) == F.size(lowercase_names))
    )
    staged = parsed.withColumns(
        {
            "row_count": F.size("lines"),
            "table": F.when(is_valid, F.lower(table_name("name"))),
        }
    ).withColumn("shelf", _staging_partition())
    path = new_run_folder(spark, "raw_files")
    staged.write.partitionBy("shelf").parquet(path)
    return spark.read.schema(staged.schema).parquet(path)


def _ledger(staged: DataFrame) -> DataFrame:
    files = staged.groupBy("folder", "name", "wanted", "table", "columns").agg(
        F.sum("row_count").alias("row_count")
    )
    same_name_count = F.count("*").over(
        Window.partitionBy("folder", F.lower(table_name("name")))
    )
    status = (
        F.when(~F.col("wanted"), "skipped")
        .when(F.isnull("table") | (same_name_count > 1), "rejected")
        .otherwise("loaded")
    )
    is_loaded = F.col("status") == "loaded"
    return files.withColumn("status", status).select(
        "folder",
        "name",
        table_name("name").alias("table_name"),
        "status",
        F.when(is_loaded, F.array_join("columns", ",")).alias("column_names"),
        F.when(is_loaded, F.col("row_count")).alias("row_count"),
        "table",
    )


def _merge_table_schemas(loaded: DataFrame) -> DataFrame:
    """Return one row per table with its ordered columns. Case-insensitive, like the catalog."""
    column = F.struct(
        F.min("first_position").alias("position"),
        "key",
        F.min("column_name").alias("name"),
        preferred_type(F.bit_and("fits"), STABLE_TYPES).alias("type"),
    )
    # Repartition to avoid skew: a scan packs the largest staged files into one task, which would
    # then profile most of the cells.
    blocks = spread(loaded, *FILE_KEY, "part")
    return (
        profiling.profile_columns(blocks, ["table", "column_name"], STABLE_TYPES)
        .withColumn("key", F.lower("column_name"))
        .groupBy("table", "key")
        .agg(column.alias("column"))
        .groupBy("table")
        .agg(F.sort_array(F.collect_list("column")))
    )


def _align_and_cast_rows(files: DataFrame, columns: Sequence[Row]) -> DataFrame:
    """Align each file's fields with the table schema by name and cast them to the column types."""
    field_positions = F.transform(
        F.lit([column["key"] for column in columns]),
        lambda key: F.array_position(_lower_case("columns"), key).cast("int") - 1,
    )
    rows = (
        files.withColumn("places", field_positions)
        .select("folder", "places", F.explode("lines").alias("line"))
        .withColumn("fields", split_fields("line"))
    )

    def extract_cell(index: int, column: Row) -> Column:
        field = F.get("fields", F.col("places")[index])
        return cast_cell(field, column["type"]).alias(column["name"])

    folder_column = FOLDER_COLUMN
    while any(column["key"] == folder_column for column in columns):
        folder_column = f"_{folder_column}"
    cells = [extract_cell(index, column) for index, column in enumerate(columns)]
    return rows.select(*cells, F.col("folder").alias(folder_column))


def _lower_case(array_col: str) -> Column:
    return F.transform(array_col, lambda name: F.lower(name))
