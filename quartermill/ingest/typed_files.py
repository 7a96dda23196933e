"""Publish mirrored files with per-file schema inference.

Raw tables combine files with the same name, so one inconsistent folder widens a column to string
for all of them. Here types are inferred per file. A mirror has far too many files for one catalog
table each, so all rows share a single table. Each cell is a struct with one field per type, of
which only the field for its column's type is populated. `read_typed_file` reads any file back as
a regular DataFrame.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.times import epoch_micros
from quartermill.ingest import profiling
from quartermill.ingest.cell_types import ALL_TYPES, preferred_type, cast_cell
from quartermill.mirror.planning import FILE_KEY
from quartermill.operators.lookups import enrich_skewed
from quartermill.sinks.tables import open_table, read_table_metadata, write_table
from quartermill.workspace import materialize

TABLE = "typed_rows"


def publish_typed_files(
    files: DataFrame, database: str, format: str = "parquet"
) -> None:
    """Overwrite the `folder, name, cells` table from the files' `folder, name, content`.

    A file may span several input rows, each starting with its header. Its types are inferred from
    all of its cells. Strings are not trimmed; blank and missing cells are null.
    """
    tables = materialize(
        profiling.split_tables(files.filter(profiling.is_published_table()))
    )
    column_type = preferred_type(F.col("fits"), ALL_TYPES).alias("column_type")
    column = F.struct("position", "column_name", column_type)
    schemas = materialize(
        profiling.profile_columns(
            tables, [*FILE_KEY, "position", "column_name"], ALL_TYPES
        )
        .groupBy(FILE_KEY)
        .agg(F.sort_array(F.collect_list(column)).alias("schema"))
    )

    def build_cell(column: Column, field: Column) -> Column:
        cell_type = F.when(F.trim(field) != "", column["column_type"])
        values = (
            F.when(cell_type == dtype, cast_cell(field, dtype)).alias(dtype)
            for dtype in (*ALL_TYPES, "string")
        )
        return F.struct(*values)

    fields = F.slice(F.split("line", "\t"), 1, F.size("schema"))
    rows = (
        enrich_skewed(tables.select(*FILE_KEY, "lines"), schemas, FILE_KEY, ["schema"])
        .select(*FILE_KEY, "schema", F.explode("lines").alias("line"))
        .select(*FILE_KEY, F.zip_with("schema", fields, build_cell).alias("cells"))
    )
    write_table(rows, database, TABLE, format, notes=schemas)


def read_typed_file(
    spark: SparkSession, database: str, folder: str, name: str
) -> DataFrame:
    """Read one published file with its own column names and types."""
    file_filter = (F.col("folder") == folder) & (F.col("name") == name)
    metadata = read_table_metadata(spark, database, TABLE).filter(file_filter).first()
    if metadata is None:
        raise FileNotFoundError(f"{folder}{name} is not published in {database}")
    columns = [
        F.col("cells")[index][dtype].alias(col_name)
        for index, col_name, dtype in metadata["schema"]
    ]
    return open_table(spark, database, TABLE).filter(file_filter).select(columns)


def describe_typed_files(spark: SparkSession, database: str) -> DataFrame:
    """Return each published column's 1-based `position` and `column_type, filled_cells, largest`.

    `largest` is the maximum, with booleans as 0 or 1 and dates and timestamps as Unix epoch
    seconds. It is null for string columns.
    """
    cell = F.col("cell")
    key_cols = [*FILE_KEY, "position"]
    timestamp = F.coalesce(cell["timestamp"], cell["date"].cast("timestamp_ntz"))
    numeric_fields = (
        cell[dtype].cast("double") for dtype in ("int", "bigint", "double", "boolean")
    )
    numeric_value = F.coalesce(*numeric_fields, epoch_micros(timestamp) / 1e6)
    column_stats = (
        open_table(spark, database, TABLE)
        .select(*FILE_KEY, F.posexplode("cells").alias("position", "cell"))
        .groupBy(key_cols)
        .agg(F.count(numeric_value) + F.count(cell["string"]), F.max(numeric_value))
        .toDF(*key_cols, "filled_cells", "largest")
    )
    columns = read_table_metadata(spark, database, TABLE).select(
        *FILE_KEY, F.inline("schema")
    )
    return columns.join(column_stats, key_cols, "left").select(
        *FILE_KEY,
        (F.col("position") + 1).alias("position"),
        "column_type",
        F.zeroifnull("filled_cells").alias("filled_cells"),
        "largest",
    )
