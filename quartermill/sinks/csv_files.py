"""CSV exports that spreadsheets and other tools read back unchanged."""

from pyspark.sql import DataFrame

from quartermill.sinks.versions import (
    read_current_version,
    commit_version,
    get_next_version_folder,
)
from quartermill.sources.file_store import FileStore

# Quotes are doubled as in RFC 4180, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_report(
    df: DataFrame, report_folder: str, name: str, single_file: bool = False
) -> DataFrame:
    """Write and commit a new version of the export `<report_folder>/<name>`, then read it back.

    Each file has a header, and nulls are written as empty fields. `single_file` repartitions to
    one partition, so use it only for small reports. `get_current_export_path` locates the files.
    """
    store = _get_export_store(report_folder, name)
    version_folder = get_next_version_folder(store)
    path = store.address(version_folder)
    output_df = df.repartition(1) if single_file else df
    output_df.write.options(**CSV_DIALECT).csv(path)
    commit_version(store, {"folder": version_folder})
    return df.sparkSession.read.options(**CSV_DIALECT, multiLine=True).csv(
        path, df.schema
    )


def get_current_export_path(report_folder: str, name: str) -> str:
    """Return the folder path of a report's latest committed export."""
    store = _get_export_store(report_folder, name)
    if (version := read_current_version(store)) is None:
        raise FileNotFoundError(f"{name} has not been exported to {report_folder}")
    return store.address(version["folder"])


def _get_export_store(report_folder: str, name: str) -> FileStore:
    if not name.isidentifier():
        raise ValueError(
            f"A report's name must be letters, digits and underscores: {name!r}"
        )
    return FileStore(f"{report_folder.rstrip('/')}/{name}")
