from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quartermill.ingest import typed_files
from quartermill.ingest.data_files import (
    parse_data_files,
    read_observations,
    scan_observations,
)
from quartermill.ingest.profiling import classify_files, infer_schemas
from quartermill.ingest.raw_tables import (
    publish_file,
    publish_raw_tables,
    refresh_raw_tables,
)
from quartermill.ingest.refresh import refresh_data_lines
from quartermill.sources.file_store import FileStore
from quartermill.sources.files import scan_manifest
from tests.support import assert_rows, make_df

FILE_SCHEMA = "folder string, name string, content binary"


def test_malformed_lines_are_retained_with_line_number_and_first_error(spark):
    # Synthetic lines, with one malformed line per parse error.
    lines = [
        "header",
        "A\t2000\tQ01\t 1.5",
        " \t",
        "A\t2000\tQ01",
        "\tx\t\t1",
        "A\t95\tQ01\t1",
    ]
    lines += ["A\t2000\t \t1", "A\t2000\tQ01\t1,5", "A\t2000\tQ01\t"]
    parsed = parse_data_files(
        make_df(spark, FILE_SCHEMA, [("a/", "f", "\r\n".join(lines).encode())])
    )
    errors = {
        4: "short_line",
        5: "no_series",
        6: "bad_year",
        7: "no_period",
        8: "bad_value",
    }
    assert_rows(
        parsed.select("line_no", "problem", "raw_text"),
        [
            (line_no, errors.get(line_no), lines[line_no - 1])
            for line_no in (2, 4, 5, 6, 7, 8, 9)
        ],
    )


def test_large_file_is_parsed_in_parallel_and_preserves_line_numbers(spark):
    lines = [
        "id\tyear\tperiod\tvalue",
        *(f"é\t2000\tQ01\t{n}" for n in range(2, 40_002)),
    ]
    files = make_df(
        spark, FILE_SCHEMA, [("a/", "pr.big", "\r\n".join(lines).encode("latin-1"))]
    )
    parsed = parse_data_files(files).withColumn("task", F.spark_partition_id())
    matches, tasks = parsed.selectExpr(
        "count_if(value = line_no)", "count(DISTINCT task)"
    ).first()
    assert matches == 40_000 and tasks > 3
    schema = infer_schemas(files).select(
        "files", "filled_cells", "empty_cells", "inferred_type"
    )
    assert_rows(schema, [(1, 40_000, 0, "string"), (1, 40_000, 0, "bigint")] * 2)


def test_large_file_is_classified_using_all_blocks(spark):
    tsv = b"\n" * 70_000 + "é\tb\n".encode() * 30_000
    files = [("", "utf8", tsv), ("", "latin1", tsv + b"prose\n" * 29_999 + b"\xe9")]
    assert_rows(
        classify_files(make_df(spark, FILE_SCHEMA, files)).drop("folder"),
        [
            ("utf8", "utf8", 190_000, 30_000, "table"),
            ("latin1", "latin1", 399_995, 60_000, "text"),
        ],
    )


def test_publish_file_creates_table_with_normalized_column_names(
    spark, tmp_path, database
):
    (tmp_path / "pr.class").write_bytes(b"class-code\t class text \n1\tpadded \n")
    table = publish_file(spark, str(tmp_path / "pr.class"), database, "classes")
    assert table.dtypes == [("class_code", "int"), ("class_text", "string")]
    assert_rows(table, [(1, "padded ")])


def test_scan_and_read_observations_exclude_deleted_files(spark, tmp_path):
    store = FileStore(f"{tmp_path}/my mirror")
    for folder in ("a/", "b c+%/", "deep/er/", "deleted é/", "returned/"):
        store.write(
            folder, "pr.data.0.Current", f"header\n{folder[0]}\t2000\tQ01\t1\n".encode()
        )
        store.write(folder, "pr.data.1.History", b"header\nold\t2000\tQ01\t1\n")
    for folder in ("deleted é/", "returned/"):
        store.delete(folder, "pr.data.0.Current")
    store.write("returned/", "pr.data.0.Current", b"header\nr\t2000\tQ01\t2\n")

    full_df = scan_observations(spark, store.root).select("series_id", "value")
    assert_rows(full_df, [("a", 1), ("b", 1), ("d", 1), ("r", 2)])
    manifest = scan_manifest(
        make_df(spark, "folder string", [("b c+%/",), ("deleted é/",)]), store
    )
    subset_df = read_observations(manifest.filter("name = 'pr.data.0.Current'"), store)
    assert_rows(subset_df, [("b", 2000, "Q01", Decimal(1), None)])


def test_raw_table_unions_files_by_column_name(spark, database):
    files = [
        ("a/", "pr.class", b"code\t class text\tweight\n01\tone \xe9 \t1\n2\n"),
        (
            "b/",
            "PR.Class",
            b"\r\nWeight\tcode\t_folder\ta.b (%)\r\n 2.5\t3\tx\t\tsurplus\r\n",
        ),
        ("c/", "pr.class", b"code\nclashes\n"),
        ("c/", "pr_class", b"code\nclashes\n"),
        ("a/", "pr.twice", b"a-b\tA b\n1\t2\n"),
        ("a/", "pr.empty", b"only\tnames\n"),
        ("a/", "pr.txt", b"prose\n"),
    ]
    load_results = publish_raw_tables(make_df(spark, FILE_SCHEMA, files), database)

    assert dict(load_results.groupBy("status").count().collect()) == {
        "loaded": 3,
        "rejected": 3,
        "skipped": 1,
    }
    assert {table.name for table in spark.catalog.listTables(database)} == {
        "pr_class",
        "pr_empty",
    }
    table = spark.table(f"{database}.pr_class")
    table = table.select(
        "code", "class_text", "weight", "_folder", "`a.b_(%)`", "__folder"
    )
    assert [dtype for _, dtype in table.dtypes][:3] == ["bigint", "string", "double"]
    assert_rows(
        table,
        [
            (1, "one é ", 1.0, None, None, "a/"),
            (2, None, None, None, None, "a/"),
            (3, None, 2.5, "x", None, "b/"),
        ],
    )

    publish_raw_tables(
        make_df(spark, FILE_SCHEMA, [("a/", "pr.class", b"code\nx\n")]), database
    )
    assert_rows(spark.table(f"{database}.pr_class"), [("x", "a/")])


def test_refresh_reloads_only_changed_tables_and_removes_stale_rows(
    spark, tmp_path, database
):
    store = FileStore(str(tmp_path))
    long_name = "pr." + "n" * 250

    def refresh(files: dict) -> dict:
        for name, content in files.items():
            store.write("a/", name, content)
        manifest = scan_manifest(make_df(spark, "folder string", [("a/",)]), store)
        assert refresh_raw_tables(manifest, store, database).count() == 3
        names = [table.name for table in spark.catalog.listTables(database)]
        return {name: spark.table(f"{database}.{name}").inputFiles() for name in names}

    files = {
        "pr.emptied": b"x\n1\n",
        "pr.same": b"x\n2020-01-31\n",
        long_name: b"x\n1e3\n",
    }
    initial_files = refresh(files)
    assert_rows(
        spark.table(f"{database}.{long_name.replace('.', '_')}"), [(1000.0, "a/")]
    )
    spark.sql(f"DROP TABLE {database}.pr_same")
    assert refresh({}) == initial_files
    assert refresh({"pr.emptied": b""})["pr_same"] == initial_files["pr_same"]
    assert_rows(spark.table(f"{database}.pr_emptied"), [])
    assert_rows(spark.table(f"{database}.pr_same"), [(date(2020, 1, 31), "a/")])


def test_infers_first_compatible_column_type_per_file(spark, database):
    columns = [
        (" +7", "2147483647", "int", 2147483647),
        ("-1", "2147483648", "bigint", 2147483648),
        (".5E1", "9223372036854775808", "double", 2.0**63),
        ("1", "1e999", "string", None),
        ("1969-12-31", "1970-01-02", "date", 86_400),
        ("1970-01-01", "1970-01-01T00:01:00.5", "timestamp", 60.5),
        ("2023-02-28", "2023-02-29", "string", None),
        ("false", "TRUE", "boolean", 1),
        (" a ", "1", "string", None),
    ]
    lines = [[f"c{n}" for n in range(10)], *list(zip(*columns))[:2]]
    files = [
        ("a/", "pr.x", "\r\n".join(map("\t".join, lines)).encode()),
        ("b/", "pr.x", b"\nc0\n"),
    ]
    typed_files.publish_typed_files(make_df(spark, FILE_SCHEMA, files), database)

    expected = [
        ("a/", n, dtype, 2, maximum)
        for n, (_, _, dtype, maximum) in enumerate(columns, 1)
    ]
    expected += [("a/", 10, "string", 0, None), ("b/", 1, "string", 0, None)]
    assert_rows(
        typed_files.describe_typed_files(spark, database).drop("name"), expected
    )
    df = typed_files.read_typed_file(spark, database, "a/", "pr.x").filter("c0 = 7")
    assert_rows(
        df.select("c2", "c5", "c7", "c8"), [(5.0, datetime(1970, 1, 1), False, " a ")]
    )


def test_failed_downloads_and_writes_preserve_existing_rows(spark, database):
    def refresh(values: dict, **options) -> dict:
        files = [
            (
                folder,
                "pr.data.0",
                f"h\nA\t2000\tQ01\t{n}".encode(),
                None if n else "timeout",
            )
            for folder, n in values.items()
        ]
        downloads = make_df(spark, f"{FILE_SCHEMA}, error string", files)
        outcomes = refresh_data_lines(downloads, database, "orc", **options)
        return dict(outcomes.select("folder", "outcome").collect())

    def read_published():
        return spark.table(f"{database}.data_lines").select("folder", "value")

    refresh({"a/": 1, "b/": 1, "c/": 1, "d/": 1})
    batch = {"a/": 1, "b/": 2, "c/": 0}
    with pytest.raises(PySparkException):
        refresh(
            batch, vet=lambda df: df.filter(F.assert_true(F.col("value") < 2).isNull())
        )
    assert_rows(read_published(), [("a/", 1), ("b/", 1), ("c/", 1), ("d/", 1)])
    expected = {"a/": "unchanged", "b/": "loaded", "c/": "failed", "d/": "not_offered"}
    assert refresh(batch) == expected
    assert_rows(read_published(), [("a/", 1), ("b/", 2), ("c/", 1), ("d/", 1)])
    files = read_published().inputFiles()
    assert (
        refresh(batch)["b/"] == "unchanged" and read_published().inputFiles() == files
    )
