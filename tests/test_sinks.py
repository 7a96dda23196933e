from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quartermill.sinks import tables
from quartermill.sinks.csv_files import get_current_export_path, write_csv_report
from quartermill.sinks.keyed_table import KeyedTable
from quartermill.workspace import get_shared_folder
from tests.support import assert_rows, make_df

VERSIONED_SCHEMA = "key int, value string, version int, gone boolean"


def test_write_table_overwrites_rows_and_schema(spark, database):
    tables.write_table(spark.range(3), database, "report")
    replaced = tables.write_table(
        make_df(spark, "x string", [("a",)]), database, "report"
    )
    assert_rows(replaced, [("a",)])


def test_failed_write_leaves_previous_table_readable(spark, database):
    tables.write_table(spark.range(2), database, "report")
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('made-up crash')) AS id"
    )
    with pytest.raises(PySparkException, match="made-up crash"):
        tables.write_table(failing_df, database, "report")
    assert_rows(spark.table(f"{database}.report"), [(0,), (1,)])
    spark.sql(f"DROP TABLE {database}.report")
    assert_rows(tables.open_table(spark, database, "report"), [(0,), (1,)])


def test_write_table_overwrites_output_missing_from_catalog(spark, database, tmp_path):
    tables.ensure_database(spark, database, f"{tmp_path}/it's here")
    tables.write_table(spark.range(3), database, "report")
    spark.sql(f"DROP TABLE {database}.report")
    assert_rows(tables.write_table(spark.range(1), database, "report"), [(0,)])
    assert (tmp_path / "it's here" / "report").is_dir()


def test_replace_rows_preserves_table_definition(spark, database):
    tables.replace_rows(make_df(spark, "a int, b int", [(1, 2)]), database, "clean")
    spark.sql(f"COMMENT ON TABLE {database}.clean IS 'kept'")
    replaced = tables.replace_rows(
        make_df(spark, "b int, a int", [(4, 3)]), database, "clean"
    )
    assert_rows(replaced, [(3, 4)])
    assert spark.catalog.getTable(f"{database}.clean").description == "kept"


def test_rerun_overwrites_table_and_quarantine(spark, database):
    def write_and_read(*records):
        validated_df = make_df(spark, "id int, reason string, raw string", records)
        tables.write_with_quarantine(
            validated_df, "reason", database, "lines", evidence=["raw"]
        )
        return spark.table(f"{database}.lines"), spark.table(
            f"{database}.lines_quarantine"
        )

    accepted, rejected = write_and_read((1, None, "one"), (2, "bad", "two"))
    assert_rows(accepted, [(1,)])
    assert_rows(rejected, [(2, "bad", "two")])
    accepted, rejected = write_and_read((3, None, "three"))
    assert_rows(accepted, [(3,)])
    assert_rows(rejected, [])


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    records = [(' a,"b"\r\nc\\', 316128839.0), ("#é\t", 0.1 + 0.2), (None, None)]
    write_csv_report(spark.range(5), str(tmp_path), "report")
    report = make_df(spark, "text string, number double", records)
    assert_rows(write_csv_report(report, str(tmp_path), "report"), records)


def test_single_file_export_writes_header_and_nulls_as_empty_fields(spark, tmp_path):
    report = make_df(spark, "a string, b int", [("x", None)] * 2)
    write_csv_report(report, str(tmp_path), "report", single_file=True)
    assert [file.read_text() for file in tmp_path.glob("report/*/*.csv")] == [
        "a,b\nx,\nx,\n"
    ]


def test_folder_with_unrelated_files_is_not_overwritten(spark, database, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "notes.txt").write_text("not ours")
    tables.ensure_database(spark, database, str(tmp_path))
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv_report(spark.range(1), str(tmp_path), "report")
    with pytest.raises(FileExistsError, match="notes.txt"):
        tables.write_table(spark.range(1), database, "report")
    assert (tmp_path / "report" / "notes.txt").read_text() == "not ours"


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), VERSIONED_SCHEMA, ["key"], ["version"], "gone", fold=2
    )


def test_keyed_table_keeps_latest_version_after_compaction(spark, keyed):
    assert_rows(keyed.read(), [])
    keyed.replace(
        make_df(spark, VERSIONED_SCHEMA, [(key, "base", 1, False) for key in (1, 2, 3)])
    )
    initial_snapshot = keyed.read()
    changes = make_df(
        spark,
        VERSIONED_SCHEMA,
        [(1, "new", 2, False), (2, None, 5, True), (4, "add", 1, False)],
    )
    stale_changes = make_df(
        spark, VERSIONED_SCHEMA, [(1, "old", 0, False), (2, "revived", 4, False)]
    )
    for batch in (changes, changes, stale_changes, stale_changes):
        keyed.merge(batch)
        assert_rows(keyed.read(), [(1, "new", 2), (3, "base", 1), (4, "add", 1)])
    assert_rows(keyed.read(where=F.col("key") == 1), [(1, "new", 2)])
    assert_rows(
        keyed.read(matching=make_df(spark, "key int", [(2,), (3,)])), [(3, "base", 1)]
    )
    assert_rows(initial_snapshot, [(key, "base", 1) for key in (1, 2, 3)])


def test_small_lookup_reads_only_matching_buckets(spark, tmp_path):
    def open_table(buckets: int) -> KeyedTable:
        return KeyedTable(
            spark,
            str(tmp_path),
            VERSIONED_SCHEMA,
            ["key"],
            bucket_by="key",
            buckets=buckets,
        )

    open_table(4).replace(
        make_df(spark, VERSIONED_SCHEMA, [(key, "base") for key in range(100)])
    )
    open_table(8).merge(
        make_df(spark, VERSIONED_SCHEMA, [(key, "new") for key in range(50, 150)])
    )
    result = open_table(8).read(matching=make_df(spark, "key bigint", [(70,)]))
    assert_rows(result.select("key", "value"), [(70, "new")])
    assert (
        len(result.inputFiles()) == 2 and len(open_table(8).read().inputFiles()) == 12
    )


def test_failed_merge_preserves_last_committed_state(spark, keyed):
    keyed.merge(make_df(spark, VERSIONED_SCHEMA, [(1, "safe", 1, False)]))
    batch = make_df(
        spark, VERSIONED_SCHEMA, [(1, "lost", 2, False), (2, "lost", 2, False)]
    ).repartition(2)
    failing_expr = F.when(F.col("key") == 2, F.raise_error("made-up crash")).otherwise(
        F.col("value")
    )
    with pytest.raises(PySparkException, match="made-up crash"):
        keyed.merge(batch.withColumn("value", failing_expr))
    assert_rows(keyed.read(), [(1, "safe", 1)])


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def make_failing_df(spark):
    return spark.range(3).selectExpr(
        "id", "string(raise_error('made-up failure')) AS reason"
    )


def test_failed_write_preserves_table_and_quarantine(spark, database):
    validated_df = make_df(spark, "id bigint, reason string", [(1, None), (2, "bad")])
    tables.write_with_quarantine(validated_df, "reason", database, "lines")
    with pytest.raises(Exception, match="made-up failure"):
        tables.write_with_quarantine(
            make_failing_df(spark), "reason", database, "lines"
        )
    assert_rows(spark.table(f"{database}.lines"), [(1,)])
    assert_rows(spark.table(f"{database}.lines_quarantine"), [(2, "bad")])


def test_only_successful_export_replaces_previous_export(spark, tmp_path):
    def read_current_export():
        return spark.read.csv(
            get_current_export_path(str(tmp_path), "report"), "id bigint", header=True
        )

    with pytest.raises(FileNotFoundError):
        read_current_export()
    first_export = write_csv_report(spark.range(1), str(tmp_path), "report")
    with pytest.raises(Exception, match="made-up failure"):
        write_csv_report(make_failing_df(spark), str(tmp_path), "report")
    assert_rows(read_current_export(), [(0,)])
    write_csv_report(spark.range(7, 8), str(tmp_path), "report")
    assert_rows(read_current_export(), [(7,)])
    assert_rows(first_export, [(0,)])
