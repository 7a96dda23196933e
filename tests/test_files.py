import hashlib
from collections import Counter

import pytest

from quartermill.sinks.files import delete_files, put_files, raise_on_errors
from quartermill.sources.file_store import PARTIAL_FILES_PREFIX, FileStore
from quartermill.sources.files import (
    digest_files,
    read_table_parts,
    scan_manifest,
    scan_tree,
)
from tests.support import assert_rows, make_df

FOLDER_SCHEMA = "folder string"


@pytest.fixture
def store(tmp_path):
    return FileStore(str(tmp_path))


def test_round_trip_preserves_file_names_and_mtimes(spark, store):
    names = [".lock", "_started", "pr.o'k é", "a:b*[c]", "data.gz"]
    files = [
        ("raw/a b/", name, 1000 + i, bytes(range(i))) for i, name in enumerate(names)
    ]
    raise_on_errors(put_files(make_df(spark, "stored_files", files), store))

    folders = make_df(
        spark, FOLDER_SCHEMA, [("raw/a b/",), ("raw/a b/",), ("raw/",), ("missing/",)]
    )
    manifest = scan_manifest(folders, store)
    assert_rows(
        manifest,
        [(folder, name, len(data), mtime) for folder, name, mtime, data in files],
    )
    assert_rows(
        digest_files(manifest, store),
        [(*path, len(data), hashlib.md5(data).hexdigest()) for *path, _, data in files],
    )


def test_listing_error_raises_instead_of_returning_empty(store, tmp_path):
    (tmp_path / "loop").symlink_to(tmp_path / "loop")
    with pytest.raises(OSError):
        store.files("loop/")


def test_write_failures_are_isolated_and_leave_no_partial_files(spark, store, tmp_path):
    (tmp_path / "a" / "taken" / "inside").mkdir(parents=True)
    invalid_paths = [
        ("a/", "taken"),
        ("../", "x"),
        ("a/", "../x"),
        ("/abs/", "x"),
        ("a/", ""),
    ]
    files = [(*path, 0, b"x") for path in [*invalid_paths, ("a/", "ok")]]
    results = put_files(make_df(spark, "stored_files", files), store)

    assert [row.name for row in results.collect() if row.error is None] == ["ok"]
    assert store.files(PARTIAL_FILES_PREFIX) == []
    with pytest.raises(OSError, match="5 file"):
        raise_on_errors(results)


def test_soft_deleted_file_is_hidden_until_rewritten(spark, store, tmp_path):
    store.write("a/", "pr.x", b"old")
    deletes = make_df(
        spark, "folder string, name string", [("a/", "pr.x"), ("a/", "never there")]
    )
    raise_on_errors(delete_files(deletes, store))
    assert store.files("a/") == []
    assert (tmp_path / "a" / "pr.x").read_bytes() == b"old"
    manifest = scan_manifest(
        make_df(spark, FOLDER_SCHEMA, [("a/",)]), store, deleted=True
    )
    assert_rows(manifest.select("name"), [("pr.x",)])

    store.write("a/", "pr.x", b"newer", 5)
    assert store.files("a/") == [("pr.x", 5, 5)]
    assert store.files("a/", deleted=True) == []


@pytest.mark.parametrize("part_bytes", [1, 7, 1000])
def test_table_parts_repeat_header_and_contain_each_line_once(spark, store, part_bytes):
    lines = [b"1\ta\r\n", b"\n", b"22\t" + b"b" * 30 + b"\n", b"1\ta\r\n", b"333"]
    store.write("a/", "table", b" \n" + b"id\ttext\r\n" + b"".join(lines))
    manifest = scan_manifest(make_df(spark, FOLDER_SCHEMA, [("a/",)]), store)

    actual = Counter()
    for part in read_table_parts(manifest, store, part_bytes).collect():
        header, *data_lines = bytes(part.content).splitlines(keepends=True)
        assert header == b"id\ttext\r\n"
        actual.update(data_lines)
    assert actual == Counter(lines)


def test_scan_tree_lists_all_files_when_traversal_is_split(spark, store):
    folders = ["", "_a/", "_a/.b/", "_a/.b/c/d/", "e/", "e/f/"]
    for folder in [*folders, "deleted/"]:
        store.write(folder, "file", b"")
    store.delete("deleted/", "file")
    assert_rows(
        scan_tree(spark, store, per_walk=1).select("folder"), [(f,) for f in folders]
    )
