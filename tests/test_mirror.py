import os
import urllib.request

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from quartermill.mirror import listings, planning
from quartermill.mirror.queries import sync_mirror
from quartermill.mirror.servers import LiveServer, RecordedServer
from quartermill.mirror.sql import SYNC_MIRROR
from quartermill.mirror.sync import synchronise
from quartermill.sources.file_store import PARTIAL_FILES_PREFIX, FileStore
from quartermill.sources.web import WebClient
from tests.support import (
    assert_rows,
    assert_same_table,
    timestamp_at,
    make_df,
    listing_html,
    run_sql,
)

CONTACT = "tests (nobody@example.org)"
LAST_MODIFIED_OLD = "Thu, 01 Jan 1970 00:00:01 GMT"
LAST_MODIFIED_NEW = "Thu, 01 Jan 1970 00:00:02 GMT"


def read_folder_contents(store, folder):
    return {
        file.name: store.open(folder, file.name).read() for file in store.files(folder)
    }


def test_listing_extracts_only_safe_file_names_from_plain_anchors(spark):
    html = """<A HREF="/p/">[To Parent Directory]</A>
        <A HREF="/p/pr.class">pr.class</A> <a href="/p/pr.class">pr.class</a>
        <a href="/x">PR.Upper</a> <a href="/t">pr.txt</a> <a href="/o">other.txt</a>
        <a href="/p/prdir/">prdir/</a> <a href="/y">proto://h</a> <a href="/e">pr/../../evil</a>
        <a href="/z" class="c">pr.attr</a> <a href='/q'>pr.single</a>"""
    pages = make_df(spark, "listing_pages", [("a/", "u/", timestamp_at(0), html)])
    links = listings.extract_links(pages)
    assert links.count() == 7
    files = listings.distinct_files(
        listings.filter_file_names(links, exclude=["pr.txt"])
    )
    assert_rows(files, [("a/", "pr.class"), ("a/", "PR.Upper")])
    assert_rows(
        listings.extract_links(pages, prefix="other.").select("name"), [("other.txt",)]
    )


def test_plan_copies_files_unless_target_is_known_to_be_up_to_date(spark):
    def make_manifest(**modified_times):
        schema = "folder string, name string, modified_ms bigint"
        return make_df(
            spark, schema, [("a/", *file) for file in modified_times.items()]
        )

    source = make_manifest(new=2, changed=2, undated=None, same=1, older=1)
    target = make_manifest(
        changed=1, undated=1, same=1, older=2, gone=1, **{"index.html": 1}
    )
    assert dict(
        planning.plan_sync(source, target).select("name", "action").collect()
    ) == {
        "new": "add",
        "changed": "update",
        "undated": "update",
        "same": "keep",
        "older": "keep",
        "gone": "delete",
    }
    stale = planning.find_stale_files(source, target)
    assert {row.name for row in stale.collect()} == {"new", "changed", "undated"}
    assert_rows(planning.find_orphan_files(target, source), [("a/", "gone")])


def test_sync_handles_each_folder_independently(spark, tmp_path):
    store = FileStore(str(tmp_path))
    initial_files = dict.fromkeys(
        ["pr.same", "pr.changed", "pr.gone", "index.html"], b"old"
    )
    for folder in ("good/", "bad/", "outage/"):
        for name in initial_files:
            store.write(folder, name, b"old", 1000)
    store.create("blocked/index.html/in the way/")
    names = ["pr.same", "pr.changed", "pr.n'ew"]
    names_by_folder = {
        "good/": names,
        "bad/": [*names, "pr.lost"],
        "fresh/": names,
        "blocked/": names,
    }
    pages = [
        (folder, "u/", timestamp_at(1), listing_html(*listed))
        for folder, listed in names_by_folder.items()
    ]
    pages += [
        ("outage/", "u/", timestamp_at(0), listing_html(*names)),
        ("outage/", "u/", timestamp_at(1), None),
    ]
    remote_files = [
        (
            folder + name,
            folder,
            name,
            b"new\xe9",
            LAST_MODIFIED_OLD if "same" in name else LAST_MODIFIED_NEW,
        )
        for folder in names_by_folder
        for name in names
    ]
    server = RecordedServer(make_df(spark, "remote_files", remote_files))

    result = synchronise(make_df(spark, "listing_pages", pages), server, store.root)

    folders = {row.folder: row for row in result.folders.collect()}
    assert {folder: row.status for folder, row in folders.items()} == {
        "good/": "synced",
        "fresh/": "synced",
        "bad/": "import_failed",
        "blocked/": "index_failed",
        "outage/": "refused",
    }
    assert folders["bad/"].message == "pr.lost: not found"
    copied = dict.fromkeys(["pr.changed", "pr.n'ew"], b"new\xe9")
    index = (
        b"<html><body><ul><li><a href='pr.changed'>pr.changed</a></li>"
        b"<li><a href='pr.n&#x27;ew'>pr.n&#x27;ew</a></li>"
        b"<li><a href='pr.same'>pr.same</a></li></ul></body></html>"
    )
    assert read_folder_contents(store, "good/") == {
        **copied,
        "pr.same": b"old",
        "index.html": index,
    }
    assert read_folder_contents(store, "fresh/") == {
        **copied,
        "pr.same": b"new\xe9",
        "index.html": index,
    }
    assert read_folder_contents(store, "bad/") == initial_files | copied
    assert read_folder_contents(store, "outage/") == initial_files
    assert_rows(
        result.files.filter("status <> 'done'").drop("error"),
        [
            ("bad/", "pr.lost", "add", "failed"),
            ("bad/", "pr.gone", "delete", "skipped"),
        ],
    )


def test_allow_empty_accepts_empty_listing_but_not_failed_crawl(spark, tmp_path):
    store = FileStore(str(tmp_path))
    for folder in ("emptied/", "down/"):
        store.write(folder, "pr.old", b"old")
    pages = make_df(
        spark,
        "listing_pages",
        [("emptied/", "u/", timestamp_at(0), ""), ("down/", "u/", timestamp_at(0))],
    )
    server = RecordedServer(make_df(spark, "remote_files", []))
    synchronise(pages, server, store.root, allow_empty=True)
    assert read_folder_contents(store, "emptied/") == {
        "index.html": b"<html><body><ul></ul></body></html>"
    }
    assert read_folder_contents(store, "down/") == {"pr.old": b"old"}


def test_sync_after_crash_fetches_only_remaining_files(spark, tmp_path, monkeypatch):
    site = FileStore(f"{tmp_path}/site")
    mirror = FileStore(f"{tmp_path}/mirror")
    remote_files = {f"pr.{number} #?%41": bytes([number]) for number in range(6)}
    for name, content in remote_files.items():
        site.write("", name, content, 5000)
    mirror.write("a/", "pr.gone", b"old")
    page = (
        "a/",
        f"file://{tmp_path}/site/",
        timestamp_at(0),
        listing_html(*remote_files),
    )

    def run_sync(log_path):
        def open_url(request, timeout):
            with log_path.open("a") as log_file:
                print(request.method, file=log_file)
            return urllib.request.urlopen(request, timeout=timeout)

        server = LiveServer(WebClient(CONTACT, connections=1, open_url=open_url))
        return synchronise(make_df(spark, "listing_pages", [page]), server, mirror.root)

    class CrashingStore(FileStore):
        def write(self, folder, *args):
            if len(self.files(folder)) == 5:
                raise RuntimeError("made-up loss of the executor")
            super().write(folder, *args)

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="made-up loss"
    ):
        patch.setattr("quartermill.mirror.sync.FileStore", CrashingStore)
        run_sync(tmp_path / "first run")
    assert len(
        read_folder_contents(mirror, "a/")
    ) == 5 and "pr.gone" in read_folder_contents(mirror, "a/")

    assert (
        run_sync(tmp_path / "second run").files.filter("action = 'keep'").count() == 4
    )
    assert (tmp_path / "second run").read_text().count("GET") == 2
    assert read_folder_contents(mirror, "a/").keys() - remote_files.keys() == {
        "index.html"
    }
    assert read_folder_contents(mirror, "a/").items() >= remote_files.items()
    assert mirror.files(PARTIAL_FILES_PREFIX) == []


def test_sync_recovers_from_worker_crashes(spark, sample, tmp_path, monkeypatch):
    crash_marker = tmp_path / "deaths"

    class CrashingStore(FileStore):
        """Kills the worker process on a task's first attempt, right after writing a file."""

        def write(self, *args):
            super().write(*args)
            if TaskContext.get().attemptNumber() == 0:
                crash_marker.touch()
                os._exit(1)

    monkeypatch.setattr("quartermill.mirror.sync.FileStore", CrashingStore)
    assert_same_table(sync_mirror(spark, sample), run_sql(sample, SYNC_MIRROR))
    assert crash_marker.exists()
