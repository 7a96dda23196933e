"""Tests for the daily job and the CLI, using in-memory mock HTTP responses."""

import functools
import io
import urllib.error
import urllib.response
from pathlib import Path

import pytest

from quartermill import cli
from quartermill.mirror.queries import fetch_listed_files
from quartermill.registry import get_all_queries
from quartermill.sources.web import WebClient
from tests.support import assert_rows, listing_html, get_sample_dataset_path

HEADER = b"series_id  \tyear\tperiod\t  value\tfootnote_codes\n"
SITE = {
    "https://a.example/": listing_html("pr.data.0.Current", "pr.txt").encode(),
    "https://a.example/pr.data.0.Current": HEADER
    + b"X \t2015\tQ02\t 1.5\t\nX \t2016\tQ02\t2\tR\n",
    "https://a.example/pr.txt": b"About these files",
    "https://b.example/": listing_html("pr.data.0.Current", "pr.missing").encode(),
    "https://b.example/pr.data.0.Current": HEADER + b"Y\t2015\tQ02\t9\t\n",
    "https://api.example/nation": b'{"data": [{"Year": 2015, "Population": 100}]}',
}


@pytest.fixture
def source_options(spark, tmp_path, monkeypatch):
    responses = dict(SITE)

    def open_url(request, timeout):
        if request.full_url not in responses:
            raise urllib.error.HTTPError(request.full_url, 404, "", {}, None)
        headers = {"Last-Modified": "Tue, 03 Feb 2026 14:05:09 GMT"}
        return urllib.response.addinfourl(
            io.BytesIO(responses[request.full_url]), headers, ""
        )

    monkeypatch.setattr(
        cli, "WebClient", functools.partial(WebClient, open_url=open_url)
    )
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    sources = "folder,url\na/,https://a.example/\nb/,https://b.example/"
    (tmp_path / "sources.csv").write_text(sources)
    (tmp_path / "endpoints.csv").write_text(
        "area,url\nnation,https://api.example/nation"
    )
    return [
        f"--sources={tmp_path}/sources.csv",
        f"--endpoints={tmp_path}/endpoints.csv",
        "--contact=nobody@example.org",
    ]


def test_daily_job_recovers_from_failed_run(spark, tmp_path, database, source_options):
    raw_db = f"{database}_raw"
    report_db = f"{database}_reports"
    args = ["daily", *source_options, f"--mirror-root={tmp_path}/mirror", "--series=X"]
    args += [
        "--period=Q02",
        f"--raw-database={raw_db}",
        f"--report-database={report_db}",
    ]

    with pytest.raises(OSError):
        cli.main([*args, f"--snapshot-folder={tmp_path}/sources.csv/not a folder"])
    assert not spark.catalog.databaseExists(report_db)

    assert cli.main([*args, f"--snapshot-folder={tmp_path}/snapshots"]) == 1
    assert_rows(
        spark.table(f"{raw_db}.sync_folders"),
        [("a/", "synced", None), ("b/", "import_failed", "pr.missing: status 404")],
    )
    raw_df = spark.table(f"{raw_db}.pr_data_0_Current").select("series_id", "value")
    assert_rows(raw_df, [("X ", 1.5), ("X ", 2.0), ("Y", 9.0)])
    assert_rows(spark.table(f"{report_db}.best_year"), [("X", 2016, 2.0)])
    assert_rows(spark.table(f"{report_db}.population_stats"), [(100.0, None)])
    assert_rows(
        spark.table(f"{report_db}.series_with_population"),
        [("X", 2015, "Q02", 1.5, None, 100.0), ("X", 2016, "Q02", 2.0, "R", None)],
    )


def test_download_command_writes_queryable_dataset(spark, tmp_path, source_options):
    assert cli.main(["download", *source_options, f"{tmp_path}/recording"]) == 1
    file_sizes = {url: len(content) for url, content in SITE.items() if "/pr." in url}
    assert_rows(
        fetch_listed_files(spark, f"{tmp_path}/recording").select("url", "size_bytes"),
        [*file_sizes.items(), ("https://b.example/pr.missing", None)],
    )


def test_queries_can_be_listed_and_run(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    assert cli.main(["list"]) == 0
    assert "best_year_report" in capsys.readouterr().out
    output = f"{tmp_path}/best"
    assert (
        cli.main(
            ["run", "best_year", get_sample_dataset_path("sf0.001"), "--output", output]
        )
        == 0
    )
    assert spark.read.parquet(output).columns == ["series_id", "year", "yearly_sum"]


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in get_all_queries().items():
        assert f"| `{name}` | {query.__doc__} |" in docs
