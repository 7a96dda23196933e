"""Test ties, nulls and boundary cases in the built-in queries against hand-computed results."""

import hashlib
import math

import pytest

from quartermill.registry import get_all_queries
from tests.support import timestamp_at, write_dataset

HTTP_1970 = "Thu, 01 Jan 1970 00:00:01 GMT"


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on the given tables and assert that it returns the expected rows in any order."""

    def assert_query_rows(
        query: str, expected: list[tuple], columns: str = "*", **tables: list
    ) -> None:
        result = get_all_queries()[query](
            spark, write_dataset(tmp_path / query, **tables)
        )
        actual = [tuple(row) for row in result.select(*columns.split()).collect()]
        for row in expected:
            approx_row = tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            assert approx_row in actual
            actual.remove(approx_row)
        assert not actual

    return assert_query_rows


def quarters(series_id: str, values: list, start_year: int = 2000) -> list[tuple]:
    """Build observation rows for consecutive quarters."""
    return [
        (series_id, start_year + n // 4, f"Q0{n % 4 + 1}", value, None, timestamp_at(0))
        for n, value in enumerate(values)
    ]


def listed(unit: str, *series_ids: str, **columns: object) -> list[dict]:
    return [
        {"series_id": series_id, "family_id": 1, "unit": unit, **columns}
        for series_id in series_ids
    ]


def attempt(
    attempt_id: int, minute: int, error: str | None = None, **columns: object
) -> dict:
    defaults = {
        "run_id": 1,
        "host": "h",
        "folder": "a/",
        "name": "pr.x",
        "phase": "import",
    }
    return {
        "attempt_id": attempt_id,
        "started_at": timestamp_at(minute),
        "error": error,
        **defaults,
        **columns,
    }


def test_pivot_uses_latest_non_null_value_and_breaks_ties_by_max(check):
    records = [
        ("Q01", 9, 0),
        (" Q01", 2, 1),
        ("Q01 ", 3, 1),
        ("Q01", None, 2),
        ("Q05", 7, 0),
    ]
    rows = [
        (" A ", 2000, period, value, None, timestamp_at(minute))
        for period, value, minute in records
    ]
    rows += [
        ("A", 2001, "M13", 1, None, timestamp_at(0)),
        (" ", 2000, "Q01", 1, None, timestamp_at(0)),
    ]
    check("quarter_pivot", [("A", 2000, 3, None, None, None, 7)], observations=rows)


def test_growth_requires_positive_value_in_exact_base_quarter(check):
    check(
        "series_growth_rates",
        [(1, None, None), (2, None, 1500), (0, None, None), (3, 200, None)],
        "value yoy_pct qoq_annual_pct",
        observations=quarters("A", [1, 2, None, 0, 3]) + quarters("B", [1, 2]),
        series_catalog=listed("level", "A") + listed("yoy", "B"),
    )


def test_gap_or_equal_value_ends_decline(check):
    check(
        "decline_spells",
        [("A", 2000, "Q02", 2, 9, 7), ("A", 2001, "Q04", 3, 5, 2)],
        observations=quarters("A", [9, 8, 7, 7, 6, None, 5, 4, 3, 2]),
        series_catalog=listed("index", "A"),
    )


def test_diffusion_index_gives_unchanged_series_half_weight(check):
    end_values = {"A": 2, "B": 2, "C": 1, "D": 0, "E": None}
    check(
        "diffusion_index",
        [(None, 2001, "Q01", 2, 1, 1, 62.5)],
        observations=[
            row
            for name, end in end_values.items()
            for row in quarters(name, [1] * 4 + [end])
        ],
        series_catalog=listed("index", *end_values),
    )


def test_detects_interior_gaps_and_interpolates_up_to_eight_quarters(check):
    rows = quarters("A", [None, 0, *[None] * 8, 9, *[None] * 9, 50, None])
    gaps = [("A", 2000, "Q03", 2002, "Q02", 8), ("A", 2002, "Q04", 2004, "Q04", 9)]
    check("series_gaps", gaps, observations=rows)
    filled = [(value, 0 < value < 9) for value in [*range(10), 50]]
    check("fill_series_gaps", filled, "value filled", observations=rows)


def test_moving_averages_span_calendar_quarters(check):
    first_year = [(1, None, 1, 1), (2, None, 2, 1.5), (3, None, 3, 2), (6, 3, 4, 3)]
    check(
        "moving_averages",
        [*first_year, (8, None, 5, 4), (11, None, 5, 6)],
        "value mean_4q points_20q mean_20q",
        observations=quarters("A", [1, 2, 3, 6, *[None] * 15, 8, 11]),
    )


def test_rebasing_requires_complete_positive_base_year(check):
    series = {"A": [1, 1, 3, 3, 5], "B": [7, None, None, None], "C": [-1, -1, 1, 1]}
    check(
        "rebase_indexes",
        [*[("A", 50), ("A", 150)] * 2, ("A", 250), ("B", None), *[("C", None)] * 4],
        "series_id rebased",
        observations=[
            row for name in series for row in quarters(name, series[name], 2018)
        ],
        series_catalog=listed("index", *series),
    )


def test_seasonal_factors_require_two_ratios_per_period(check):
    quarterly_values = [8, 12, 5, 15]
    check(
        "seasonal_factors",
        [("A", f"Q0{n}", 2, value / 10) for n, value in enumerate(quarterly_values, 1)],
        observations=quarters("A", quarterly_values * 3)
        + quarters("B", (quarterly_values * 3)[:-1]),
        series_catalog=listed("index", "A", "B", seasonal="U"),
    )


def test_trend_requires_eight_positive_observations(check):
    doubling = [2**n for n in range(8)]
    check(
        "series_trend_models",
        [("A", 8, 4 * math.log(2), 4 * math.log(2), 1.0)],
        observations=quarters("A", [*doubling, 0], 2009)
        + quarters("B", [0, *doubling[1:]]),
        series_catalog=listed("index", "A", "B"),
    )


def test_structural_break_ties_resolve_to_earliest(check):
    check(
        "structural_breaks",
        [("A", 2002, "Q01", 0, 17 / 9)],
        observations=quarters("A", [0] * 8 + [1] + [2] * 8)
        + quarters("flat", [1] * 16),
        series_catalog=listed("yoy", "A", "flat"),
    )


def test_lead_lag_correlation_requires_twelve_pairs(check):
    values = [n * n % 7 for n in range(12)]
    headline = quarters("PRS30006032", [None, None, *values]) * 2
    check(
        "headline_lead_lag",
        [("A", 2, 12, -1.0), ("flat", 2, 12, None)],
        observations=headline
        + quarters("A", [-v for v in values])
        + quarters("flat", [1] * 12),
        series_catalog=listed("qoq", "A", "flat", "PRS30006032"),
    )


def test_annual_average_tolerance_is_one_thousandth(check):
    annual = [
        ("A", 2000, "Q05", 0.251, None, timestamp_at(0)),
        ("A", 2001, "Q05", 0.248, None, timestamp_at(0)),
    ]
    check(
        "annual_average_check",
        [("A", 2001, 0.248, 0.25, -0.002)],
        observations=quarters("A", [0.1, 0.2, 0.3, 0.4] * 2) + annual,
        series_catalog=listed("index", "A"),
    )


def test_percent_change_is_validated_against_every_index_in_family(check):
    series = {"I": 110.05, "J": 110.06, "K": -1, "rate": 10}
    check(
        "percent_change_check",
        [("rate", "J", 2001, "Q01", 10, 10.06)],
        observations=[
            r for name, end in series.items() for r in quarters(name, [100] * 4 + [end])
        ],
        series_catalog=listed("index", "I", "J", "K") + listed("yoy", "rate"),
    )


def test_outliers_exceed_eight_median_absolute_deviations(check):
    rows = quarters("A", [0.9] * 5 + [1.1] * 5 + [0.2, 1.801])
    check(
        "robust_outliers",
        [("A", 2002, "Q04", 1.801, 1.0, 0.1, 8.01)],
        observations=rows,
    )


def test_rejected_rows_report_first_failed_validation(check):
    reason_by_row = {
        (" ", 0, "x", None): "no_series",
        ("a", 0, "x", None): "unknown_series",
        ("A", 1899, "x", None): "bad_year",
        ("A", 2026, "Q01", 1): "bad_year",
        ("A", 1900, "q01", None): "bad_period",
        ("A ", 2025, " Q05", None): "no_value",
        ("A ", 2025, " Q05", 0): None,
    }
    check(
        "validate_observations",
        [
            (*row, None, timestamp_at(0), reason)
            for row, reason in reason_by_row.items()
            if reason
        ]
        * 2,
        observations=[(*row, None, timestamp_at(0)) for row in reason_by_row] * 2,
        series_catalog=listed("index", "A"),
    )


def test_duplicates_and_nulls_are_not_conflicts(check):
    years = {2000: [(1, 0), (1, 1), (None, 1)], 2001: [(1, 0), (1, 0), (2, 1)]}
    years[2002] = [(1, 0), (3, 0)]
    check(
        "conflicting_observations",
        [("A", 2001, "Q01", 3, 2, 1, 2, False), ("A", 2002, "Q01", 2, 2, 1, 3, True)],
        observations=[
            ("A", year, "Q01", v, None, timestamp_at(m))
            for year in years
            for v, m in years[year]
        ],
    )


def test_failure_summary_sorts_errors_and_counts_empty_messages(check):
    log = [attempt(n, 0, error) for n, error in enumerate(["b", "", None, "B", "b"])]
    check("failure_summary", [(1, "import", 5, 4, ", B, b, b")], transfer_log=log * 2)


def test_run_outcome_reports_first_failed_phase(check):
    log = [
        attempt(1, 0, bytes_copied=5, duration_ms=180_000),
        attempt(2, 1, "x", phase="index"),
    ]
    log += [attempt(3, 2, "y", phase="delete", bytes_copied=9), attempt(4, 0, run_id=2)]
    check(
        "sync_run_outcomes",
        [
            (1, timestamp_at(0), timestamp_at(3), 3, 2, 5, "delete_failed"),
            (2, timestamp_at(0), timestamp_at(0), 1, 0, 0, "unfinished"),
        ],
        transfer_log=log * 2,
    )


def test_only_reuploads_of_known_version_are_redundant(check):
    uploads = [(2, 7, 10), (1, 7, 20), (3, None, 40), (4, None, 80), (5, 7, None)]
    log = [
        attempt(n, 0, source_ms=version, bytes_copied=size)
        for n, version, size in uploads
    ]
    check("redundant_uploads", [("a/", 4, 1, 10)], transfer_log=log * 2)


def test_outage_ends_at_next_successful_import(check):
    log = [attempt(5, 0, "x"), attempt(9, 1, phase="delete"), attempt(1, 999, "x")]
    log += [attempt(2, 999), attempt(3, 999, "x")]
    outages = [
        (5, "a/", "pr.x", timestamp_at(0), 2, timestamp_at(999)),
        (3, "a/", "pr.x", timestamp_at(999), 1, None),
    ]
    check("transfer_outages", outages, transfer_log=log * 2)


def test_per_capita_uses_latest_positive_population_as_of_year(check):
    records = [("", 2001, 100), ("", 2001, 500), ("", 2002, 0), ("", 2003, 1)]
    check(
        "per_capita_levels",
        [(2000, None, None), (2002, 2001, 10)],
        "year population_year per_thousand",
        observations=quarters("A", [5]) + quarters("A", [5], 2002),
        series_catalog=listed("level", "A", area="x"),
        population_docs=[("x", timestamp_at(0), records)],
    )


def test_each_area_is_weighted_once_regardless_of_series_count(check):
    series = {"A": ("x", 1), "B": ("x", 3), "C": ("y", 6), "D": ("nation", 99)}
    populations = {"x": 3, "y": 1, "nation": 9}
    check(
        "population_weighted_growth",
        [(None, 2000, "Q01", 2, 4, 3)],
        observations=[quarters(name, [rate])[0] for name, (_, rate) in series.items()],
        series_catalog=[
            listed("yoy", name, area=area)[0] for name, (area, _) in series.items()
        ],
        population_docs=[
            (area, timestamp_at(0), [("", 2000, count)])
            for area, count in populations.items()
        ],
    )


def test_duplicate_population_year_fans_out_join(check):
    check(
        "observations_with_population",
        [("A", "x", 5), ("A", "x", None), ("", None, None)],
        "series_id area population",
        observations=quarters("A ", [1]) + quarters(" ", [1]),
        series_catalog=listed("index", "A", area="x"),
        population_docs=[
            ("x", timestamp_at(0), [("", 2000, 5), ("", 2000, None), None])
        ],
    )


def test_ranks_use_exact_sums_and_break_ties(check):
    rows = (
        quarters("A", [None], 1999)
        + quarters("A", [0.3])
        + quarters("A", [0.1, 0.2], 2001)
    )
    ranks = [("A", 2000, 0.3, 1), ("A", 2001, 0.3, 2), ("A", 1999, None, 3)]
    check("rank_series_years", ranks, observations=rows)
    series = {"a": [0.1, 0.2], "C": [0.3], "B": [0.3], "z": [1]}
    check(
        "top_series_per_sector",
        [(1, "z"), (2, "B"), (3, "C")],
        "place series_id",
        observations=[
            row for name, values in series.items() for row in quarters(name, values)
        ],
        series_catalog=listed("yoy", *series, sector_id=1),
    )


def test_release_comparison_normalizes_column_names_and_numeric_values(check):
    name = "pr.data.0.Current"
    old = (
        b"a-b\tc\td\nA\t2000\tQ01\t1\nA\t2000\tQ02\t-\nA\t2000\tQ03\t2\nA\t2000\tQ04\n"
    )
    new = b"a b \td\te\nA\t2000\tQ01\t1.0\nA\t2000\tQ02\t4\nA\t2000\tQ02\t5\n"
    new += b"A\t2000\tQ04\tx\nB\t2000\n"
    tables = {
        "stored_files": [("a/", name, 0, old)],
        "remote_files": [("u", "a/", name, new)],
    }
    check("schema_drift", [("a/", name, "e", "c", True)], **tables)
    changes = [
        ("Q02", "revised", None, 5),
        ("Q03", "removed", 2, None),
        ("", "added", None, None),
    ]
    check("release_diff", changes, "period change_type old_value new_value", **tables)


def test_content_change_is_silent_unless_source_is_newer(check):
    stored = {
        "same": 0,
        "silent": 1000,
        "stale": 999,
        "down": 0,
        "gone": 0,
        "index.html": 0,
    }
    remote = {"same": b"ab", "silent": b"a", "stale": b"abc", "down": None, "new": b""}
    states = [
        ("same", "identical", 0),
        ("silent", "silent_change", -1),
        ("stale", "stale", 1),
    ]
    states += [("down", "unreachable", None), ("gone", "only_stored", None)]
    check(
        "mirror_content_audit",
        [*states, ("new", "only_remote", None)],
        "name state size_change",
        stored_files=[
            ("a/", name, modified_ms, b"ab") for name, modified_ms in stored.items()
        ],
        remote_files=[
            (name, "a/", name, content, HTTP_1970) for name, content in remote.items()
        ],
    )


def test_duplicate_payloads_reports_oldest_copy_and_ignores_empty_files(check):
    files = [("a/", "1", 5, b"x\n"), ("b/", "2", 1, b"x\n"), ("b/", "1", 1, b"x\n")]
    files += [("c/", "1", 0, b"x\r\n"), ("c/", "2", 0, b""), ("c/", "3", 0, b"")]
    digest = hashlib.sha256(b"x\n").hexdigest()
    check("duplicate_payloads", [(digest, 2, 3, 2, 4, "b/1")], stored_files=files)


def test_file_reports_read_hidden_folders_and_irregular_lines(check):
    contents = {
        "_x/": b"\nA\t2000\tQ01\t1\n",
        ".x/y/": b"header\nB\t2000\tQ01\t5\x1a\n\x0bV\t2000\tQ01\t2\n",
        "wide/": b"header\nPRS30006032\t2000\tQ01\t3\t" + b"\tx" * 21_000,
    }
    name = "pr.data.0.Current"
    link = '<a href="">pr.data.0.Current</a>'
    tables = {
        "stored_files": [
            (folder, name, 1000, content) for folder, content in contents.items()
        ],
        "remote_files": [(folder, folder, name, b"", HTTP_1970) for folder in contents],
        "listing_pages": [
            (folder, folder, timestamp_at(0), link) for folder in contents
        ],
    }
    best_years = [
        ("A", 2000, 1),
        ("B", 2000, None),
        ("\x0bV", 2000, 2),
        ("PRS30006032", 2000, 3),
    ]
    check("best_year_report", best_years, **tables)
    check("daily_refresh", best_years, **tables)
    check(
        "series_population_report",
        [("PRS30006032", 2000, "Q01", 3, None, None)],
        **tables,
    )
    check("scan_tsv", [("1",), ("5\x1a",), ("2",), ("3",)], "value", **tables)


def test_only_objects_within_top_level_json_object_are_parsed_as_records(check):
    record = '{"Year":2016,"Population":1}'
    mixed_json = (
        r'{"data":["{\"Year\":2015,\"Population\":7}",' + f"[{record}],{record}]}}"
    )
    responses = [
        (1, "nation", timestamp_at(0), mixed_json),
        (2, "_x", timestamp_at(0), f'[{{"data":[{record}]}}]'),
    ]
    flattened = [(1, None, None), (2, None, None), (3, 2016, 1)]
    columns = "record_no year population"
    check(
        "flatten_population_replies", flattened, columns, population_replies=responses
    )
    check("population_stats_report", [(1, None)], population_replies=responses)
    documents = [("nation_data.json", 3), ("_x_data.json", None)]
    check("scan_json_document", documents, population_replies=responses)


def test_series_directory_keeps_last_duplicate_and_joins_numeric_codes_by_value(check):
    series = (
        b"measure-code\tseries_id \tsector code\nx\tA\t1\n0\tA\t007\n0a\tB\n\t\t7\n"
    )
    files = {
        ("a/", "pr.series"): series,
        (
            "a/",
            "pr.sector",
        ): b"sector_text\tsector_code\r\nold\t7\r\n new \t07\r\nnone\t\r\n",
        (
            "a/",
            "pr.measure",
        ): b"measure_code\tmeasure_text\tmeasure_text\n00\tz\xe9ro\tno\na\tno\n",
        ("_b/", "pr.series"): b"series_id\ttitle\tsector_code\nA\tOutput\t7",
    }
    check(
        "publish_series_directory",
        [
            ("a/", "A", None, "007", "new", "0", "zéro"),
            ("a/", "B", None, None, None, "0a", None),
            ("_b/", "A", "Output", "7", None, None, None),
        ],
        stored_files=[(*file_key, 0, content) for file_key, content in files.items()],
    )
