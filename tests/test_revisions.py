from quartermill.revisions import cells
from quartermill.revisions.best_years import BestYearReport, compare_reports
from quartermill.revisions.history import RevisionHistory
from tests.support import assert_rows, timestamp_at, make_df

CELL = ("A", 2000, "Q01")


def make_notice(revision_id, released, value=None, cell=CELL, received=None):
    """Build a revision notice row; a value of None marks a withdrawal."""
    return (
        revision_id,
        *cell,
        value,
        None,
        value is None,
        timestamp_at(released),
        timestamp_at(received or released),
    )


def test_late_notice_splits_validity_interval_and_restores_deduplicated_revision(
    spark, tmp_path
):
    def add_and_get_spans(*notices):
        history = RevisionHistory(spark, str(tmp_path))
        history.add(make_df(spark, "revisions", notices))
        return history.spans().select("revision_id", "valid_from", "valid_to")

    assert_rows(
        add_and_get_spans(
            make_notice(1, 0, 5), make_notice(3, 20, 5), make_notice(4, 30)
        ),
        [(1, timestamp_at(0), timestamp_at(30))],
    )
    assert_rows(
        add_and_get_spans(make_notice(2, 10, 6), make_notice(4, 30)),
        [
            (1, timestamp_at(0), timestamp_at(10)),
            (2, timestamp_at(10), timestamp_at(20)),
            (3, timestamp_at(20), timestamp_at(30)),
        ],
    )


def test_incremental_report_update_matches_full_recompute(spark, tmp_path):
    initial_rows = [
        ("A", 2000, 9),
        ("A", 2001, 4),
        ("B", 2000, 1),
        ("untouched", 1999, 2),
    ]
    observations = [
        (series_id, year, "Q01", value, None, timestamp_at(0))
        for series_id, year, value in initial_rows
    ]
    base_df = make_df(spark, "observations", observations)
    withdrawal = make_notice(2, 1, None, ("B", 2000, "Q01"))
    new_series_notice = make_notice(3, 1, 7, ("C", 2020, "Q02"))
    notices = make_df(
        spark, "revisions", [make_notice(1, 1, 3), withdrawal, new_series_notice]
    )
    report = BestYearReport(spark, str(tmp_path))
    report.rebuild(base_df)

    before = report.read()
    report.revise(notices)
    assert_rows(
        compare_reports(notices.select("series_id"), before, report.read()),
        [
            ("A", 2000, 9.0, 2001, 4.0, True),
            ("B", 2000, 1.0, None, None, True),
            ("C", None, None, 2020, 7.0, True),
        ],
    )
    report.revise(notices)
    assert_rows(
        report.read(), [("A", 2001, 4.0), ("C", 2020, 7.0), ("untouched", 1999, 2.0)]
    )


def test_revisions_accumulate_across_batches(spark, tmp_path):
    initial_rows = [(2000, "Q01", 1), (2000, "Q02", 1), (2001, "Q01", 50)]
    report = BestYearReport(spark, str(tmp_path))
    report.rebuild(
        make_df(
            spark,
            "observations",
            [("A", *row, None, timestamp_at(0)) for row in initial_rows],
        )
    )
    report.revise(make_df(spark, "revisions", [make_notice(1, 1, 100)]))
    report.revise(
        make_df(spark, "revisions", [make_notice(2, 2, 2, ("A", 2000, "Q02"))])
    )
    assert_rows(report.read(), [("A", 2000, 102.0)])


def test_as_of_query_uses_received_time_not_release_time(spark):
    observations = make_df(spark, "observations", [(*CELL, 1.0, None, timestamp_at(0))])
    notices = make_df(
        spark, "revisions", [make_notice(1, 10, 2.0, received=20), make_notice(2, 30)]
    )
    for minute, expected in {0: [], 20: [(1.0,)], 21: [(2.0,)], 31: []}.items():
        assert_rows(
            cells.get_cells_as_of(observations, notices, timestamp_at(minute)).select(
                "value"
            ),
            expected,
        )
