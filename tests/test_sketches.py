"""Compare approximate query results with exact results."""

import numpy as np
import pytest

from quartermill.catalog.coverage import publish_sample
from quartermill.quality import profiles
from quartermill.quality.queries import approx_distinct_series, approx_value_quantiles
from quartermill.revisions.queries import approx_most_revised
from quartermill.sources.datasets import SERIES_TABLES, read_table, read_tables
from tests.support import rows, run_sql

NON_NULL_VALUES_SQL = """
SELECT trim(o.series_id, ' ') AS series_id, year, value, unit
FROM observations AS o LEFT JOIN series_catalog AS c ON c.series_id = trim(o.series_id, ' ')
WHERE year IS NOT NULL AND value IS NOT NULL
"""


def test_distinct_series_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir, f"FROM ({NON_NULL_VALUES_SQL}) WHERE series_id <> ''"
    ).to_pandas()

    def expected_count(mask):
        return pytest.approx(exact.series_id[mask].nunique(), rel=0.05, abs=2)

    estimates = approx_distinct_series(spark, data_dir).collect()
    assert sorted(row.year for row in estimates) == sorted(set(exact.year))
    for row in estimates:
        assert row.series_in_year == expected_count(exact.year == row.year)
        assert row.series_to_date == expected_count(exact.year <= row.year)
    sketches = profiles.sketch_series_by_year(
        read_table(spark, data_dir, "observations")
    )
    (range_estimate,) = profiles.estimate_distinct_series(sketches, 2000, 2012).first()
    assert range_estimate == expected_count(exact.year.between(2000, 2012))


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"SELECT unit, year, list_sort(list(value)) AS sorted FROM ({NON_NULL_VALUES_SQL}) GROUP BY ALL"
    groups = {
        (g["unit"], g["year"]): g["sorted"] for g in run_sql(data_dir, sql).to_pylist()
    }
    for row in approx_value_quantiles(spark, data_dir).collect():
        values = np.array(groups.pop((row.unit, row.year)))
        assert row.row_count == len(values)
        for name, quantile in profiles.QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.01 * len(values) + 1
            )
    assert not groups


def test_most_revised_reports_heavy_hitters_within_error_bound(spark, data_dir):
    counts = run_sql(data_dir, "FROM revisions").to_pandas().series_id.value_counts()
    max_error = 0.001 * counts.sum()
    estimates = dict(approx_most_revised(spark, data_dir).collect())
    assert set(counts.index[counts >= 2 * max_error]) <= set(estimates)
    for series_id, estimate in estimates.items():
        assert (
            counts[series_id] >= max_error
            and abs(estimate - counts[series_id]) <= max_error
        )


def test_sample_includes_all_rows_of_each_sampled_series(spark, awkward_rows, database):
    observations, catalog = read_tables(spark, awkward_rows, *SERIES_TABLES)
    sampled_series = publish_sample(observations, catalog, database, one_in=3).collect()
    ids = {row.series_id for row in sampled_series}
    expected = {
        row: n
        for row, n in rows(observations).items()
        if (row[0] or "").strip(" ") in ids
    }
    assert rows(spark.table(f"{database}.sample_observations")) == expected
    assert sum(row.row_count for row in sampled_series) == sum(expected.values())
    assert sum(row.weight for row in sampled_series) == pytest.approx(catalog.count())
