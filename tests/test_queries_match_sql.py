"""Check that every query with a reference SQL statement matches its DuckDB result."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from quartermill.registry import PACKAGES, get_all_queries, get_package_queries
from tests.support import assert_same_table, run_sql

SQL = {
    name: sql
    for package in PACKAGES
    for name in get_package_queries(package)
    if (
        sql := getattr(
            importlib.import_module(f"quartermill.{package}.sql"), name.upper(), None
        )
    )
}


def compare(spark, name, data_dir):
    expected = run_sql(data_dir, SQL[name])
    assert expected.num_rows > 0, "the dataset does not exercise this query"
    assert_same_table(get_all_queries()[name](spark, data_dir), expected)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward_rows):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = {"sample": sample, "awkward_rows": awkward_rows}
    cases = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            case.id: pool.submit(
                compare, spark, case.params["name"], data_dirs[case.params["data"]]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward_rows"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[f"{name}-{data}"].result()
