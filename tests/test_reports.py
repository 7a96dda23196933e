import pytest

from quartermill.reports import standard
from tests.support import assert_rows, make_df

# Published national figures; the first and last are synthetic, to test the range boundaries.
POPULATION = {
    2012: 1.0,
    2013: 316128839.0,
    2014: 318857056.0,
    2015: 321418821.0,
    2016: 323127515.0,
    2017: 325719178.0,
    2018: 327167439.0,
    2019: 2.0,
}


def population(spark, records=POPULATION.items()):
    return make_df(spark, "year bigint, population double", records)


def observations(spark, **series):
    """Build a DataFrame from {year: values} per series, numbering each year's periods from Q01."""
    records = [
        (series_id, year, f"Q0{period_number}", value)
        for series_id, years in series.items()
        for year, values in years.items()
        for period_number, value in enumerate(values, start=1)
    ]
    return make_df(
        spark, "series_id string, year int, period string, value double", records
    )


def test_best_year_selects_largest_sum(spark):
    df = observations(
        spark, A={1995: [1, 2], 1996: [3, 4]}, B={2000: [0, 8], 2001: [2, 3]}
    )
    assert_rows(standard.best_year(df), [("A", 1996, 7.0), ("B", 2000, 8.0)])
    assert_rows(
        standard.best_year(df.union(df)), [("A", 1996, 14.0), ("B", 2000, 16.0)]
    )


def test_best_year_is_deterministic_with_ties_float_error_and_nulls(spark):
    df = observations(
        spark,
        tie={2000: [5], 2001: [5]},
        noise={2000: [0.3], 2001: [0.1, 0.2]},
        negative={2000: [None], 2001: [-3]},
        empty={2000: [None], 2001: [None]},
    )
    assert_rows(
        standard.best_year(df),
        [
            ("tie", 2000, 5.0),
            ("noise", 2000, 0.3),
            ("negative", 2001, -3.0),
            ("empty", 2000, None),
        ],
    )


def test_best_year_includes_annual_value_unless_periods_are_specified(spark):
    df = observations(spark, A={2000: [4, None, None, None, 4], 2001: [6]})
    assert_rows(standard.best_year(df), [("A", 2000, 8.0)])
    assert_rows(standard.best_year(df, periods=["Q01", "Q02"]), [("A", 2001, 6.0)])


def test_population_stats_year_range_is_inclusive(spark):
    statistics = standard.population_stats(population(spark)).first()
    assert statistics.mean_population == 322069808.0
    assert statistics.std_population == pytest.approx(4158441.040908092, rel=1e-12)


def test_undefined_statistics_are_null(spark):
    assert_rows(standard.population_stats(population(spark, [])), [(None, None)])
    assert_rows(
        standard.population_stats(population(spark), (2019, 2030)), [(2.0, None)]
    )


@pytest.mark.parametrize(
    ("years", "matched"), [((2013, 2018), range(2013, 2019)), (None, POPULATION)]
)
def test_population_join_keeps_unmatched_years(spark, years, matched):
    all_years = dict.fromkeys(range(1995, 2026), [1, 2])
    df = observations(spark, PRS30006032=all_years, other=all_years)
    report = standard.series_with_population(df, population(spark), years=years)
    assert_rows(
        report,
        [
            (
                "PRS30006032",
                year,
                "Q01",
                1.0,
                POPULATION[year] if year in matched else None,
            )
            for year in all_years
        ],
    )
