import json

from quartermill.population import figures
from quartermill.population.snapshots import scan_snapshot, store_snapshots
from tests.support import assert_rows, timestamp_at, make_df


def body(*records):
    data = [
        {"Nation": "É", "Year": year, "Population": count} for year, count in records
    ]
    return json.dumps({"data": data}, indent=2, ensure_ascii=False)


def test_only_valid_response_overwrites_snapshot(spark, tmp_path):
    folder = tmp_path / "not yet there"

    def store_and_read(*responses):
        store_snapshots(make_df(spark, "population_replies", responses), str(folder))
        return (folder / "nation_data.json").read_text(encoding="utf-8")

    first, second = body((2015, 1.0)), body((2015, 2))
    assert (
        store_and_read(
            (1, "nation", timestamp_at(0), first),
            (2, "nation", timestamp_at(1), second[:-1]),
        )
        == first
    )
    assert (
        store_and_read((3, "nation", timestamp_at(2), "<html>Made-up outage</html>"))
        == first
    )
    assert store_and_read((4, "nation", timestamp_at(3), second)) == second
    assert_rows(scan_snapshot(spark, str(folder), "nation"), [("É", 2015, 2.0)])
    assert_rows(scan_snapshot(spark, str(folder), "elsewhere"), [])


def test_upsert_inserts_and_updates_years_idempotently(spark, tmp_path):
    table = figures.population_table(spark, str(tmp_path))
    existing_records = [("", year, 10.0) for year in (2020, 2021, 2022)]
    figures.load_documents(
        table,
        make_df(spark, "population_docs", [("a", timestamp_at(5), existing_records)]),
    )
    responses = make_df(
        spark,
        "population_replies",
        [
            (1, "a", timestamp_at(5), body((2020, 99), (2019, 9))),
            (2, "a", timestamp_at(6), body((2021, 11), (2021, 12), (2022, None))),
            (3, "a", timestamp_at(7), body((2022, 99)) + " made-up junk"),
        ],
    )
    expected = {2019: 9.0, 2020: 10.0, 2021: 12.0, 2022: 10.0}
    changes = {2019: "inserted", 2021: "updated"}
    assert_rows(
        figures.upsert_replies(table, responses),
        [
            ("a", year, count, changes.get(year, "unchanged"))
            for year, count in expected.items()
        ],
    )
    assert_rows(
        figures.upsert_replies(table, responses),
        [("a", year, count, "unchanged") for year, count in expected.items()],
    )


def test_snapshots_ignore_stale_responses_and_use_a_distinct_file_per_area(
    spark, tmp_path
):
    def store_responses(*responses):
        outcomes = store_snapshots(
            make_df(spark, "population_replies", responses), str(tmp_path)
        )
        return dict(outcomes.select("area", "reply_id").collect())

    assert store_responses(
        (5, "a/b", timestamp_at(1), "5"), (6, "a%2Fb", timestamp_at(1), "6")
    ) == {"a/b": 5, "a%2Fb": 6}
    assert store_responses(
        (9, "a/b", timestamp_at(0), "9"), (7, "a%2Fb", timestamp_at(1), "7")
    ) == {"a/b": 5, "a%2Fb": 7}
    stored = {path.name: path.read_text() for path in tmp_path.glob("*.json")}
    assert stored == {"a%2Fb_data.json": "5", "a%252Fb_data.json": "7"}
