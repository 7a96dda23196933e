from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from quartermill.functions import names, numbers, quarters, text, times
from quartermill.functions.json_text import valid_json
from tests.support import assert_rows, make_df


def check(spark, input_type, column_fn, cases):
    """Assert that a column function maps each key in `cases` to its value."""
    inputs = make_df(spark, f"x {input_type}", [(x,) for x in cases])
    assert dict(inputs.select("x", column_fn("x")).collect()) == cases


def test_http_date_parsing_requires_valid_date_and_exact_format(spark):
    millis = int(datetime(2026, 2, 3, 14, 5, 9, tzinfo=UTC).timestamp() * 1000)
    invalid = [
        "Mon, 30 Feb 2026 10:00:00 GMT",
        "Tue, 03 Feb 2026 24:00:00 GMT",
        "Tue, 03 Feb 2026 14:05:60 GMT",
        "Tue, 3 Feb 2026 14:05:09 GMT",
        "Tue, 03 FEB 2026 14:05:09 GMT",
        "Tue, 03 Feb 2026 14:05:09 UTC",
        "Tue, 03 Feb 2026 14:05:09 GMT\n",
        "Tue, 29 Feb 1500 00:00:00 GMT",
        "",
        None,
    ]
    cases = {
        "Tue, 03 Feb 2026 14:05:09 GMT": millis,
        "Sun, 03 Feb 2026 14:05:09 GMT": millis,
    }
    check(spark, "string", times.http_date_millis, cases | dict.fromkeys(invalid))


def test_time_bucket_ignores_dst_and_floors_pre_epoch_timestamps(spark):
    new_york_dst_gap = datetime(2026, 3, 8, 2, 30)
    cases = {
        new_york_dst_gap: (new_york_dst_gap - times.EPOCH) // timedelta(hours=1),
        times.EPOCH: 0,
        times.EPOCH - timedelta(microseconds=1): -1,
    }
    check(
        spark,
        "timestamp_ntz",
        lambda x: times.time_bucket(x, timedelta(hours=1)),
        cases,
    )


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    noon_in_paris = datetime(2026, 1, 1, 12, tzinfo=timezone(timedelta(hours=1)))
    assert_rows(
        spark.range(1).select(times.moment(noon_in_paris)),
        [(datetime(2026, 1, 1, 11),)],
    )


def test_valid_json_requires_single_well_formed_value(spark):
    valid = ["{}", ' {"a": [1, 2.5e3, "\\u00e9"]}\r\n', '{"a": 1, "a": 2}', "[]"]
    valid += ["null", "0", '"x"']
    # Synthetic examples of malformed JSON that lenient parsers accept.
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "{}]",
        "{},1]",
        "1,2",
        "{},",
        '{"a": 1',
        "{'a': 1}",
    ]
    invalid += [
        '{"a": NaN}',
        '{"a": 01}',
        "[1,]",
        '"a\tb"',
        '"\\x"',
        "{} // note",
        "\ufeff{}",
    ]
    check(
        spark,
        "string",
        valid_json,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_decode_content(spark):
    check(
        spark,
        "binary",
        lambda x: text.decode_content(x, "latin-1"),
        {b"caf\xe9": "café"},
    )
    cases = {"café".encode(): "café", b"caf\xe9": None, None: None}
    check(spark, "binary", lambda x: text.decode_content(x, "utf8"), cases)


def test_lines_are_split_only_on_lf_and_crlf(spark):
    cases = {"a\r\n \t\n\nb\rc\x85d\n": ["a", "b\rc\x85d"], "": []}
    check(spark, "string", text.filled_lines, cases)


def test_escape_html_does_not_double_escape(spark):
    check(spark, "string", text.escape_html, {"<&'\"é>": "&lt;&amp;&#x27;&quot;é&gt;"})


def test_name_validation_and_normalization(spark):
    cases = {
        "pr.a b": True,
        "": False,
        "prdir/": False,
        "pr://h": False,
        "pr\\..\\x": False,
    }
    check(spark, "string", names.is_file_name, cases)
    check(
        spark,
        "string",
        lambda x: names.table_name(x, "raw"),
        {"pr.data.0.X": "raw.pr_data_0_X"},
    )
    check(
        spark,
        "string",
        names.column_names,
        {" base-year code \tId": ["base_year_code", "Id"]},
    )
    cases = {"raw/pr.a": "pr.a", "raw/": "", "other/pr.a": None}
    check(spark, "string", lambda x: names.relative_name(x, F.lit("raw/")), cases)


def test_quarter_number_round_trips_for_any_year(spark):
    years = (-(2**31), -1, 0, 2025, 2**31 - 1)
    rows = [(year, period) for year in years for period in quarters.QUARTERS]
    quarter = quarters.quarter_number("year", quarters.period_index("period"))
    df = make_df(spark, "year int, period string", rows)
    assert_rows(
        df.select(
            quarters.quarter_to_year(quarter), quarters.quarter_to_period(quarter)
        ),
        rows,
    )


def test_exact_sum_avoids_long_overflow(spark):
    max_values = spark.range(20_000).select(F.lit(999_999_999_999.999).alias("value"))
    expected = Decimal("999999999999.999") * 20_000
    assert_rows(max_values.agg(numbers.exact_sum("value")), [(expected,)])


def test_correlation_with_constant_is_null(spark):
    pairs = spark.range(100).withColumn("constant", F.lit(0.1))
    assert_rows(pairs.agg(numbers.correlation("id", "constant")), [(None,)])
