"""Fetch and parse population API responses."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.functions.columns import ColumnLike
from quartermill.functions.json_text import STRICT_JSON_OPTIONS, valid_json
from quartermill.functions.text import UTF_8, decode_content
from quartermill.functions.times import moment
from quartermill.operators.cleaning import explode_records
from quartermill.operators.timelines import Timeline
from quartermill.sources.web import WebClient, fetch_urls
from quartermill.workspace import materialize

# Schema of one element in a response's `data` array.
ELEMENT_SCHEMA = "Nation string, Year bigint, Population double"

RECORDS_TYPE = "array<struct<area_name: string, year: bigint, population: double>>"

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def fetch_replies(endpoints: DataFrame, client: WebClient) -> DataFrame:
    """Eagerly fetch each `area, url` and return `reply_id, area, fetched_at, body, url, error`."""
    now = moment(datetime.now(UTC))
    responses = fetch_urls(endpoints.select("area", "url").distinct(), client).select(
        F.xxhash64("area", "url", now).alias("reply_id"),
        "area",
        now.alias("fetched_at"),
        decode_content("content", UTF_8).alias("body"),
        "url",
        "error",
    )
    return materialize(responses)


def parse_records(body: ColumnLike) -> Column:
    """Parse the `data` array of a valid JSON object into records. Return null for any other input.

    Fields with the wrong JSON type and non-object elements become null.
    """
    # Parse the array in one pass. If it has non-object elements, fall back to per-element parsing.
    parsed_array = F.from_json(
        body, f"data array<struct<{ELEMENT_SCHEMA}>>", STRICT_JSON_OPTIONS
    )["data"]
    elements = F.from_json(body, "data array<string>", STRICT_JSON_OPTIONS)["data"]
    # Read as text, objects and stringified objects are identical. Prefix all strings to tell them apart.
    prefixed = F.regexp_replace(body, _JSON_STRING, '"_$1"')
    prefixed = F.from_json(prefixed, "_data array<string>", STRICT_JSON_OPTIONS)[
        "_data"
    ]

    def parse_element(element: Column, prefixed_element: Column) -> Column:
        parsed = F.from_json(element, ELEMENT_SCHEMA, STRICT_JSON_OPTIONS)
        return F.when(prefixed_element.startswith("{"), parsed)

    records = F.coalesce(
        parsed_array, F.zip_with(elements, prefixed, parse_element)
    ).cast(RECORDS_TYPE)
    return F.when(F.regexp_like(body, F.lit(r"\A\s*\{")), records)


def parse_replies(responses: DataFrame) -> DataFrame:
    """Filter to valid JSON responses and replace `body` with `data`, an array of parsed records."""
    return (
        responses.filter(valid_json("body"))
        .withColumn("data", parse_records("body"))
        .drop("body")
    )


def flatten_replies(responses: DataFrame) -> DataFrame:
    """Return one row per record of each valid response, numbered from 1, deduplicating redeliveries."""
    records = explode_records(parse_replies(responses), "data", position_as="position")
    record_no = (F.col("position") + 1).alias("record_no")
    return records.select("reply_id", record_no, "area", "data.*").distinct()


def find_restatements(responses: DataFrame) -> DataFrame:
    """Find responses whose population for an area and year differs from the last reported value.

    If a response contains duplicate years, the maximum value is used.
    """
    records = explode_records(parse_replies(responses), "data")
    populations = (
        records.groupBy("area", "data.year", "fetched_at", "reply_id")
        .agg(F.max("data.population").alias("population"))
        .filter(F.isnotnull("year") & F.isnotnull("population"))
    )
    timeline = Timeline(["area", "year"], "fetched_at", ["reply_id"])
    with_previous = timeline.previous(populations, "population", "earlier_population")
    return with_previous.filter(F.col("population") != F.col("earlier_population"))
