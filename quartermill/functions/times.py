"""Timestamp helpers. Timestamps are UTC `timestamp_ntz`, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartermill.functions.columns import ColumnLike, as_column
from quartermill.functions.text import fully_matches

# Components of an HTTP date such as "Tue, 03 Feb 2026 14:05:09 GMT".
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
HTTP_DATE_PATTERN = (
    rf"({'|'.join(WEEKDAYS)}), \d\d ({'|'.join(MONTHS)}) \d{{4}} \d\d:\d\d:[0-5]\d GMT"
)

EPOCH = datetime(1970, 1, 1)


def http_date_millis(header: ColumnLike) -> Column:
    """Read a `Last-Modified` header as epoch milliseconds; null unless it is a real date."""
    header = as_column(header)

    def int_at(position: int, digits: int = 2) -> Column:
        return header.substr(position, digits).try_cast("int")

    month = F.find_in_set(header.substr(9, 3), F.lit(",".join(MONTHS)))
    timestamp = F.try_make_timestamp(
        int_at(13, 4),
        month,
        int_at(6),
        int_at(18),
        int_at(21),
        int_at(24),
        F.lit("UTC"),
    )
    return F.when(fully_matches(header, HTTP_DATE_PATTERN), F.unix_millis(timestamp))


def moment(when: datetime) -> Column:
    """Create a UTC `timestamp_ntz` literal. Naive datetimes are assumed to be UTC."""
    if when.tzinfo:
        when = when.astimezone(UTC).replace(tzinfo=None)
    return F.lit(when.isoformat()).cast("timestamp_ntz")


def epoch_seconds(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return (as_column(timestamp) - moment(EPOCH)).cast("bigint")


def epoch_micros(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (as_column(timestamp) - moment(EPOCH)).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def time_bucket(timestamp: ColumnLike, width: timedelta) -> Column:
    """Return a timestamp's fixed-width bucket index, which is non-decreasing over time."""
    micros = epoch_micros(timestamp)
    width_micros = F.lit(width // timedelta(microseconds=1))
    return F.call_function("div", micros - F.pmod(micros, width_micros), width_micros)
