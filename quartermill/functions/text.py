"""Decoding, splitting and escaping text."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartermill.functions.columns import ColumnLike, as_column

LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"

# HTML special characters. The ampersand must come first to avoid double-escaping the others.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def decode_content(content: ColumnLike, charset: str = LATIN_1) -> Column:
    """Decode bytes to a string. When `charset` is UTF-8, invalid input returns null."""
    codec = codecs.lookup(charset)
    if codec == codecs.lookup(UTF_8):
        return F.try_validate_utf8(as_column(content).cast("string"))
    return F.decode(content, LATIN_1 if codec == codecs.lookup(LATIN_1) else charset)


def trim_to_null(text: ColumnLike) -> Column:
    """Trim leading and trailing spaces and convert empty strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def fully_matches(text: ColumnLike, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike `$`, this allows no trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def split_lines(text: ColumnLike) -> Column:
    """Split text on LF and CRLF line endings."""
    return F.split(text, "\r?\n")


def first_line(content: ColumnLike) -> Column:
    """Decode the first line of Latin-1 bytes without decoding the rest."""
    content = as_column(content)
    length = F.octet_length(F.substring_index(content.cast("string"), "\n", 1))
    return split_lines(decode_content(F.substring(content, 1, length + 1)))[0]


def is_filled(line: ColumnLike) -> Column:
    """Check whether a line contains any character other than spaces and tabs."""
    return as_column(line).rlike("[^ \t]")


def filled_lines(text: ColumnLike) -> Column:
    """Return the non-blank lines of the text."""
    return F.filter(split_lines(text), is_filled)


def split_fields(line: ColumnLike) -> Column:
    """Split a line on tabs. Quotes are treated as literal characters."""
    return F.split(line, "\t")


def escape_html(text: ColumnLike) -> Column:
    """Escape text for use in an HTML element or a quoted attribute."""
    escaped = as_column(text)
    for character, entity in HTML_ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped
