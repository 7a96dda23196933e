"""Strict JSON validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartermill.functions.columns import ColumnLike, as_column

# Reader options that disable the extensions to RFC 8259 that Spark allows by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def valid_json(text: ColumnLike) -> Column:
    """Check whether the text is exactly one well-formed JSON value. Null input returns false.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is wrapped in an array with its own hash appended as a sentinel: the sentinel is parsed as the
    second element only if nothing but whitespace follows the value.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    elements = F.from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS)
    return F.slice(elements, 2, 2).eqNullSafe(F.array(sentinel))
