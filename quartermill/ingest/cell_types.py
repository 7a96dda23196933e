"""Type inference and casting for text cells."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartermill.functions.text import fully_matches, trim_to_null

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"

# Candidate types and their regex patterns, in order of preference. The fallback is string.
ALL_TYPES = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r"([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?",
    "boolean": "(?i)true|false",
}
# Exclude int so that tables reloaded daily keep a stable schema as their values grow.
STABLE_TYPES = {name: pattern for name, pattern in ALL_TYPES.items() if name != "int"}
PLAIN_NUMERIC_TYPES = {"bigint": r"-?\d{1,18}", "double": r"-?\d+(\.\d+)?"}

TypePatterns = Mapping[str, str]


def cast_cell(field: Column, type_name: str) -> Column:
    """Cast a padded field to a type. Strings keep their padding; timestamps use `timestamp_ntz`."""
    if type_name == "string":
        return F.nullif(field, F.lit(""))
    return trim_to_null(field).try_cast(type_name.replace("timestamp", "timestamp_ntz"))


def compatible_type_mask(cells: Column, types: TypePatterns) -> Column:
    """Return a bitmask of the types valid for all `cells`, which must be trimmed and non-empty."""

    def is_compatible(cell: Column, name: str) -> Column:
        matches = fully_matches(cell, types[name])
        if types is PLAIN_NUMERIC_TYPES:
            return matches
        value = cast_cell(cell, name)
        return matches & (
            F.abs(value) < float("inf") if name == "double" else value.isNotNull()
        )

    def type_bit(index: int, name: str) -> Column:
        return F.when(
            F.forall(cells, lambda cell: is_compatible(cell, name)), 1 << index
        ).otherwise(0)

    return sum(type_bit(index, name) for index, name in enumerate(types))


def preferred_type(mask: Column, types: TypePatterns) -> Column:
    """Return the name of the first type set in `mask`, or `string` if the mask is zero or null."""
    candidates = (
        F.when(mask.bitwiseAND(1 << index) > 0, name)
        for index, name in enumerate(types)
    )
    return F.coalesce(*candidates, F.lit("string"))
