"""Column expressions that find and replace text spans. Offsets are zero-based, in code points."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`, since Spark skips subexpression elimination in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running_totals(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty integer array.

    Appending to an array copies it, so long arrays are summed in blocks to keep the cost linear.
    """

    def scan(values: Column, initial: Column) -> Column:
        """Return `initial` followed by the running total after each value."""
        return F.aggregate(
            values,
            F.array(initial).cast("array<int>"),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_SUM_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(values, start, _SUM_BLOCK_SIZE)
        )

    def sum_block(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda acc, x: acc + x)

    def scan_with_offsets(blocks: Column, offsets: Column) -> Column:
        return F.transform(
            blocks,
            lambda block, i: F.slice(scan(block, offsets[i]), 2, _SUM_BLOCK_SIZE),
        )

    def scan_blocks(blocks: Column) -> Column:
        offsets = scan(F.transform(blocks, sum_block), F.lit(0))
        return F.flatten(let(offsets, lambda bound: scan_with_offsets(blocks, bound)))

    return let(let(numbers, split_into_blocks), scan_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as `start, end, value, before` structs.

    `before` is the text since the previous match. The pattern must not match the empty string.
    """

    def add_offsets(pairs: Column) -> Column:
        lengths = F.transform(
            pairs, lambda pair: F.length(pair["before"]) + F.length(pair["value"])
        )
        return F.zip_with(
            pairs,
            running_totals(lengths),
            lambda pair, end: F.struct(
                (end - F.length(pair["value"])).alias("start"),
                end.alias("end"),
                pair["value"].alias("value"),
                pair["before"].alias("before"),
            ),
        )

    def build_matches(values: Column) -> Column:
        pairs = F.zip_with(
            F.slice(F.split(text, pattern), 1, F.size(values)),
            values,
            lambda gap, value: F.struct(gap.alias("before"), value.alias("value")),
        )
        return F.when(F.size(values) > 0, let(pairs, add_offsets)).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace `kind, start, end` spans with tags like `[EMAIL]`. Overlapping spans share a tag."""
    sorted_spans = F.array_sort(
        F.transform(
            spans,
            lambda span: F.struct(
                span["start"].alias("start"),
                (-span["end"]).alias("back"),
                F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")).alias("tag"),
            ),
        )
    )

    def merge_span(acc: Column, span: Column) -> Column:
        gap = text.substr(acc["reach"] + 1, span["start"] - acc["reach"])
        masked = F.when(span["start"] < acc["reach"], acc["text"])
        return F.struct(
            masked.otherwise(F.concat(acc["text"], gap, span["tag"])).alias("text"),
            F.greatest(acc["reach"], -span["back"]).alias("reach"),
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["reach"] + 1))

    initial = F.struct(F.lit(""), F.lit(0)).cast("struct<text: string, reach: int>")
    return F.aggregate(sorted_spans, initial, merge_span, append_remainder)
