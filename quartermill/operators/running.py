"""Running aggregates that stay balanced across tasks despite hot keys or bursts of events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.workspace import materialize


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over each key's preceding rows; null where there are none.

    Rows are range-partitioned evenly by `keys`, which must be non-null, and `order_by`, which must
    break all ties. Each partition is aggregated independently and carries one row over to the next.
    """
    agg_specs = {
        name: (value, F.sum, _null_safe_add) for name, value in (sums or {}).items()
    }
    agg_specs |= {
        name: (value, F.max, F.greatest) for name, value in (maxima or {}).items()
    }
    range_keys = [*keys, "_range"]
    preceding = (Window.unboundedPreceding, -1)
    local_window = (
        Window.partitionBy(*range_keys).orderBy(*order_by).rowsBetween(*preceding)
    )
    carry_window = Window.partitionBy(*keys).orderBy("_range").rowsBetween(*preceding)

    range_totals = []
    carry_columns = []
    result_columns = {}
    for name, (value, aggregate, combine) in agg_specs.items():
        range_totals.append(aggregate(value).alias(f"_{name}"))
        carry_columns.append(aggregate(f"_{name}").over(carry_window).alias(f"_{name}"))
        result_columns[name] = combine(
            aggregate(value).over(local_window), F.col(f"_{name}")
        )

    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    # Only one key can span a partition boundary, so there is at most one row per partition.
    carryover = (
        partitioned.groupBy(range_keys)
        .agg(*range_totals)
        .select(
            *range_keys,
            *carry_columns,
            F.count("*").over(carry_window).alias("_ranges"),
        )
        .filter("_ranges > 0")
    )
    joined = partitioned.join(F.broadcast(carryover), range_keys, "left").withColumns(
        result_columns
    )
    return joined.select(*df.columns, *result_columns)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)
