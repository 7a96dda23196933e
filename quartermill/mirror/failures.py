"""Aggregate per-file errors into messages for the operator."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_SEPARATOR = ", "


def summarise_failures(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `attempts, failures` and a `message` of all sorted errors per group with failures.

    Identical errors are pre-aggregated before being collected, so an outage that fails every file
    in a run with the same error sends only one row through the final shuffle.
    """
    has_error = F.isnotnull("error")
    errors = F.sort_array(F.collect_list(F.when(has_error, F.struct("error", "times"))))
    repeated_errors = F.transform(
        errors, lambda e: F.array_repeat(e["error"], e["times"].cast("int"))
    )
    return (
        outcomes.groupBy(*keys, "error")
        .agg(F.count("*").alias("times"))
        .groupBy(*keys)
        .agg(
            F.sum("times").alias("attempts"),
            F.sum(F.when(has_error, F.col("times"))).alias("failures"),
            F.array_join(F.flatten(repeated_errors), ERROR_SEPARATOR).alias("message"),
        )
        .filter(F.col("failures") > 0)
    )
