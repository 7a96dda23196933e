"""Revision size and frequency statistics per series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.numbers import (
    from_thousandths,
    sum_of_thousandths,
    to_thousandths,
)
from quartermill.operators.lookups import frequent_values
from quartermill.revisions.cells import VERSION_ORDER
from quartermill.series.points import CELL_KEY


def summarise_revision_sizes(revisions: DataFrame) -> DataFrame:
    """Summarise, per series, the change in value between each cell's first and last revision."""
    version = F.struct(*VERSION_ORDER, "value")
    revised_cells = (
        revisions.filter(~F.col("withdrawn") & F.isnotnull("value"))
        .groupBy(CELL_KEY)
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .filter(F.col("first.revision_id") != F.col("last.revision_id"))
    )
    delta = to_thousandths("last.value") - to_thousandths("first.value")
    cell_count = F.count("*")
    return revised_cells.groupBy("series_id").agg(
        cell_count.alias("cells"),
        (sum_of_thousandths(delta).cast("double") / cell_count).alias("mean_revision"),
        (sum_of_thousandths(F.abs(delta)).cast("double") / cell_count).alias(
            "mean_abs_revision"
        ),
        from_thousandths(F.max(F.abs(delta))).alias("max_abs_revision"),
        F.count_if(F.col("first.value") * F.col("last.value") < 0).alias("sign_flips"),
    )


def find_most_revised_series(
    revisions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find the series that account for at least `min_share` of all revision rows.

    The result is approximate and may also include series above half that threshold.
    """
    return frequent_values(revisions, F.col("series_id"), min_share).toDF(
        "series_id", "estimated_rows"
    )
