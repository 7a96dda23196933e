"""Detect and interpolate missing quarters within a series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.numbers import from_thousandths, to_thousandths
from quartermill.functions.quarters import quarter_to_period, quarter_to_year
from quartermill.series import points as pts


def find_gaps(observations: DataFrame) -> DataFrame:
    """Return each range of consecutive missing quarters between two points of a series."""
    gap_start = F.col("quarter") + 1
    gap_end = F.col("quarter") + F.col("missing")
    return (
        _with_gap_to_next_point(observations)
        .filter(F.col("missing") > 0)
        .select(
            "series_id",
            quarter_to_year(gap_start).alias("from_year"),
            quarter_to_period(gap_start).alias("from_period"),
            quarter_to_year(gap_end).alias("to_year"),
            quarter_to_period(gap_end).alias("to_period"),
            F.col("missing").alias("missing_quarters"),
        )
    )


def fill_gaps(observations: DataFrame, max_quarters: int = 8) -> DataFrame:
    """Linearly interpolate gaps of up to `max_quarters`, flagging the added points as `filled`."""
    step = F.col("step")
    num_steps = F.col("missing") + 1
    fill_count = F.when(F.col("missing") <= max_quarters, F.col("missing")).otherwise(0)
    weighted_sum = (
        to_thousandths("value") * (num_steps - step)
        + to_thousandths("next_value") * step
    )
    value = F.when(step == 0, F.col("value")).otherwise(
        from_thousandths(weighted_sum) / num_steps
    )
    quarter = F.col("quarter") + step
    return (
        _with_gap_to_next_point(observations)
        .withColumn("step", F.explode(F.sequence(F.lit(0), fill_count)))
        .select(
            "series_id",
            quarter_to_year(quarter).alias("year"),
            quarter_to_period(quarter).alias("period"),
            value.alias("value"),
            (step > 0).alias("filled"),
        )
    )


def _with_gap_to_next_point(observations: DataFrame) -> DataFrame:
    window = pts.series_window()
    return pts.build_quarterly_points(observations).withColumns(
        {
            "missing": F.lead("quarter").over(window) - F.col("quarter") - 1,
            "next_value": F.lead("value").over(window),
        }
    )
