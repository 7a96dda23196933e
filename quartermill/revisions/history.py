"""Version history for each cell, with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.operators.relational import latest_per_key
from quartermill.operators.timelines import Timeline
from quartermill.series.points import CELL_KEY
from quartermill.sinks.keyed_table import KeyedTable

_KEY = [*CELL_KEY, "valid_from"]
_NOTICE = [*_KEY, "value", "withdrawn", "revision_id"]
_SCHEMA = """series_id string, year int, period string, valid_from timestamp_ntz,
    valid_to timestamp_ntz, value double, withdrawn boolean, revision_id bigint,
    is_change boolean"""


class RevisionHistory:
    """A history table that supports out-of-order revision notices.

    Withdrawals and notices that repeat the previous value are stored but excluded from `spans`.
    They are retained because a late-arriving notice with an earlier release time can make them
    the start of a new validity interval.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, _KEY, bucket_by="series_id")

    def add(self, notices: DataFrame) -> None:
        """Upsert notices and recompute the validity intervals of the affected cells."""
        existing = self._table.read(matching=notices.select(CELL_KEY).distinct())
        incoming = notices.withColumnRenamed("released_at", "valid_from")
        combined = existing.select(_NOTICE).union(incoming.select(_NOTICE))
        self._table.merge(
            _with_valid_to(latest_per_key(combined, _KEY, ["revision_id"]))
        )

    def spans(self) -> DataFrame:
        """Return the versions of all cells; `valid_to` is null for current versions."""
        versions = self._table.read().filter(F.col("is_change") & ~F.col("withdrawn"))
        return versions.select(*_KEY, "valid_to", "value", "revision_id")


def _with_valid_to(notices: DataFrame) -> DataFrame:
    timeline = Timeline(CELL_KEY, "valid_from")
    state = F.struct(
        "withdrawn", F.when(~F.col("withdrawn"), F.col("value")).alias("value")
    )
    notices = timeline.previous(notices, state, "before").withColumn(
        "is_change", ~state.eqNullSafe(F.col("before"))
    )
    change_time = F.when(F.col("is_change"), F.col("valid_from"))
    return timeline.next_known(notices, change_time, "valid_to")
