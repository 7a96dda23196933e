"""Skew-tolerant lag and lead over each key's events.

A plain window sorts all rows of a key in one task. Here a key's events are first sorted within
short time slots, which are distributed across the cluster. Only the first and last row of each
slot are then shuffled to one task, to propagate values across slot boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quartermill.functions.columns import ColumnLike, as_column
from quartermill.functions.times import time_bucket

_HELPER_COLUMNS = ("_slot", "_first", "_lane")


@dataclass(frozen=True)
class Timeline:
    """A window over each key's events, ordered by `time` and then `ties`, which must break all ties."""

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()
    slot_width: timedelta = timedelta(minutes=5)

    def previous(self, events: DataFrame, value: ColumnLike, alias: str) -> DataFrame:
        """Add the previous event's value, like `lag`."""
        return self._adjacent(events, value, alias, F.asc)

    def following(self, events: DataFrame, value: ColumnLike, alias: str) -> DataFrame:
        """Add the next event's value, like `lead`."""
        return self._adjacent(events, value, alias, F.desc)

    def next_known(self, events: DataFrame, value: ColumnLike, alias: str) -> DataFrame:
        """Add the first non-null value among the subsequent events."""
        slot_window, boundary_window = self._windows(F.desc)
        preceding = (Window.unboundedPreceding, -1)
        running_window = slot_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        last_value, last_carried = (
            F.last(column, ignorenulls=True) for column in (alias, "_carried")
        )
        slot_value = F.when(
            F.lead(F.lit(True)).over(slot_window).isNull(),
            last_value.over(running_window),
        )
        return (
            self._mark_edges(events.withColumn(alias, as_column(value)), slot_window)
            .withColumns(
                {
                    "_carried": slot_value,
                    alias: last_value.over(slot_window.rowsBetween(*preceding)),
                }
            )
            .withColumn(
                "_carried", last_carried.over(boundary_window.rowsBetween(*preceding))
            )
            .withColumn(
                alias, F.coalesce(alias, F.first("_carried").over(running_window))
            )
            .drop("_carried", *_HELPER_COLUMNS)
        )

    def _adjacent(
        self, events: DataFrame, value: ColumnLike, alias: str, direction: Callable
    ) -> DataFrame:
        slot_window, boundary_window = self._windows(direction)
        boundary_lag = F.when(F.col("_first"), F.lag("_value").over(boundary_window))
        return (
            self._mark_edges(events.withColumn("_value", as_column(value)), slot_window)
            .withColumn(alias, F.lag("_value").over(slot_window))
            .withColumn(alias, boundary_lag.otherwise(F.col(alias)))
            .drop("_value", *_HELPER_COLUMNS)
        )

    def _mark_edges(self, events: DataFrame, slot_window: WindowSpec) -> DataFrame:
        """Set `_lane` to null for each slot's first and last row, and to the slot for other rows."""
        is_first = F.lag(F.lit(True)).over(slot_window).isNull()
        is_last = F.lead(F.lit(True)).over(slot_window).isNull()
        return events.withColumn(
            "_slot", time_bucket(self.time, self.slot_width)
        ).withColumns(
            {"_first": is_first, "_lane": F.when(~is_first & ~is_last, F.col("_slot"))}
        )

    def _windows(self, direction: Callable) -> list[WindowSpec]:
        order_by = [direction(column) for column in (self.time, *self.ties)]
        return [
            Window.partitionBy(*self.keys, column).orderBy(*order_by)
            for column in ("_slot", "_lane")
        ]
