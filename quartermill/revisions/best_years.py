"""Incrementally update the stored best-year report by recomputing only the revised years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.reports.standard import yearly_sums
from quartermill.revisions.cells import get_cell_table, get_latest_loaded_cells
from quartermill.sinks.keyed_table import KeyedTable
from quartermill.workspace import materialize

SERIES_YEAR = ["series_id", "year"]

_SCHEMA = """series_id string, year int, yearly_sum double, removed boolean,
    years array<struct<year: int, yearly_sum: decimal(32,3)>>"""


class BestYearReport:
    """The stored best-year report and its source cells. Series with no values are omitted.

    Each row also stores all yearly sums for its series, so when a revision demotes the best year,
    its replacement can be found without rescanning the cells.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._cells = get_cell_table(spark, f"{path}/cells", bucket_by="series_id")
        self._table = KeyedTable(
            spark,
            f"{path}/best_year",
            _SCHEMA,
            ["series_id"],
            deleted="removed",
            bucket_by="series_id",
        )

    def read(self) -> DataFrame:
        """Return a snapshot of `series_id, year, yearly_sum` that is unaffected by later writes."""
        return self._table.read().drop("years")

    def rebuild(self, observations: DataFrame) -> None:
        """Fully rebuild the report from the latest loaded row for each cell."""
        self._cells.replace(get_latest_loaded_cells(observations))
        self._table.replace(_build_report_rows(yearly_sums(self._cells.read())))

    def revise(self, notices: DataFrame) -> None:
        """Apply a batch of revision notices and recompute the affected years.

        This is idempotent, and batches can be applied in any order.
        """
        affected_years = materialize(
            self._cells.merge(notices).select(SERIES_YEAR).distinct()
        )
        existing = self._table.read(
            matching=affected_years.select("series_id").distinct()
        )
        unaffected = existing.select("series_id", F.inline("years")).join(
            affected_years, SERIES_YEAR, "left_anti"
        )
        recomputed = affected_years.join(
            yearly_sums(self._cells.read(matching=affected_years)), SERIES_YEAR, "left"
        )
        self._table.merge(_build_report_rows(unaffected.unionByName(recomputed)))


def compare_reports(series: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Add `old_year, old_sum, new_year, new_sum` and a `changed` flag for each `series_id`."""
    for prefix, report in (("old", old), ("new", new)):
        renamed = report.toDF("series_id", f"{prefix}_year", f"{prefix}_sum")
        series = series.join(renamed, "series_id", "left")
    is_unchanged = F.struct("old_year", "old_sum").eqNullSafe(
        F.struct("new_year", "new_sum")
    )
    return series.withColumn("changed", ~is_unchanged)


def _build_report_rows(sums: DataFrame) -> DataFrame:
    has_sum = F.isnotnull("yearly_sum")
    sort_key = F.when(has_sum, F.struct(-F.col("yearly_sum"), "year"))
    return sums.groupBy("series_id").agg(
        F.min(sort_key)["year"].alias("year"),
        F.max("yearly_sum").alias("yearly_sum"),
        (~F.bool_or(has_sum)).alias("removed"),
        F.collect_list(F.when(has_sum, F.struct("year", "yearly_sum"))).alias("years"),
    )
