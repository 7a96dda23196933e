"""Catalog reconciliation against observations, and stratified sampling of series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.operators.lookups import semi_join_skewed
from quartermill.operators.sampling import stratified_sample
from quartermill.reports.standard import filter_reportable
from quartermill.sinks.tables import write_table
from quartermill.workspace import materialize


def reconcile_catalog(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the row count, observed year range and `status` of every series in either input."""
    observed = (
        filter_reportable(observations)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("rows"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    declared = catalog.select(
        "series_id", "begin_year", "end_year", F.lit(True).alias("listed")
    )
    range_mismatch = F.array("begin_year", "end_year") != F.array(
        "first_year", "last_year"
    )
    status = (
        F.when(F.isnull("listed"), "unlisted")
        .when(F.isnull("rows"), "no_data")
        .when(F.isnull("begin_year") | F.isnull("end_year"), "span_unknown")
        .when(range_mismatch, "span_differs")
        .otherwise("ok")
    )
    return observed.join(declared, "series_id", "full").select(
        "series_id",
        F.zeroifnull("rows").alias("row_count"),
        "first_year",
        "last_year",
        status.alias("status"),
    )


def publish_sample(
    observations: DataFrame,
    catalog: DataFrame,
    database: str,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Draw series from every sector, and replace `sample_observations` with all of their rows.

    Returns the draw: `series_id, sector_id, row_count`, and the `weight` that scales it back up.
    """
    series = catalog.select("series_id", "sector_id")
    sampled_series = materialize(
        stratified_sample(series, "sector_id", "series_id", one_in, seed)
    )
    keyed = observations.withColumn("key", F.trim("series_id"))
    sample = semi_join_skewed(
        keyed, sampled_series.select(F.col("series_id").alias("key"))
    ).drop("key")
    sample_table = write_table(sample, database, "sample_observations")
    counts = sample_table.groupBy(F.trim("series_id").alias("series_id")).count()
    return sampled_series.join(counts, "series_id", "left").select(
        *sampled_series.columns, F.zeroifnull("count").alias("row_count")
    )
