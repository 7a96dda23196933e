"""Deterministic stratified sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartermill.operators.relational import rank_in_group

# Each stratum is ranked in 2^12 hash ranges, so even the largest is spread across the cluster.
RANGE_BITS = 12


def stratified_sample(
    df: DataFrame, stratum_column: str, id_column: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample one in `one_in` rows of each stratum, rounded up, and add their sampling `weight`.

    Rows with the lowest hashes of `id_column`, which must be unique, are selected, so the sample
    is independent of row order and partitioning. Null is treated as its own stratum.
    """
    row_hash = F.xxhash64(id_column, F.lit(seed))
    range_keys = ["_stratum", "_range"]
    hashed = df.withColumns(
        {
            "_stratum": F.struct(stratum_column),
            "_lot": row_hash,
            "_range": F.shiftright(row_hash, 64 - RANGE_BITS),
        }
    )
    stratum_window = Window.partitionBy("_stratum")
    stratum_size = F.sum("count").over(stratum_window)
    quota = F.ceil(stratum_size / one_in)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_range")) - F.col(
        "count"
    )
    range_quotas = (
        hashed.groupBy(range_keys)
        .count()
        .select(
            *range_keys,
            (quota - preceding_count).alias("_wanted"),
            (stratum_size / quota).alias("weight")
        )
        .filter(F.col("_wanted") > 0)
    )
    ranked = rank_in_group(
        hashed.join(range_quotas, range_keys), range_keys, ["_lot", id_column], "_place"
    )
    return ranked.filter(F.col("_place") <= F.col("_wanted")).select(
        *df.columns, "weight"
    )
