"""Compare series by the shape of their last ten full years.

A shape is the vector of a series' values, mean-centred and scaled to unit norm. The dot product of
two shapes is then their Pearson correlation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.quarters import QUARTERS
from quartermill.operators.linkage import group_by_similarity
from quartermill.operators.lookups import enrich_skewed
from quartermill.operators.matrices import sum_batch_summaries, to_lists, to_matrix
from quartermill.operators.neighbours import nearest_neighbours
from quartermill.series import points as pts
from quartermill.workspace import materialize

SHAPE_YEARS = (2015, 2024)
SHAPE_LENGTH = 4 * (SHAPE_YEARS[1] - SHAPE_YEARS[0] + 1)
# Round off floating-point noise so that rescaled copies of a series compare equal.
SHAPE_DECIMALS = 13


def series_shapes(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Return `series` with each shape as `vector`, excluding incomplete and constant series."""

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed_point = np.rint(to_matrix(batch["vector"]) * 1000)
            centred = fixed_point - fixed_point[:, :1]
            centred -= centred.mean(axis=1, keepdims=True)
            norms = np.linalg.norm(centred, axis=1)
            has_variance = norms > 0
            shapes = (centred[has_variance] / norms[has_variance, None]).round(
                SHAPE_DECIMALS
            )
            yield batch.filter(has_variance).set_column(
                batch.num_columns - 1, "vector", to_lists(shapes)
            )

    complete_df = (
        pts.build_series_vectors(observations, series, SHAPE_YEARS)
        .filter(F.col("points") == SHAPE_LENGTH)
        .select(*series.columns, F.col("values").alias("vector"))
    )
    return complete_df.mapInArrow(normalise, complete_df.schema.toNullable())


def index_shapes(
    observations: DataFrame, catalog: DataFrame, *columns: str
) -> DataFrame:
    """Return the shapes of the index series as `id, vector`, plus the given catalog columns."""
    indexes = pts.filter_series_by_units(catalog, "index").select("series_id", *columns)
    return series_shapes(observations, indexes).withColumnRenamed("series_id", "id")


def find_most_similar(
    observations: DataFrame, catalog: DataFrame, k: int = 5, **search_options: float
) -> DataFrame:
    """Find each index's `k` most correlated indexes. `search_options` tunes the approximation."""
    return nearest_neighbours(
        index_shapes(observations, catalog), k, **search_options
    ).select(
        F.col("id").alias("series_id"),
        F.col("match").alias("neighbour_id"),
        (1 - F.col("distance") / 2).alias("correlation"),
    )


def find_comoving_groups(
    observations: DataFrame, catalog: DataFrame, min_correlation: float = 0.98
) -> DataFrame:
    """Group each sector's indexes by single-linkage clustering at `min_correlation`."""
    shapes = index_shapes(observations, catalog, "sector_id").toDF(
        "id", "block", "vector"
    )
    # Economic series differ most at low frequencies, so low-frequency cosines make good grid axes.
    cosine_basis = np.cos(
        np.pi * np.outer(range(1, 9), np.arange(SHAPE_LENGTH) + 0.5) / SHAPE_LENGTH
    )
    groups = materialize(
        group_by_similarity(
            shapes, min_correlation, cosine_basis * np.sqrt(2 / SHAPE_LENGTH)
        )
    )
    group_sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return enrich_skewed(groups, group_sizes, ["group_id"], ["group_size"]).select(
        F.col("id").alias("series_id"), "group_id", "group_size"
    )


def extract_common_factor(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Extract the first principal component of all year-on-year rates, with one row per quarter.

    Spark sums the shapes' outer products; only that small Gram matrix is decomposed on the driver.
    """
    shapes = series_shapes(
        observations, pts.filter_series_by_units(catalog, "yoy").select("series_id")
    )
    gram = sum_batch_summaries(
        shapes, "vector", lambda rows: rows.T @ rows, (SHAPE_LENGTH, SHAPE_LENGTH)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    factor = eigenvectors[:, -1] * np.sign(max(eigenvectors[:, -1], key=abs))
    quarters = np.arange(SHAPE_LENGTH if gram.any() else 0, dtype=np.int32)
    columns = {
        "year": SHAPE_YEARS[0] + quarters // 4,
        "period": np.array(QUARTERS)[quarters % 4],
        "factor": factor[quarters],
        "explained_share": np.full(len(quarters), eigenvalues[-1]) / gram.trace(),
    }
    return observations.sparkSession.createDataFrame(pa.table(columns))
