"""Find near-duplicate documents using SetSketch locality-sensitive hashing (LSH).

1. Deduplicate documents with identical shingle sets, keeping the smallest ID.
2. Bucket sketches that match on a full band of registers. Within each bucket, connect pairs whose
   maximum-likelihood Jaccard estimate is near or above the threshold into candidate clusters.
3. Within each cluster, verify edges on the full shingle sets. Only candidate texts are shuffled.
"""

import math
from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import mix64, segment_ids, run_starts, segment_sums
from quartermill.llm.set_sketch import (
    Banding,
    choose_banding,
    estimate_jaccard,
    shingle_sets,
    sketch,
)
from quartermill.llm.tiles import (
    TILE_ROWS,
    PairMatcher,
    components,
    build_component_edges,
)
from quartermill.llm.words import binary_array, text_chunks, select_texts, utf8_bytes
from quartermill.operators.lookups import (
    SMALL_TABLE_BYTES,
    broadcast_if_small,
    enrich_skewed,
)
from quartermill.workspace import materialize

TILE_BYTES = 4 * 1024**2

# The two hashes that identify a shingle set.
_SET_KEY_COLUMNS = ["digest", "check"]
# Margin for the discretization and skew of the Jaccard estimates.
_ESTIMATE_TOLERANCE = 0.02
# Maximum number of cells per chunk of the set-by-shingle incidence matrix.
_MATRIX_CELLS = 4 * 1024**2


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    false_negative_rate: float = 1e-5,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id, n_shingles, component_id, kept` for each row.

    Two documents match if the Jaccard similarity of their shingle sets is at least `min_percent`.
    `component_id` is the smallest ID in the connected component, and that document is `kept`. Every
    match is verified exactly. Banding and estimation each miss a pair at the threshold with a
    probability of about `false_negative_rate`, and miss more similar pairs far less often.

    Rows with no words or a null ID never match and are always kept. Rows that share an ID are
    treated as one document and get the same `component_id` and `kept`.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must be from 1 to 100 percent"
        )
    texts = select_texts(docs)
    threshold = min_percent / 100
    banding = choose_banding(threshold, false_negative_rate)
    sketches = materialize(_compute_sketches(texts, shingle_words, banding))
    n_rows = sketches.count()

    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    representative = F.min_by(F.struct("*"), "doc_id").alias("first")
    deduplicated = materialize(
        valid_sketches.groupBy(_SET_KEY_COLUMNS).agg(representative).select("first.*"),
        n_rows,
    )
    duplicate_edges = valid_sketches.join(
        deduplicated.select(*_SET_KEY_COLUMNS, F.col("doc_id").alias("root")),
        _SET_KEY_COLUMNS,
    )
    duplicate_edges = materialize(
        duplicate_edges.select("doc_id", "root").filter("doc_id <> root"), n_rows
    )

    std_error = math.sqrt(threshold * (1 - threshold) / banding.registers)
    min_estimate = (
        threshold
        + NormalDist().inv_cdf(false_negative_rate) * std_error
        - _ESTIMATE_TOLERANCE
    )
    candidates = materialize(_find_candidates(deduplicated, banding), n_rows)
    candidate_edges = build_component_edges(
        _get_bucket_members(candidates, tile_rows),
        _estimated_jaccard_matcher(min_estimate),
        n_rows,
    )

    members = _get_cluster_members(
        components(candidate_edges), candidates, texts, tile_rows, n_rows
    )
    verified_edges = build_component_edges(
        members, _exact_jaccard_matcher(shingle_words, min_percent), n_rows
    )
    labels = components(verified_edges.union(duplicate_edges)).toDF(
        "doc_id", "component"
    )
    return sketches.join(labels, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Compute each text's byte size, shingle count, sketch registers and two shingle-set hashes."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingles, offsets = shingle_sets(chunk["text"], shingle_words)
            registers = sketch(shingles, offsets, banding.registers).ravel()
            register_offsets = np.arange(len(offsets)) * banding.registers
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "bytes": np.diff(utf8_bytes(chunk["text"])[1]),
                    "n_shingles": np.diff(offsets),
                    "digest": segment_sums(shingles.view(np.int64), offsets),
                    "check": segment_sums(mix64(shingles).view(np.int64), offsets),
                    "registers": binary_array(registers, register_offsets),
                }
            )

    base_schema = "doc_id bigint, bytes bigint, n_shingles bigint"
    return texts.mapInArrow(
        sketch_batches, f"{base_schema}, digest bigint, check bigint, registers binary"
    )


def _find_candidates(sketches: DataFrame, banding: Banding) -> DataFrame:
    """Return the sketches that share an LSH bucket, with their `buckets` as `group, size` structs.

    Near-duplicates collide in many bands. The group ID is a hash of a bucket's members, so buckets
    with the same members are deduplicated. `centrality` is the total size of a sketch's buckets.
    """
    band_bytes = 2 * banding.rows
    registers = F.col("registers")
    band_hashes = [
        F.xxhash64(F.lit(band), registers.substr(band * band_bytes + 1, band_bytes))
        for band in range(banding.bands)
    ]
    entries = sketches.select(
        "doc_id", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    group_id = F.xxhash64(
        F.bit_xor(F.xxhash64("doc_id")), F.min("doc_id"), F.count("*")
    )
    shared_buckets = entries.groupBy("bucket").agg(
        group_id.alias("group"), F.count("*").alias("size")
    )
    shared_buckets = (
        shared_buckets.filter("size > 1")
        .groupBy("group", "size")
        .agg(F.min("bucket").alias("bucket"))
    )
    by_doc = entries.join(shared_buckets, "bucket").groupBy("doc_id")
    buckets = F.collect_set(F.struct("group", "size")).alias("buckets")
    return sketches.drop(*_SET_KEY_COLUMNS).join(
        by_doc.agg(buckets, F.sum("size").alias("centrality")), "doc_id"
    )


def _get_bucket_members(candidates: DataFrame, tile_rows: int) -> DataFrame:
    """Return one row per bucket member, with its sketch as the payload."""
    payload = F.struct("n_shingles", "registers").alias("payload")
    members = candidates.select("doc_id", "centrality", payload, F.inline("buckets"))
    return members.withColumn("tiles", F.ceil(F.col("size") / tile_rows))


def _get_cluster_members(
    clusters: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    tile_rows: int,
    n_rows: int,
) -> DataFrame:
    """Return the cluster members, with their texts as the payload."""
    # A cluster's ID is its smallest member, which has no row of its own and must be added.
    members = clusters.select(
        F.explode(F.array("node", "component")), "component"
    ).distinct()
    doc_stats = candidates.select("doc_id", "bytes", "centrality")
    members = members.toDF("doc_id", "group").join(doc_stats, "doc_id")
    members = materialize(members, n_rows)
    size = F.count("*")
    n_tiles = F.ceil(
        F.greatest(size / tile_rows, F.least(F.sum("bytes") / TILE_BYTES, size / 2))
    )
    groups = members.groupBy("group").agg(size.alias("size"), n_tiles.alias("tiles"))
    groups = materialize(groups, n_rows)
    members = enrich_skewed(
        members, groups, ["group"], ["size", "tiles"], SMALL_TABLE_BYTES
    )
    payloads = texts.withColumnRenamed("text", "payload")
    return materialize(payloads.join(broadcast_if_small(members), "doc_id"))


def _estimated_jaccard_matcher(min_estimate: float) -> PairMatcher:
    """Build a matcher for sketches with an estimated similarity of at least `min_estimate`."""

    def build_predicate(tile: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = tile.field("n_shingles").to_numpy()
        registers = (
            utf8_bytes(tile.field("registers"))[0]
            .view(np.uint16)
            .reshape(len(tile), -1)
        )
        # Prefilter: skip estimation for pairs with fewer equal registers than this.
        min_equal_registers = (min_estimate - 0.05) * registers.shape[1]

        def is_match(row: int, other_rows: np.ndarray) -> np.ndarray:
            matches = (registers[other_rows] == registers[row]).sum(
                axis=1, dtype=np.uint16
            ) >= min_equal_registers
            if len(candidates := other_rows[matches]):
                sketch_args = (
                    registers[row],
                    sizes[row],
                    registers[candidates],
                    sizes[candidates],
                )
                matches[np.flatnonzero(matches)] = (
                    estimate_jaccard(*sketch_args) >= min_estimate
                )
            return matches

        return is_match

    return build_predicate


def _exact_jaccard_matcher(shingle_words: int, min_percent: int) -> PairMatcher:
    """Build a matcher for texts with an exact Jaccard similarity of at least `min_percent`."""

    def build_predicate(tile: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        shingles, offsets = shingle_sets(tile, shingle_words)
        sizes = np.diff(offsets)
        intersections = _intersection_sizes(shingles, offsets)

        def is_match(row: int, other_rows: np.ndarray) -> np.ndarray:
            overlap = intersections[row, other_rows].astype(np.int64)
            return (overlap > 0) & (
                100 * overlap
                >= min_percent * (sizes[row] + sizes[other_rows] - overlap)
            )

        return is_match

    return build_predicate


def _intersection_sizes(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes using chunked incidence matrix products.

    Only the off-diagonal entries are valid.
    """
    order = np.argsort(elements)
    n_sets = len(offsets) - 1
    is_first = run_starts(elements[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = segment_ids(offsets)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((n_sets, n_sets), np.int32)
    chunk_width = max(_MATRIX_CELLS // n_sets, 1)
    split_points = np.flatnonzero(run_starts(columns // chunk_width))[1:]
    for chunk_rows, chunk_columns in zip(
        np.split(rows, split_points), np.split(columns % chunk_width, split_points)
    ):
        incidence = np.zeros((n_sets, chunk_columns.max(initial=0) + 1), np.float32)
        incidence[chunk_rows, chunk_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections
