"""Upserts and deletes on plain Parquet, which has no MERGE."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartermill.operators.lookups import bloom_semi_join, split_by_bloom_filter
from quartermill.operators.relational import latest_per_key
from quartermill.session import default_settings
from quartermill.sources.file_store import FileStore
from quartermill.workspace import make_unique_name

_COMMITS = "commits/"
_VERSION = "_version"
_BUCKET = "_bucket"
BUCKETS = 16

# Keep partitions small: write tasks sort their rows, which takes about 10x their shuffle size.
_WRITE_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


class _Commit(NamedTuple):
    """A fully written folder containing versions `first` through `last`."""

    first: int
    last: int
    is_base: bool
    buckets: int
    folder: str

    @classmethod
    def named(cls, folder: str) -> "_Commit":
        kind, first, last, *buckets, _ = folder.split("_")
        return cls(
            int(first),
            int(last),
            kind == "base",
            int(buckets[0]) if buckets else 0,
            folder,
        )


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base snapshot plus change batches.

    A merge writes only the changed rows, so its cost is independent of table size. Reads
    deduplicate by key, keeping the row with the highest `precedence` values and breaking ties by
    the latest merge, so merges are idempotent. A row whose `deleted` column is true is a
    tombstone: it hides its key and is retained so that late-arriving older rows cannot restore it.

    A batch is visible only once its commit file exists, so readers never see a partial merge.
    Compaction is tiered: every `fold` batches are compacted into one, then every `fold` of those,
    and so on. The base is never compacted. Nothing is overwritten, so earlier reads stay valid.
    Keys must not be null, and concurrent writers are not supported.

    If `bucket_by` names a key column, rows are hash-partitioned on it into `buckets` folders, and
    lookups read only the buckets they need. The bucket count can be increased as the table grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        deleted: str | None = None,
        fold: int = 16,
        bucket_by: str | None = None,
        buckets: int = BUCKETS,
    ):
        if fold < 2:
            raise ValueError("fold must be at least 2")
        self._spark = spark
        self._store = FileStore(path)
        self._schema = StructType.fromDDL(f"{schema}, {_VERSION} bigint")
        self._keys = list(keys)
        self._precedence = [*precedence, _VERSION]
        self._deleted = deleted
        self._fold = fold
        self._bucket_by = bucket_by
        self._buckets = buckets if bucket_by else 0

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`, which must have unique keys."""
        self._add_version(df, "base")

    def merge(self, changes_df: DataFrame) -> DataFrame:
        """Apply the upserts and deletes in `changes_df` and return the changes as stored."""
        commit, span = self._add_version(changes_df, "batch"), 1
        while commit.last % (span * self._fold) == 0:
            span *= self._fold
        to_compact = [
            c for c in self._commits() if c.first > commit.last - span and not c.is_base
        ]
        if len(to_compact) > 1:
            self._write(
                self._newest(self._scan(to_compact)),
                "batch",
                to_compact[-1].first,
                commit.last,
            )
        return self._scan([commit]).drop(_VERSION)

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered by `matching` and `where`.

        `matching` holds distinct values to semi-join on, and `where` is a predicate. Both are
        applied before deduplication to keep small lookups cheap, so they must keep or drop all
        versions of a key together.
        """
        commits, bucket_filter = self._commits(), {}
        if matching is not None and self._bucket_by in matching.columns:
            for num_buckets in {commit.buckets for commit in commits} - {0}:
                bucket_filter[num_buckets] = matching.agg(
                    F.collect_set(self._bucket(num_buckets))
                ).first()[0]

        def scan_filtered(selected_commits: Sequence[_Commit]) -> DataFrame:
            df = self._scan(selected_commits, bucket_filter)
            df = df if where is None else df.filter(where)
            return (
                bloom_semi_join(df, matching)
                if selected_commits and matching is not None
                else df
            )

        batch_commits = [commit for commit in commits if not commit.is_base]
        if not batch_commits:
            df = scan_filtered(commits)
        elif matching is not None or batch_commits == commits:
            df = self._newest(scan_filtered(commits))
        else:
            base_df = scan_filtered(commits[-1:])
            changes_df = scan_filtered(batch_commits)
            # Shuffle only the base rows whose keys may have changed.
            candidate_df, unchanged_df = split_by_bloom_filter(
                base_df, changes_df.select(self._keys)
            )
            df = self._newest(changes_df.unionByName(candidate_df)).unionByName(
                unchanged_df
            )
        df = df.select(self._schema.names).drop(_VERSION)
        return (
            df.filter(~F.col(self._deleted)).drop(self._deleted)
            if self._deleted
            else df
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, self._precedence)

    def _bucket(self, num_buckets: int) -> Column:
        key = F.col(self._bucket_by).cast(self._schema[self._bucket_by].dataType)
        return F.pmod(F.xxhash64(key), F.lit(num_buckets))

    def _scan(
        self,
        commits: Sequence[_Commit],
        bucket_filter: Mapping[int, Sequence[int]] | None = None,
    ) -> DataFrame:
        """Read commits. `bucket_filter` optionally maps each bucket count to the buckets to read."""
        folders = []
        for commit in commits:
            data_folders = (
                self._store.folders(f"{commit.folder}/")
                if commit.buckets
                else [commit.folder]
            )
            if bucket_filter and commit.buckets:
                bucket_folders = {
                    f"{commit.folder}/{_BUCKET}={n}/"
                    for n in bucket_filter[commit.buckets]
                }
                data_folders = sorted(bucket_folders.intersection(data_folders))
            folders += data_folders
        if not folders:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(self._store.address, folders))

    def _add_version(self, df: DataFrame, kind: str) -> _Commit:
        version = max((commit.last for commit in self._commits()), default=0) + 1
        return self._write(
            df.withColumn(_VERSION, F.lit(version)), kind, version, version
        )

    def _write(self, df: DataFrame, kind: str, first: int, last: int) -> _Commit:
        folder = make_unique_name(f"{kind}_{first}_{last}_{self._buckets}")
        typed_df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self._schema]
        )
        writer = typed_df.write
        if self._buckets:
            bucketed_df = typed_df.withColumn(_BUCKET, self._bucket(self._buckets))
            writer = bucketed_df.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET)
        with default_settings(df.sparkSession, _WRITE_SETTINGS):
            writer.parquet(self._store.address(folder))
        self._store.write(_COMMITS, folder, b"")
        return _Commit.named(folder)

    def _commits(self) -> list[_Commit]:
        """Return the active commits, newest first, excluding compacted or replaced ones."""
        commits = [_Commit.named(file.name) for file in self._store.files(_COMMITS)]
        active = []
        for commit in sorted(commits, key=lambda commit: (-commit.last, commit.first)):
            if not active or (
                commit.last < active[-1].first and not active[-1].is_base
            ):
                active.append(commit)
        return active
