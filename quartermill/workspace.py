"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK = 20_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir` as a full address.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None or urlsplit(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quartermill-"))
    return sc.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Append a random suffix to `prefix` to avoid name collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path on shared storage for the output of one run."""
    return f"{get_shared_folder(spark)}/{make_unique_name(prefix)}"


def materialize(df: DataFrame, estimated_rows: int | None = None) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, computing it exactly once.

    A checkpoint has one partition per task that wrote it. If `estimated_rows` (a rough upper bound)
    is given, the result is coalesced to avoid reading it back in many tiny tasks.
    """
    get_shared_folder(df.sparkSession)
    if estimated_rows is None:
        return df.checkpoint()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.checkpoint().coalesce(
        max(parallelism, estimated_rows // ROWS_PER_TASK + 1)
    )


class ScratchTable:
    """A new warehouse table for intermediate rows, dropped on `close`.

    It is bucketed by `key`, so grouping by that key avoids a second copy of the data in a shuffle.
    """

    def __init__(self, spark: SparkSession, schema: str, key: str, buckets: int):
        self._spark = spark
        database = spark.catalog.currentDatabase()
        self._name = f"`{database}`.{make_unique_name('quartermill_scratch')}"
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets = min(max(buckets, spark.sparkContext.defaultParallelism), max_buckets)
        spark.sql(
            f"CREATE TABLE {self._name} ({schema}) USING parquet"
            f" CLUSTERED BY ({key}) INTO {buckets} BUCKETS"
        )

    def append(self, df: DataFrame) -> None:
        """Eagerly compute `df` and append its rows to the table."""
        df.select(self.read().columns).write.insertInto(self._name)

    def read(self) -> DataFrame:
        """Return the rows appended so far."""
        return self._spark.table(self._name)

    def close(self) -> None:
        """Drop the table and purge its data. Materialize any DataFrames derived from it first."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name} PURGE")
