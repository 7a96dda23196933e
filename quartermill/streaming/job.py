"""Base class for streaming jobs, each with a folder for its checkpoint and tables.

No job sets a watermark, because late notices and log rows must still be processed. State is
therefore kept in RocksDB or in stored tables, never on the heap. Spark may replay a micro-batch
after a crash, so every job's `apply` is idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quartermill.session import default_settings, get_target_parallelism
from quartermill.sources.formats import get_listing_settings

# Defaults, applied only where the session has not set these options.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that resumes from its checkpoint if recreated on the same shared `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit the groups each batch updated."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        # A query copies the session's settings on start, so they can be restored right afterwards.
        settings = {
            **STATE_STORE_SETTINGS,
            "spark.sql.shuffle.partitions": get_target_parallelism(self.spark),
        }
        with default_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        with default_settings(self.spark, get_listing_settings(self.spark)):
            self.start(stream_df).awaitTermination()
        return self.result()
