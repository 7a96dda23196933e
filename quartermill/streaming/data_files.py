"""Load data files as they are downloaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.ingest.data_files import DATA_FILE_PREFIX, FIELDS, parse_data_files
from quartermill.ingest.releases import filter_successful_downloads
from quartermill.mirror.planning import FILE_KEY
from quartermill.operators.lookups import semi_join_skewed
from quartermill.sinks.keyed_table import KeyedTable
from quartermill.sources.file_store import FileStore
from quartermill.streaming.job import StreamJob
from quartermill.workspace import make_unique_name

_LINE_SCHEMA = """folder string, name string, line_no bigint, series_id string, year int,
    period string, value decimal(18,6), footnote_codes string, problem string, raw_text string"""
_LEDGER_SCHEMA = """folder string, name string, accepted bigint, rejected bigint, value_sum double,
    attempt string"""


class DataFileLoader(StreamJob):
    """Loads a stream of `folder, name, content, error`, in which each file appears once.

    Each batch attempt writes to its own partition. The ledger is written last and records the
    committed attempt, so readers see all of a file's lines exactly once, even after a replay.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ledger = KeyedTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA, FILE_KEY)
        self._lines = FileStore(f"{folder}/lines")
        self._lines.create()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        data_files = filter_successful_downloads(stream_df).filter(
            F.col("name").startswith(DATA_FILE_PREFIX)
        )
        return data_files.select(*FILE_KEY, "content")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        rejection_reason = F.coalesce("problem", F.when(F.isnull("value"), "no_value"))
        attempt_id = make_unique_name(f"batch_{batch_id}")
        partition = f"attempt={attempt_id}/"
        (
            parse_data_files(batch_df)
            .withColumn("problem", rejection_reason)
            .withColumn("raw_text", F.when(~_is_accepted(), F.col("raw_text")))
            .withColumn("quarantined", ~_is_accepted())
            .write.parquet(self._lines.address(partition), partitionBy="quarantined")
        )
        lines = self._read_lines(partition)
        file_totals = lines.groupBy(FILE_KEY).agg(
            F.count_if(_is_accepted()).alias("accepted"),
            F.count("problem").alias("rejected"),
            F.sum(F.when(_is_accepted(), F.col("value"))).alias("value_sum"),
        )
        ledger_entries = batch_df.select(FILE_KEY).join(file_totals, FILE_KEY, "left")
        ledger_entries = ledger_entries.withColumn("attempt", F.lit(attempt_id))
        self._ledger.merge(ledger_entries.fillna(0, ["accepted", "rejected"]))

    def result(self) -> DataFrame:
        """Return each file's `accepted` and `rejected` line counts and sum of accepted values."""
        return self._ledger.read().drop("attempt")

    def observations(self) -> DataFrame:
        """Return the accepted lines of all files."""
        return (
            self._loaded_lines()
            .filter(~F.col("quarantined"))
            .select(*FILE_KEY, "line_no", *FIELDS)
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines of all files, with their `problem` and `raw_text`."""
        return self._loaded_lines().filter("quarantined").drop("quarantined", "attempt")

    def _loaded_lines(self) -> DataFrame:
        committed_attempts = self._ledger.read().select("attempt").distinct()
        return semi_join_skewed(self._read_lines(), committed_attempts)

    def _read_lines(self, partition: str = "") -> DataFrame:
        reader = self.spark.read.schema(
            f"{_LINE_SCHEMA}, quarantined boolean, attempt string"
        )
        return reader.parquet(self._lines.address(partition))


def _is_accepted() -> Column:
    return F.isnull("problem")
