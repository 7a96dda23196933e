"""Corpus table schemas and readers, and helpers for filtering and deduplicating documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.operators.lookups import broadcast_if_small
from quartermill.workspace import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# The tokenizer file and end-of-document token id used by the built-in jobs.
TOKENIZER = "byte_bpe_50k.json"
END_ID = 1


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of the documents labelled as high quality."""
    return read_corpus(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows whose `doc_id` is in `rejected`. Rows with a null id never match and are kept.

    The text is not shuffled as long as the set of rejected ids is small enough to broadcast.
    """
    rejected_ids = materialize(rejected.select("doc_id").dropna().distinct())
    return docs.join(broadcast_if_small(rejected_ids), "doc_id", "left_anti")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row that sorts first. All rows with a null id are kept."""
    duplicate_ids = (
        docs.groupBy("doc_id").agg(F.count("doc_id").alias("rows")).filter("rows > 1")
    )
    duplicate_ids = materialize(duplicate_ids.select("doc_id"))
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    first_rows = docs.join(duplicate_ids, "doc_id", "left_semi").groupBy("doc_id")
    first_rows = first_rows.agg(F.min(F.struct("*")).alias("first")).select("first.*")
    return docs.join(duplicate_ids, "doc_id", "left_anti").unionByName(first_rows)
