"""Pipeline that turns raw documents into packed training sequences.

The stages drop low-quality, near-duplicate and benchmark-contaminated documents, mask PII, and
pack the remaining text. Each takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory
containing the labels and the benchmark, and processes the full output of the previous stage.

Columns outside the `documents` schema are dropped. The first stage removes null and empty texts.
Filters are applied by `doc_id`: rows that share an id are rejected together, and are deduplicated
in the near-duplicate stage. Rows with a null id pass the filters, and are masked and packed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.llm.bpe import tokenizer_path
from quartermill.llm.corpus import (
    DOCUMENT_COLUMNS,
    END_ID,
    TOKENIZER,
    drop_documents,
    deduplicate_by_id,
    read_corpus,
    read_trusted_ids,
)
from quartermill.llm.decontamination import find_contamination
from quartermill.llm.near_duplicates import find_near_duplicates
from quartermill.llm.packing import pack_documents
from quartermill.llm.pii import mask_personal_data
from quartermill.llm.quality import classify_quality
from quartermill.workspace import new_run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with low likelihood under a language model trained on trusted documents."""
    quality_results = classify_quality(docs, read_trusted_ids(spark, sf_dir))
    return drop_documents(
        docs.select(*DOCUMENT_COLUMNS), quality_results.filter(~F.col("kept"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% overlap of 5-word shingles)."""
    dedup_results = find_near_duplicates(docs, shingle_words=5, min_percent=80)
    unique_docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return drop_documents(unique_docs, dedup_results.filter(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    matches = find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    return drop_documents(docs.select(*DOCUMENT_COLUMNS), matches)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`."""
    masked = mask_personal_data(docs.select(*DOCUMENT_COLUMNS))
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into segments packed into 2048-token sequences."""
    return pack_documents(docs, tokenizer_path(TOKENIZER), END_ID)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to Parquet and reading it back."""
    docs = read_corpus(spark, sf_dir)
    run_dir = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{run_dir}/{name}")
    return docs
