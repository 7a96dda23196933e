"""Predefined jobs over a corpus directory. Each applies one operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.llm.bpe import tokenizer_path
from quartermill.llm.capture_index import lookup_captures, write_index
from quartermill.llm.corpus import END_ID, TOKENIZER, read_corpus, read_trusted_ids
from quartermill.llm.decontamination import find_contamination
from quartermill.llm.host_rules import apply_quality_rules
from quartermill.llm.near_duplicates import find_near_duplicates
from quartermill.llm.packing import pack_documents
from quartermill.llm.pii import find_personal_data
from quartermill.llm.pii_rules import RULES
from quartermill.llm.quality import classify_quality
from quartermill.llm.substrings import deduplicate_substrings
from quartermill.llm.token_counts import count_tokens
from quartermill.llm.toxicity import fit_toxicity, score_toxicity
from quartermill.llm.warc import read_records, write_archives
from quartermill.sources.file_store import FileStore
from quartermill.workspace import new_run_folder

TOKEN_LIMIT = 512
TOXIC_SCORE = 0.7

# Matches any run of whitespace other than a single space.
_UNEVEN_GAP = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that occur in an earlier document, and hash the remaining words."""
    deduped = deduplicate_substrings(read_corpus(spark, data_dir), width=13)
    normalized = F.trim(F.regexp_replace("text", _UNEVEN_GAP, " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those above the token limit."""
    counts = count_tokens(read_corpus(spark, data_dir), tokenizer_path(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out of training."""
    docs = read_corpus(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, read_corpus(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every document by its perplexity under a model trained on the trusted documents."""
    return classify_quality(
        read_corpus(spark, data_dir), read_trusted_ids(spark, data_dir)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 85 percent of their three-word shingles."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=3, min_percent=85
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items found in each contaminated document, with their positions."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics, and keep documents that pass the text and source quality rules."""
    return apply_quality_rules(read_corpus(spark, data_dir))


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, and list the segments with checksums."""
    segments = pack_documents(
        read_corpus(spark, data_dir), tokenizer_path(TOKENIZER), END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then look up every URL and hash the payload read back."""
    pages = read_corpus(spark, data_dir, "pages")
    store = FileStore(new_run_folder(spark, "crawl"))
    write_index(write_archives(pages, store), store)
    return read_records(lookup_captures(pages, store), store).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII spans in every document."""
    annotated = find_personal_data(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return annotated.select(
        "doc_id",
        *(_count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        F.sha2(_format_spans(F.col("rule_spans")), 256).alias("base_sha256"),
        _format_spans(F.concat("rule_spans", "learned_spans")).alias("spans"),
    )


def _count_spans(kind: str) -> Column:
    return F.size(F.filter("rule_spans", lambda span: span["kind"] == kind)).cast(
        "bigint"
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as `kind:start:end,...`, sorted in rule order with other kinds last."""
    kinds = F.lit([rule.kind for rule in RULES])

    def add_rank(span: Column) -> Column:
        rank = F.array_position(F.concat(kinds, F.array(span["kind"])), span["kind"])
        return F.struct(rank.alias("rank"), span.alias("span"))

    sorted_spans = F.array_sort(F.transform(spans, add_rank))["span"]
    return F.array_join(
        F.transform(
            sorted_spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
