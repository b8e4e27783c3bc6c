"""Convert raw documents to training sequences: filter, deduplicate, redact and pack.

Each stage takes a session, the previous stage's output and the input directory. All stages except
the last preserve the input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.batches import materialize_in_small_batches
from claimloom.llm.jaccard import drop_near_duplicates
from claimloom.llm.packing import pack_documents
from claimloom.llm.pii import redact_pii
from claimloom.llm.quality import filter_by_quality
from claimloom.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null, too-short or repetitive texts. Duplicate rows get the same result."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute `n_chars`. All rows are kept; null text stays null."""
    redacted = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk with its token ids and position.

    A null text produces only the end-of-document token.
    """
    return pack_documents(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID).select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "ids"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, materializing the output of each stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_in_small_batches(stage(spark, docs, sf_dir), name)
    return docs
