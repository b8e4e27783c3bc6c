"""Queries that run each corpus operator on a full table and summarize the output as counts and digests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import bpe, packing, quality, secret_scan, sharding, top_k, urls
from claimloom.llm.jaccard import jaccard_join
from claimloom.llm.pii import find_pii
from claimloom.llm.pii_seeds import SEED_KINDS
from claimloom.llm.warc import WarcArchive
from claimloom.operators.frames import create_literal_df
from claimloom.scratch import materialize, new_scratch_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1

URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, detected by format rules and learned context patterns."""
    return _build_span_report(
        find_pii(_read_table(spark, data_dir, "documents")), SEED_KINDS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs = _read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return packing.place_pieces(pieces, SEQUENCE_TOKENS, carry=F.crc32).selectExpr(
        "doc_id",
        "start",
        "length",
        "ids AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the passwords, keys and tokens found in each document."""
    spans_df = secret_scan.find_secrets(_read_table(spark, data_dir, "documents"))
    return _build_span_report(spans_df, [rule.kind for rule in secret_scan.BASE_RULES])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text metrics, quality score and filter decision."""
    return quality.score_quality(_read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "p_good"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then fetch each record by URL through the index."""
    pages = _read_table(spark, data_dir, "pages")
    archive = WarcArchive(spark, new_scratch_path(spark, "archive"))
    archive.write(pages)
    return archive.fetch(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule."""
    rules = create_literal_df(spark, URL_RULES, urls.RULE_SCHEMA)
    verdicts_df = urls.apply_url_rules(_read_table(spark, data_dir, "pages"), rules)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for each vector whose id is a multiple of 50."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    vectors = materialize(top_k.quantise_embeddings(embeddings, scale=256), "vectors")
    return top_k.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates and its number of linked documents."""
    return jaccard_join(_read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.expr(f"length(ids) div {bpe.ID_TYPE.itemsize}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards, balanced by bytes and clustered by metadata."""
    docs = _read_table(spark, data_dir, "documents")
    return sharding.assign_shards(
        docs, ["lang", "source", "n_chars"], shards=24
    ).selectExpr(
        *("doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot"),
        "CAST(NULL AS int) AS grown_shard",
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each document's span count per base kind, a digest of those spans, and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
