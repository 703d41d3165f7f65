"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents``, ``labels`` (for some documents), crawled ``pages`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlift.llm.decontamination import OverlapConfig, find_benchmark_hits
from starlift.llm.documents import ID, text_bytes
from starlift.llm.exact_dedup import exact_duplicates
from starlift.llm.licenses import scan_licenses
from starlift.llm.packing import split_into_pieces, pack_pieces
from starlift.llm.pii import pseudonymize
from starlift.llm.quality import score_quality
from starlift.llm.sharding import assign_shards
from starlift.llm.simhash import near_duplicates
from starlift.llm.substring_dedup import remove_repeats
from starlift.llm.token_counts import count_tokens
from starlift.queries.inputs import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1024
END_ID = 2
MIN_REPEAT_BYTES = 400
SHARD_COUNT = 40
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
CONTAMINATION_OVERLAP = OverlapConfig(window_words=10)

# Spark redacts settings with "secret" in their name. The default is public and for demos only.
SECRET_SETTING = "spark.starlift.pseudonym.secret"
DEMO_SECRET = "public trial secret"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def read_document_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each page's ``url`` and parse its ``doc_id`` from the number at the end of the path."""
    doc_id = F.regexp_extract(
        "url", r"^[^?#]*/(\d+)(?:\.\w+|/)?(?:[?#]|$)", 1
    ).try_cast("bigint")
    pages = read_table(spark, data_dir, "pages").select(doc_id.alias(ID), "url")
    return pages.where(F.isnotnull(ID))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 512-token context."""
    counts = count_tokens(read_documents(spark, data_dir), TOKENIZER_FILE)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document names or quotes, and their most restrictive category."""
    return scan_licenses(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality probabilities and its ``keep`` flag."""
    labels = read_table(spark, data_dir, "labels")
    return score_quality(
        read_documents(spark, data_dir), labels, read_document_pages(spark, data_dir)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing all duplicated 400-byte substrings."""
    return remove_repeats(read_documents(spark, data_dir), MIN_REPEAT_BYTES).select(
        ID,
        "n_bytes",
        _total_span_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, co-locating identical texts."""
    checksum = F.crc32(text_bytes())
    sharded_df = assign_shards(
        read_documents(spark, data_dir), shard_count=SHARD_COUNT, payload=checksum
    )
    return sharded_df.select(
        ID,
        "size",
        F.col("payload").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed 1,024-token training sequences."""
    return packing_manifest(read_documents(spark, data_dir))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Split and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = split_into_pieces(docs, TOKENIZER_FILE, SEQUENCE_TOKENS, END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest id is the one to keep."""
    groups = exact_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("sha256"))).drop("sha256")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 2.
    """
    components_df = near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return components_df.select(ID, fingerprint.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_benchmark_hits(
        read_documents(spark, data_dir), benchmark, CONTAMINATION_OVERLAP
    ).select(
        ID,
        "n_words",
        _total_span_length("hit_spans").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with deterministic, format-preserving pseudonyms."""
    return pseudonymize(
        read_documents(spark, data_dir), spark.conf.get(SECRET_SETTING, DEMO_SECRET)
    )


def _total_span_length(spans_col: str) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans_col, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
