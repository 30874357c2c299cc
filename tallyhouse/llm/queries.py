"""Queries that run the corpus operators on a data directory's tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import warc
from tallyhouse.llm.decontamination import benchmark_overlaps
from tallyhouse.llm.embedding_dedup import near_duplicate_vectors
from tallyhouse.llm.language_model import score_texts, train_language_model
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.line_dedup import remove_duplicate_lines
from tallyhouse.llm.minhash_dedup import SimilarityConfig, near_duplicate_documents
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from tallyhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize, scratch_path
from tallyhouse.sources.tables import read_table

SEQUENCE_TOKENS = 4096
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Placeholder fetch time, since the pages have no timestamp.
FETCHED_AT = "1970-01-01T00:00:00Z"


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a classifier chain on the ``labels`` table, predicting ``junk`` and then ``toxic``."""
    labels = read_table(spark, data_dir, "labels").withColumn(
        "junk", F.col("quality") == 0
    )
    return train_toxicity(
        read_table(spark, data_dir, "documents"), labels, ["junk", "toxic"]
    )


def context_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents, splitting only those that exceed the sequence length."""
    return tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches (cosine similarity >= 0.95), group and representative flag."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any line within edit distance 2 of an earlier line."""
    return remove_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license matches, their positions and the most restrictive terms."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_terms")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, with match position and similarity."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return benchmark_overlaps(*tables)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxic probabilities and whether it is classified as toxic."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, toxicity_model(spark, data_dir), reject_on=["toxic"]
    ).select(
        "doc_id",
        F.col("rejected").alias("toxic"),
        F.col("toxicity.toxic").alias("toxic_probability"),
        F.col("toxicity.junk").alias("junk_probability"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and summarize each page.

    A revisit record reports the size and SHA-1 of the original payload, and ``refers_to`` holds the
    original's ``page_id``.
    """
    archive_dir = archive_dir or scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir, FETCHED_AT)
    metadata_text = F.when(
        F.col("record_type") == "metadata", F.col("payload").cast("string")
    )
    records = warc.read_records(spark, archive_dir).select(
        *["record_id", "record_type", "concurrent_to", "refers_to"],
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("record_type") == "response", F.sha1("payload")).alias(
            "payload_digest"
        ),
        F.regexp_extract(metadata_text, r"page-id: (\S+)", 1)
        .try_cast("long")
        .alias("page_id"),
    )
    pages = materialize(
        warc.assemble_captures(records).select(
            F.get("metadata.page_id", 0).alias("page_id"),
            *[
                "response.record_type",
                "response.payload_bytes",
                "response.payload_digest",
            ],
            F.coalesce("response.refers_to", "capture_id").alias("holder"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    payloads = (
        pages.filter(~is_revisit)
        .drop("record_type")
        .withColumnRenamed("page_id", "original")
    )
    return lookup_join(
        pages.select("page_id", "record_type", "holder"), payloads, ["holder"]
    ).select(
        *["page_id", "payload_bytes", "payload_digest", "record_type"],
        F.when(is_revisit, F.col("original")).alias("refers_to"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80% Jaccard threshold on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_documents(docs, SimilarityConfig(shingle_words=4))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each piece's position and token ID CRC-32."""
    pieces = context_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on a 90% split; flag the rest as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = score_texts(docs, train_language_model(docs.filter(~is_held_out)))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])
