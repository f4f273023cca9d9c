"""Predefined corpus queries. Each takes a session and a data directory and applies one operator to a whole table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, xxhash64

from pacesetter.llm import extraction, jaccard, lines, mixing, quality, sharding, warc
from pacesetter.llm.columns import byte_size, null_to_empty
from pacesetter.llm.tables import read_corpus
from pacesetter.storage.scratch import create_scratch_folder

NUM_SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5


def read_trusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of documents that are marked as high quality and not marked as toxic."""
    return read_corpus(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix that cycles `SOURCE_WEIGHTS` over the sources, with a budget of `MIX_SHARE` times the word count."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE
    )


def with_checksums(segments: DataFrame) -> DataFrame:
    """Replace the token ids of each packed segment with their CRC32 checksum."""
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return jaccard.find_jaccard_groups(read_corpus(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_corpus(spark, data_dir, "documents")
    return quality.score_documents(
        docs, quality.fit_log_ratios(docs, read_trusted_labels(spark, data_dir))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extraction.extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "repeated_blocks"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return plan_standard_mix(read_corpus(spark, data_dir, "documents")).drop("digest")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in scratch storage and read back the record metadata."""
    path = create_scratch_folder(spark, "archives").path
    warc.write_archives(
        read_corpus(spark, data_dir, "pages"), path, dt.datetime.now(dt.UTC)
    )
    records = warc.read_archives(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to `NUM_SHARDS` shards of nearly equal byte size, keeping identical texts adjacent."""
    text = null_to_empty("text")
    doc_metadata = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (byte_size(text) + 1).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    sharded = sharding.assign_shards(
        doc_metadata, NUM_SHARDS, col("text_hash"), col("doc_id"), col("size")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove recurring boilerplate lines from each document and report the dropped line numbers."""
    cleaned = lines.drop_recurring_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id",
        "text",
        "bigint(size(dropped_lines)) AS n_dropped",
        "array_join(dropped_lines, ',') AS dropped_lines",
    )
