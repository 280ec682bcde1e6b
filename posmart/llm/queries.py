"""Queries that run each corpus operator with its production settings on the full tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    when,
    xxhash64,
)

from posmart.llm.decontamination import find_leaks
from posmart.llm.exact_dedup import find_exact_copies
from posmart.llm.html_extraction import extract_main_text
from posmart.llm.language_id import fit_language_model, identify_languages
from posmart.llm.line_dedup import dedup_lines
from posmart.llm.near_dedup import NearDuplicateRule, find_near_duplicates
from posmart.llm.pieces import decode_pieces, encode_pieces, load_vocabulary
from posmart.llm.rows import text_or_empty
from posmart.llm.sharding import assign_shards
from posmart.llm.toxicity import fit_severity_model, score_toxicity
from posmart.llm.warc import read_archives, resolve_revisits, write_archives
from posmart.session import ScratchSpace, configure_session, materialize

SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, by 4-word shingles and a Jaccard similarity of 0.8."""
    rule = NearDuplicateRule(shingle_words=4, similarity=0.8)
    return find_near_duplicates(read_table(spark, folder, "documents"), rule)


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a segmentation for each document and report whether it round-trips to the original text."""
    vocabulary = load_vocabulary()
    encoded = encode_pieces(read_table(spark, folder, "documents"), vocabulary)
    return decode_pieces(encoded, vocabulary, "decoded").select(
        "doc_id",
        "piece_ids",
        array_size("piece_ids").cast("long").alias("n_pieces"),
        col("decoded").eqNullSafe(col("text")).alias("round_trip"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, and report the removed line numbers per document."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts. Row counts differ by at most one."""
    text = text_or_empty()
    metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        xxhash64(text).alias("text_hash"),
    )
    sharded = assign_shards(metadata, SHARDS, key=col("text_hash")).drop("text_hash")
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matched items and their positions."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, folder, "benchmark")).drop("text")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep in each group."""
    return find_exact_copies(read_table(spark, folder, "documents"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's expected severity: 0 is harmless, 1 is toxic, and 2 is toxic and low quality."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    grade = col("toxic") * when(col("quality") == 0, 2).otherwise(1)
    labels = read_table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    return score_toxicity(docs, fit_severity_model(docs, labels)).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    with ScratchSpace(spark, "archives") as scratch:
        archive_path = scratch.path("warc")
        write_archives(read_table(spark, folder, "pages"), archive_path)
        metadata = read_archives(spark, archive_path).select(
            "page_id",
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "record_type",
            "record_id",
            "refers_to",
        )
        records = materialize(metadata, "records")
    resolved = resolve_revisits(records, "payload_bytes", "payload_digest").drop(
        "record_id", "refers_to"
    )
    return resolved.withColumnRenamed("original_page_id", "refers_to")
