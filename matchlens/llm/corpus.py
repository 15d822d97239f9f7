"""The text jobs over a folder of tables: each takes ``(spark, base)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import exact_dedup, mixing, packing, passages, quality, quantization, resampling, simhash, suffixes, warc
from matchlens.session import scratch_path
from matchlens.tables import read_table


def exact_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, base, "documents"))


def shared_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every passage that stands in more than one document, and whether this copy is to be removed."""
    return passages.repeated_passages(read_table(spark, base, "documents"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its SimHash and the smallest id of its group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, base, "documents"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's perplexity under trusted text, its language's threshold, and whether it is kept."""
    return quality.judge_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mix_shares(read_table(spark, base, "documents"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every tokenized document lies in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as it is read back from the archives, by way of their index."""
    pages = read_table(spark, base, "pages")
    folder = scratch_path(spark, "archives")
    directory = warc.write_index(warc.write_archives(pages, folder), folder)
    found = warc.read_captures(warc.find_captures(pages, directory))
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document's size, and what is left of it without the strings of 200 bytes that stand elsewhere too."""
    cut = suffixes.cut_repeats(read_table(spark, base, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's weight by its likeness to the benchmark texts, and the rank of those that are drawn."""
    return resampling.resample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def compressed_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's product code and what it loses."""
    return quantization.coded_vectors(read_table(spark, base, "embeddings"))
