"""Training-text jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.decontamination import find_benchmark_passages
from fleetrisk.llm.fingerprints import similar_fingerprints
from fleetrisk.llm.license_scan import scan_licenses
from fleetrisk.llm.mixing import document_sizes, mix_sources
from fleetrisk.llm.near_duplicates import near_duplicates
from fleetrisk.llm.nearest import nearest_neighbours
from fleetrisk.llm.quality import fit_quality, score_quality
from fleetrisk.llm.repeated_text import remove_repeated_text
from fleetrisk.llm.secret_scan import example_findings, find_secrets, fit_secret_forest
from fleetrisk.llm.web_archive import archive_pages
from fleetrisk.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without 100-byte strings that occur earlier."""
    return remove_repeated_text(read_table(spark, data_dir, "documents")).drop("kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of all words takes of each document."""
    sized = document_sizes(read_table(spark, data_dir, "documents")).checkpoint()
    return mix_sources(sized).select("doc_id", "source", "size", "source_size", "target", "copies", "taken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document by a classifier that has not seen a fifth of the labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = fit_quality(documents, read_table(spark, data_dir, "labels"), learn_from=fold != 0)
    return score_quality(documents, model).select(
        "doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each page became in packed web archives, read back from them."""
    return archive_pages(read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document, by a forest fitted to example findings."""
    return find_secrets(read_table(spark, data_dir, "documents"), fit_secret_forest(example_findings(spark)))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and the group of similar ones that it belongs to."""
    return similar_fingerprints(read_table(spark, data_dir, "documents"))
