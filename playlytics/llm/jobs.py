"""The corpus operators as jobs over a stored data set, with production parameters.

Each job takes (spark, data set folder) and reads whole tables: ``documents``,
``pages``, ``embeddings`` and, where a model is fitted, ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.llm.centroids import cluster_vectors
from playlytics.llm.exact_copies import exact_copy_groups
from playlytics.llm.mixing import SHARES, mix_documents
from playlytics.llm.packing import packed_documents
from playlytics.llm.page_text import main_texts
from playlytics.llm.quality_lines import judge_documents, train_line_field
from playlytics.llm.repeated_text import remove_repeats
from playlytics.llm.secret_scan import scan_secrets
from playlytics.llm.sharding import hilbert_shards
from playlytics.llm.simhash import near_duplicate_groups
from playlytics.llm.storage import read_corpus_table
from playlytics.llm.token_alignment import aligned_documents
from playlytics.llm.top_products import top_products
from playlytics.llm.url_filter import filter_urls

SHARDS = 8
QUERY_EVERY = 50


def page_texts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, without menus, notices, adverts and comments."""
    return main_texts(read_corpus_table(spark, base_dir, "pages"))


def repeated_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what remains."""
    cleaned = remove_repeats(read_corpus_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_findings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every secret in the documents: its place, its SHA-256 in place of the secret, and the forest's chance."""
    found = scan_secrets(read_corpus_table(spark, base_dir, "documents"))
    return found.select("doc_id", "start", F.length("secret").alias("length"), F.sha2("secret", 256).alias("secret_sha256"), "chance")


def packed_sequences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the training sequences."""
    return packed_documents(read_corpus_table(spark, base_dir, "documents"))


def url_verdicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict for every page's url."""
    return filter_urls(read_corpus_table(spark, base_dir, "pages"))


def document_shards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document along the Hilbert curve; shards hold equal numbers of rows."""
    placed = hilbert_shards(read_corpus_table(spark, base_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def document_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    documents = read_corpus_table(spark, base_dir, "documents")
    field = train_line_field(documents, read_corpus_table(spark, base_dir, "labels"))
    judged = judge_documents(documents.select("doc_id", "text"), field)
    metrics = [c for c in judged.columns if c != "document"]
    return judged.select("document.doc_id", *metrics)


def nearest_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return top_products(read_corpus_table(spark, base_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_corpus_table(spark, base_dir, "documents"))


def mixed_sample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents sampled to the target mix, with the chance that each had and the shares reached."""
    kept = mix_documents(read_corpus_table(spark, base_dir, "documents"))
    return kept.select("document.doc_id", "document.source", "document.lang", "topic", "tokens", "chance", *SHARES)


def aligned_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how common their links are."""
    return aligned_documents(read_corpus_table(spark, base_dir, "documents"))


def vector_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster, distance and centroid of every vector."""
    return cluster_vectors(read_corpus_table(spark, base_dir, "embeddings"))


def exact_copies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which document of it stays."""
    return exact_copy_groups(read_corpus_table(spark, base_dir, "documents"))
