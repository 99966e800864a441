"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, written as Parquet under the
session's shared folder, and returns the columns of ``documents``; the last one
returns the packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlytics.llm.mixing import mix_documents
from playlytics.llm.packing import packed_documents
from playlytics.llm.quality_lines import judge_documents, train_line_field
from playlytics.llm.secret_scan import redact_secrets
from playlytics.llm.simhash import keep_one_per_group
from playlytics.llm.storage import read_corpus_table, stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    field = train_line_field(docs, read_corpus_table(spark, sf_dir, "labels"))
    return judge_documents(docs, field).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return keep_one_per_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents to the target mix of sources, languages and topics."""
    return mix_documents(docs).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packed_documents(docs, with_ids=True)


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the data set's ``documents``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
