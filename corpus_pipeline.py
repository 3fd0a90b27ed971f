"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.compression_classifier import (
    filter_by_quality_score,
    train_quality_model,
)
from gridledger.llm.corpus import (
    is_held_out,
    read_documents,
    read_labels,
    write_order_key,
)
from gridledger.llm.jaccard.join import drop_near_duplicates
from gridledger.llm.mixing import mix_sources, select_mixed_documents
from gridledger.llm.packing import pack_sequences
from gridledger.llm.queries import get_default_tokenizer_path, open_secret_ledger
from gridledger.llm.secret_scan import MASK, mask_secrets
from gridledger.llm.token_counts import count_tokens
from gridledger.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or are rejected by the compression classifier."""
    labels = read_labels(spark, sf_dir).filter(~is_held_out())
    return filter_by_quality_score(
        docs, train_quality_model(read_documents(spark, sf_dir), labels)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars``. No documents are dropped."""
    masked_df = mask_secrets(docs, open_secret_ledger(spark))
    n_chars = F.when(F.col("text").contains(MASK), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by target weight, stopping when any source is exhausted."""
    return select_mixed_documents(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences numbered in mix order, with one row per document chunk."""
    docs_with_order = docs.select(
        "doc_id", "text", write_order_key(docs).alias("place")
    )
    return pack_sequences(
        count_tokens(docs_with_order, get_default_tokenizer_path()), order="place"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
