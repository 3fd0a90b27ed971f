"""Queries that run the corpus operators on a data directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.compression_classifier import score_quality, train_quality_model
from gridledger.llm.corpus import (
    is_held_out,
    read_documents,
    read_labels,
    text_or_empty,
)
from gridledger.llm.jaccard.join import jaccard_join
from gridledger.llm.language_id import identify_languages, train_language_model
from gridledger.llm.mixing import mix_sources
from gridledger.llm.packing import pack_sequences
from gridledger.llm.quality_rules import apply_quality_rules
from gridledger.llm.secret_rules import BASE_RULES
from gridledger.llm.secret_scan import scan_secrets
from gridledger.llm.sharding import assign_shards, stored_size_bytes
from gridledger.llm.token_counts import count_tokens
from gridledger.storage.scratch import new_scratch_path
from gridledger.storage.tables import Table

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
NUM_SHARDS = 16


def get_default_tokenizer_path() -> str:
    """Return the vocabulary file path, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def open_secret_ledger(spark: SparkSession, ledger_dir: str | None = None) -> Table:
    """Open the ledger in ``ledger_dir``, defaulting to a new ledger in scratch space."""
    return Table(spark, ledger_dir or new_scratch_path(spark, "secret-ledger"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), tokenizer_path or get_default_tokenizer_path()
    )
    return counts_df.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a schedule that interleaves all documents, downweighting oversized sources."""
    return mix_sources(read_documents(spark, data_dir))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the position of each document's tokens in training sequences of 512 to 8,192 tokens."""
    docs = read_documents(spark, data_dir)
    return pack_sequences(
        count_tokens(docs, tokenizer_path or get_default_tokenizer_path())
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text statistics and adaptive quality rule results for each document."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the 25% holdout set."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of 16 shards of nearly equal byte size, with a checksum for each text.

    ``grown_shard`` is null because balancing by bytes cannot guarantee a document's assignment
    after a shard is added.
    """
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        "text",
        stored_size_bytes().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with compression dictionaries trained without the 25% holdout set."""
    docs = read_documents(spark, data_dir)
    model = train_quality_model(
        docs, read_labels(spark, data_dir).filter(~is_held_out())
    )
    scored_df = score_quality(docs, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def serialize_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    docs = read_documents(spark, data_dir).select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(docs, open_secret_ledger(spark, ledger_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("secrets")).alias("spans"),
    )
