"""Corpus table readers and helpers for filtering documents without shuffling their text."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.storage.scratch import materialize

# Maximum row count for broadcasting an id table (about 100 MB).
BROADCAST_ROWS = 2_000_000

# Spark part file names contain the writing task's number and a per-task file counter.
_PART_FILE_PATTERN = r"^part-(\d+)-.*c(\d+)\."


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels``, whose ``quality`` is 1 for a good document and 0 for a bad one."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the deterministic 25% holdout set. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def write_order_key(docs: DataFrame) -> Column:
    """Return a sort key that restores the write order of a Parquet table.

    Scans read the largest files first, so they do not preserve write order. DataFrames that are
    not backed by files fall back to their current row order.
    """
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return F.monotonically_increasing_id()
    part_numbers = (
        F.regexp_extract(file_metadata["file_name"], _PART_FILE_PATTERN, group)
        for group in (1, 2)
    )
    return F.array(
        *[number.try_cast("bigint") for number in part_numbers],
        file_metadata["row_index"],
    )


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Check whether a materialized table of narrow, fixed-width rows is small enough to broadcast."""
    return materialized_df.count() <= BROADCAST_ROWS


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose id is in ``ids``, a materialized single-column table."""
    return _join_ids(docs, ids, "semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose id is null or not in ``ids``, a materialized single-column table."""
    return _join_ids(docs, ids, "anti")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, broadcasting ``ids`` when small enough, to avoid shuffling the text."""
    lookup_df = ids.toDF("doc_id").alias("listed")
    join_condition = F.col("docs.doc_id") == F.col("listed.doc_id")
    return docs.alias("docs").join(
        F.broadcast(lookup_df) if is_broadcastable(ids) else lookup_df,
        join_condition,
        how,
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts first. All null ids are kept."""
    id_counts = docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = materialize(id_counts.filter(F.col("count") > 1).select("doc_id"))
    if duplicate_ids.isEmpty():
        return docs
    duplicates_df = semi_join_ids(docs, duplicate_ids).select(
        F.struct("*").alias("row")
    )
    min_row = F.min_by("row", F.struct("row.text", F.to_json("row")))
    deduplicated_df = duplicates_df.groupBy("row.doc_id").agg(min_row.alias("row"))
    return anti_join_ids(docs, duplicate_ids).union(deduplicated_df.select("row.*"))
