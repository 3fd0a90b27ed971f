"""Size-limited sampling of labelled text for classifier training."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.primitives.salting import salted_lookup_join
from gridledger.storage.scratch import materialize


class TrainingExample(NamedTuple):
    """A UTF-8 text excerpt, its label, and the number of corpus rows with that label."""

    excerpt: bytes
    label: str | int
    label_rows: int


def sample_examples(
    docs: DataFrame, labels: DataFrame, rows: int, excerpt_bytes: int
) -> list[TrainingExample]:
    """Collect the middle ``excerpt_bytes`` of up to ``rows`` labelled documents, sorted by ``doc_id``.

    ``labels`` must have ``doc_id`` and ``label`` columns. Sampling is deterministic for a given set
    of ids and stratified so that each label gets about the same number of rows, where available.
    Null ids, null labels and null or empty texts are skipped, and duplicate rows yield one example.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = materialize(
        labels.groupBy("label").agg(F.count("*").alias("label_rows"))
    )
    # About n rows per label have a sample key below n, so the filter leaves few rows to sort.
    sample_key = (
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52) * F.col("label_rows")
    )
    labels_with_counts = salted_lookup_join(labels, label_counts, ["label"], ["doc_id"])
    sampled_df = (
        labels_with_counts.filter(sample_key < 2 * rows)
        .orderBy(sample_key, "doc_id", "label")
        .limit(rows)
    )

    start = F.greatest((F.octet_length("text") - excerpt_bytes) / 2, F.lit(0)).cast(
        "int"
    )
    excerpt = F.substring(F.col("text").cast("binary"), start + 1, excerpt_bytes)
    texts = docs.select("doc_id", "text").filter(F.col("text") != "")
    grouped = texts.join(F.broadcast(sampled_df), "doc_id").groupBy(
        "doc_id", "label", "label_rows"
    )
    example_rows = sorted(grouped.agg(F.min(excerpt).alias("excerpt")).collect())
    return [
        TrainingExample(bytes(row.excerpt), row.label, row.label_rows)
        for row in example_rows
    ]
