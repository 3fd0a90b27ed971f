"""Tests for histogram-sort sharding: balance, ordering, slots and Parquet round trips."""

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridledger.llm import queries, sharding
from gridledger.llm.sharding import assign_shards, write_shards
from tests.llm.documents import (
    assert_columns_preserved,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def assert_balanced(assignments: list[tuple[int, int, int]], num_shards: int) -> None:
    """Check (shard, slot, size) rows for contiguous slots and shard sizes within tolerance."""
    sizes = defaultdict(list)
    for shard, slot, size in sorted(assignments):
        assert 0 <= shard < num_shards and slot == len(sizes[shard])
        sizes[shard].append(size)
    mean = sum(size for *_, size in assignments) / num_shards
    tolerance = max(
        sharding.BALANCE_TOLERANCE * mean, *(size for *_, size in assignments)
    )
    assert all(
        abs(sum(sizes[shard]) - mean) <= tolerance for shard in range(num_shards)
    )


def collect_shard_assignments(sharded_df):
    return collect_sorted_rows(
        sharded_df.select("shard", "slot", sharding.stored_size_bytes())
    )


def test_balanced_shards_query_balances_sizes_and_colocates_duplicates(
    spark, corpus_dir, corpus
):
    manifest = {
        row.doc_id: row for row in queries.balanced_shards(spark, corpus_dir).collect()
    }
    assert_balanced([(row.shard, row.slot, row.size) for row in manifest.values()], 16)
    shard_by_text = {}
    for doc in corpus:
        row, encoded = manifest.pop(doc.doc_id), doc.text.encode()
        assert row[1:4] == (len(encoded) + 1, zlib.crc32(encoded), "bytes")
        assert (
            shard_by_text.setdefault(doc.text, row.shard) == row.shard
            and row.grown_shard is None
        )
    assert not manifest


def test_splits_hot_key_and_sorts_large_shards_in_multiple_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "_LEAST_PROBES", 1)
    texts = [prose(20, 0) if n % 2 else prose(n % 40, n) for n in range(3000)]
    sharded_df = assign_shards(make_documents(spark, texts), 7, part_bytes=20_000)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert_balanced(collect_shard_assignments(sharded_df), 7)
    partition_sizes = (
        sharded_df.groupBy(F.spark_partition_id())
        .agg(F.sum(sharding.stored_size_bytes()))
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 20_000


def test_shards_stay_ordered_by_clustered_key_after_round_trip(spark, tmp_path):
    rng = random.Random(0)
    centres = [-(2**63), -5000, 0, 2**40, 2**63 - 100]
    rows = [
        (n, rng.choice(centres) + rng.randrange(100), prose(5, n)) for n in range(1000)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, time bigint, text string")
    write_shards(assign_shards(docs, 6, key=F.col("time")), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_balanced(collect_shard_assignments(stored_df), 6)
    ordered_rows = [
        row[2:]
        for row in collect_sorted_rows(stored_df, "shard", "slot", *docs.columns)
    ]
    assert ordered_rows == sorted(rows, key=lambda row: (row[1], row[0]))


@pytest.mark.parametrize("shards", [1, 40])
def test_assigns_all_edge_case_rows_to_shards(odd_docs, shards):
    sharded_df = assign_shards(with_conflicting_columns(odd_docs), shards)
    assignments = collect_shard_assignments(sharded_df)
    assert len(assignments) == odd_docs.count()
    assert_balanced(assignments, shards)
    assert_columns_preserved(sharded_df, "shard", "slot")


def test_empty_input_returns_no_shard_assignments(no_docs):
    assert collect_shard_assignments(assign_shards(no_docs, 4)) == []
