"""Tests for best-fit packing against a reference that scans every open sequence."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from gridledger.llm import queries
from gridledger.llm.corpus import write_order_key
from gridledger.llm.packing import STEP_COSTS, pack_best_fit, pack_sequences
from tests.llm.documents import with_conflicting_columns
from tests.support import collect_sorted_rows

COSTS = {4: 6, 8: 9, 16: 24}


def reference_best_fit(lengths, costs):
    capacities, loads, placements = [], [], []
    for length in lengths:
        free_space = [
            (capacity - load, idx)
            for idx, (capacity, load) in enumerate(zip(capacities, loads))
        ]
        candidates = [entry for entry in free_space if entry[0] >= length]
        if not candidates:
            capacities.append(
                min((cost / n, n) for n, cost in costs.items() if n >= length)[1]
            )
            loads.append(0)
        idx = min(candidates)[1] if candidates else len(loads) - 1
        placements.append((idx, loads[idx]))
        loads[idx] += length
    final_capacities = [
        min((cost, n) for n, cost in costs.items() if n >= load)[1] for load in loads
    ]
    return *map(list, zip(*placements)), final_capacities


def assert_valid_packing(chunks, costs):
    """Assert that sequences have minimal cost and no gaps or overlaps. Return total capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.offset, chunk.length)):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        load = sum(chunk.length for chunk in sequence)
        assert {chunk.capacity for chunk in sequence} == {
            min(n for n in costs if n >= load)
        }
    return sum(sequence[0].capacity for sequence in sequences.values())


def test_best_fit_selects_capacity_by_cost_per_token_then_downsizes():
    assert pack_best_fit([11, 6, 5, 3, 2], COSTS) == (
        [0, 1, 0, 2, 1],
        [0, 0, 11, 0, 6],
        [16, 8, 4],
    )


def test_best_fit_matches_reference_on_random_lengths():
    rng = random.Random(0)
    lengths = sorted(
        (min(int(rng.expovariate(1 / 900)), 8192) for _ in range(1500)), reverse=True
    )
    assert pack_best_fit(lengths, STEP_COSTS) == reference_best_fit(lengths, STEP_COSTS)


def test_packed_sequences_query_packs_all_tokens_with_little_padding(spark, corpus_dir):
    chunks = queries.packed_sequences(spark, corpus_dir).collect()
    packed_tokens = Counter()
    for chunk in sorted(chunks):
        assert chunk.start == packed_tokens[chunk.doc_id] and chunk.start % 8192 == 0
        packed_tokens[chunk.doc_id] += chunk.length
    assert packed_tokens == dict(
        collect_sorted_rows(
            queries.token_counts(spark, corpus_dir), "doc_id", "n_tokens"
        )
    )
    assert packed_tokens.total() > 0.97 * assert_valid_packing(chunks, STEP_COSTS)


def test_packs_edge_case_rows_and_skewed_lengths_regardless_of_partitioning(
    spark, many_partitions
):
    rows = [(1, None), (2, 0), (3, -4), (4, 16), (5, 33), (None, 7), *[(6, 3)] * 40]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, words int")
    )
    packed_df = pack_sequences(docs, "words", COSTS, group_pieces=10)
    chunks = packed_df.collect()
    assert_valid_packing(chunks, COSTS)
    assert Counter(chunk[:3] for chunk in chunks) == Counter(
        [
            (1, 0, 0),
            (2, 0, 0),
            (3, 0, 0),
            (4, 0, 16),
            (5, 0, 16),
            (5, 16, 16),
            (5, 32, 1),
            (None, 0, 7),
            *[(6, 0, 3)] * 40,
        ]
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_sequences(docs.coalesce(1), "words", COSTS, 10)
    )


def test_sequences_follow_order_column(spark, many_partitions):
    rng = random.Random(1)
    rows = [(doc_id, rng.randint(1, 16), 199 - doc_id) for doc_id in range(1, 200)]
    docs = spark.createDataFrame(
        [*rows, (0, 5, None)], "doc_id bigint, words int, turn int"
    )
    chunks = pack_sequences(
        docs, "words", COSTS, group_pieces=20, order="turn"
    ).collect()
    assert_valid_packing(chunks, COSTS)
    group_by_doc = {chunk.doc_id: chunk.sequence_id // 20 for chunk in chunks}
    assert group_by_doc == {doc_id: (199 - doc_id) // 20 for doc_id in range(200)}


def test_write_order_key_preserves_order_regardless_of_file_size(spark, tmp_path):
    source_df = spark.range(600, numPartitions=4).withColumn(
        "text", F.expr("repeat(uuid(), id)")
    )
    source_df.write.option("maxRecordsPerFile", 70).parquet(str(tmp_path / "table"))
    for df in (spark.read.parquet(str(tmp_path / "table")), source_df):
        ordered_df = df.select("id", write_order_key(df).alias("place")).orderBy(
            "place"
        )
        assert [row.id for row in ordered_df.collect()] == list(range(600))


def test_empty_input_returns_no_sequences(no_docs):
    assert pack_sequences(no_docs, "n_chars").collect() == []
