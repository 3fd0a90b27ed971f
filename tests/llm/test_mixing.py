"""Tests for source mixing against a reference earliest-deadline-first scheduler."""

from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil, floor, sqrt

import pytest
from pyspark.sql import functions as F

from gridledger.llm import queries
from gridledger.llm.mixing import BLOCK_SIZE, mix_sources, select_mixed_documents
from tests.llm.documents import (
    assert_columns_preserved,
    make_documents,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def earliest_deadline_first(
    weights: dict[str, Fraction], num_slots: int
) -> list[tuple]:
    block_counts, schedule = Counter(), []
    for slot in range(num_slots):
        deadline, name, release = min(
            (
                ceil((block_counts[name] + 1) / weight),
                name,
                floor(block_counts[name] / weight),
            )
            for name, weight in weights.items()
            if floor(block_counts[name] / weight) <= slot
        )
        schedule.append((slot, name, block_counts[name], release, deadline))
        block_counts[name] += 1
    return schedule


def mix_single_block_documents(spark, sources, **options):
    docs = make_documents(spark, ["text"] * len(sources), sources=sources)
    return docs, mix_sources(docs, size=F.lit(1), block_size=1, **options)


def test_schedule_matches_reference_scheduler(spark):
    weights = {"a": 11, "b": 4, "c": 2, "d": 1, "e": 1, "f": 1}
    sources = [name for name, weight in weights.items() for _ in range(weight * 7)]
    _, schedule = mix_single_block_documents(
        spark, sources, weights=weights, cycle_slots=20
    )
    shares = {name: Fraction(weight, 20) for name, weight in weights.items()}
    actual = collect_sorted_rows(
        schedule, "slot", "source", "block", "release", "deadline"
    )
    assert actual == earliest_deadline_first(shares, len(sources))
    assert not uses_python_worker(schedule)


def test_source_mix_query_stays_within_one_block_of_targets(spark, corpus_dir, corpus):
    chunks = queries.source_mix(spark, corpus_dir).collect()
    doc_lengths, blocks = Counter(), defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.slot, chunk.offset)):
        assert chunk.start == doc_lengths[chunk.doc_id]
        assert chunk.offset == sum(previous.length for previous in blocks[chunk.slot])
        assert chunk.release <= chunk.slot < chunk.deadline
        assert chunk.offset + chunk.length <= BLOCK_SIZE
        doc_lengths[chunk.doc_id] += chunk.length
        blocks[chunk.slot].append(chunk)
    assert doc_lengths == {row.doc_id: len(row.text) for row in corpus}

    mix = [block for block in blocks.values() if block[0].in_mix]
    assert [block[0].slot for block in mix] == list(range(len(mix)))
    assert len(mix) > 0.9 * len(blocks)
    weights = {chunk.source: chunk.weight for chunk in chunks}
    block_counts = Counter()
    for elapsed, block in enumerate(mix, 1):
        block_counts.update({chunk.source for chunk in block})
        assert all(
            abs(block_counts[name] - weight * elapsed) < 1
            for name, weight in weights.items()
        )


def test_mix_is_ordered_and_ends_when_a_source_is_exhausted(spark):
    sources = ["big"] * 90 + [None] * 10 + ["unwanted"] * 5
    docs, schedule = mix_single_block_documents(
        spark, sources, weights={"big": 1, None: 1}
    )
    excluded_df = schedule.filter("source = 'unwanted'")
    assert collect_sorted_rows(excluded_df, "slot", "in_mix") == [(None, False)] * 5
    assert [row.source for row in select_mixed_documents(docs, schedule).collect()] == [
        None,
        "big",
    ] * 10


def test_dominant_source_is_downsampled_and_small_sources_get_separate_lanes(spark):
    sources = ["hot"] * 600 + ["b"] * 100 + ["c"] * 100 + ["tiny", "slight"]
    _, schedule = mix_single_block_documents(spark, sources, cycle_slots=100)
    lane_counts = Counter(row.lane for row in schedule.filter("in_mix").collect())
    assert 290 < lane_counts["source:hot"] < 330
    assert min(lane_counts["source:b"], lane_counts["source:c"]) >= 99
    assert lane_counts["source:tiny"] == lane_counts["source:slight"] == 1


def test_schedules_all_edge_case_rows_regardless_of_partitioning(
    odd_docs, many_partitions
):
    docs = with_conflicting_columns(odd_docs)
    schedule = mix_sources(docs)
    chunks = collect_sorted_rows(schedule)
    assert chunks == collect_sorted_rows(mix_sources(docs.coalesce(1)))
    sizes = [max(len(row.text or ""), 1) for row in odd_docs.collect()]
    assert sum(chunk[schedule.columns.index("length")] for chunk in chunks) == sum(
        sizes
    )
    mixed_df = select_mixed_documents(docs, schedule)
    assert mixed_df.count() == len(sizes)
    assert_columns_preserved(mixed_df)


def test_empty_input_returns_empty_schedule(no_docs):
    assert mix_sources(no_docs).collect() == []


@pytest.mark.parametrize("weights", [{}, {"web": 0}, {"web": 1, "news": -1}])
def test_rejects_invalid_weights(no_docs, weights):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(no_docs, weights)


def test_weights_that_do_not_divide_cycle_are_met_within_one_block(spark):
    rows = [(1, "a", 3000), (2, "b", 6000), (3, "c", 12_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, units bigint")
    weights = {"a": 0.1, "b": 0.2, "c": 0.4, "absent": 0.3}
    schedule = mix_sources(docs, weights, size=docs["units"], block_size=1).orderBy(
        "slot"
    )
    block_counts = dict.fromkeys("abc", 0)
    for elapsed, block in enumerate(schedule.select("source").collect(), start=1):
        block_counts[block.source] += 1
        for source, sevenths in zip("abc", (1, 2, 4)):
            assert abs(7 * block_counts[source] - sevenths * elapsed) < 7
    assert block_counts == {"a": 3000, "b": 6000, "c": 12_000}


def mix_single_document_sources(spark, source_sizes, **options):
    rows = [(doc_id, *source) for doc_id, source in enumerate(source_sizes.items())]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, units bigint")
    return sorted(
        mix_sources(docs, size=docs["units"], **options).collect(), key=lambda b: b.slot
    )


def default_targets(source_sizes):
    mean = sum(source_sizes.values()) / len(source_sizes)
    return {name: min(size, sqrt(size * mean)) for name, size in source_sizes.items()}


def test_many_skewed_sources_meet_their_targets(spark):
    source_sizes = {"hot": 4000} | {f"s{n}": 6 + n * n % 47 for n in range(300)}
    targets = default_targets(source_sizes)
    total = sum(targets.values())
    mix = [
        block
        for block in mix_single_document_sources(spark, source_sizes, block_size=1)
        if block.in_mix
    ]
    selected_counts = Counter(block.source for block in mix)
    assert all(
        target <= selected_counts[name] <= ceil(target) + 1
        for name, target in targets.items()
    )
    assert [block.slot for block in mix] == list(range(len(mix)))
    block_counts = Counter()
    for elapsed, block in enumerate(mix[: floor(total)], 1):
        block_counts[block.source] += 1
        assert all(
            abs(block_counts[name] - targets[name] / total * elapsed) < 1
            for name in targets
        )


@pytest.mark.parametrize("cycle_slots", [1, 2000])
def test_schedule_is_independent_of_cycle_length(spark, cycle_slots):
    weights = {f"s{n:02}": 1.37**-n for n in range(25)}
    source_sizes = {
        name: ceil(900 * weights[name]) + n % 4 * 9 for n, name in enumerate(weights)
    }
    blocks = mix_single_document_sources(
        spark, source_sizes, weights=weights, block_size=1, cycle_slots=cycle_slots
    )
    assert Counter(block.source for block in blocks) == source_sizes
    total = sum(map(Fraction, weights.values()))
    shares = {name: Fraction(weight) / total for name, weight in weights.items()}
    actual = [(b.slot, b.source, b.block, b.release, b.deadline) for b in blocks]
    assert actual[:3000] == earliest_deadline_first(shares, 3000)

    used_slots = set()
    for block in sorted(blocks, key=lambda block: (block.deadline, block.source)):
        window = range(block.release, block.deadline)
        assert block.slot == next(slot for slot in window if slot not in used_slots)
        used_slots.add(block.slot)


@pytest.mark.parametrize("block_size", [50, BLOCK_SIZE])
def test_dominant_source_is_capped_at_target_with_long_tail_of_sources(
    spark, block_size
):
    source_sizes = {"hot": 250_000} | {f"s{n}": 100 for n in range(5000)}
    targets = default_targets(source_sizes)
    total = sum(targets.values())
    selected_sizes = Counter()
    for block in mix_single_document_sources(
        spark, source_sizes, block_size=block_size
    ):
        selected_sizes[block.source] += block.length * block.in_mix
        weight = targets[block.source] / total
        assert block.weight == pytest.approx(weight)
        assert block.release <= block.slot < block.deadline
        if block.in_mix:
            assert block.release == floor(block.block / weight)
            assert block.deadline == ceil((block.block + 1) / weight)
    assert selected_sizes.pop("hot") == pytest.approx(targets["hot"], abs=block_size)
    assert list(selected_sizes.values()) == [100] * 5000
