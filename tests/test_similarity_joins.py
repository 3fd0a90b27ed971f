"""Tests for the text similarity joins, checked against brute-force pairwise comparison."""

import random
from itertools import combinations, product
from unittest.mock import Mock

import duckdb
import pytest
from pyspark.sql import functions as F

from gridledger.primitives import blocking, edit_distance, trigram_similarity
from gridledger.primitives.blocking import candidate_pairs
from gridledger.primitives.edit_distance import edit_distance_join
from gridledger.primitives.trigram_similarity import find_similar_text_pairs
from tests.builders import make_df
from tests.support import collect_sorted_rows


def random_texts(rng: random.Random, count: int, lengths: list[int]) -> list[str]:
    return [
        "".join(rng.choices("abcdefgh ", k=rng.choice(lengths))) for _ in range(count)
    ]


def add_typos(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", " "])
            + text[pos + rng.randrange(2) :]
        )
    return text


def run_edit_join_with_reference(spark, left, right, max_edits):
    """Return the edit distance join's rows and the brute-force result from DuckDB."""
    input_dfs = [
        make_df(spark, "g int, a string", left),
        make_df(spark, "g int, b string", right),
    ]
    with duckdb.connect() as connection:
        for name, df in zip(("one", "other"), input_dfs):
            connection.register(name, df.toArrow())
        expected = connection.sql(
            "SELECT g, a, b, levenshtein(a, b) AS edits FROM one JOIN other USING (g) "
            f"WHERE edits <= {max_edits}"
        ).fetchall()
    return collect_sorted_rows(
        edit_distance_join(*input_dfs, ["g"], "a", "b", max_edits)
    ), sorted(expected)


def run_similarity_join_with_reference(spark, texts, threshold):
    """Return the trigram join's rows and the brute-force Jaccard similarity result."""
    trigrams = {text: {text[i : i + 3] for i in range(len(text) - 2)} for text in texts}
    scored_pairs = (
        (0, a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(text for text in trigrams if trigrams[text]), 2)
    )
    df = make_df(
        spark, "g int, text string", [(0, text) for text in texts] + [(1, texts[0])]
    )
    actual = collect_sorted_rows(find_similar_text_pairs(df, ["g"], "text", threshold))
    return actual, [pair for pair in scored_pairs if pair[3] >= threshold]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_distance_finds_every_pair(spark, max_edits):
    rng = random.Random(max_edits)
    base_texts = random_texts(rng, 80, lengths=[0, 2, 5, 9, 14, 60])
    left, right = (
        sorted(
            {
                (rng.randrange(2), add_typos(rng, text, rng.randrange(4)))
                for text in base_texts * 4
            }
        )
        for _ in range(2)
    )
    actual, expected = run_edit_join_with_reference(spark, left, right, max_edits)
    assert actual == expected


def test_edit_distance_is_exact_with_oversized_blocks(spark):
    binary_texts = [
        "".join(chars) for length in range(9) for chars in product("ab", repeat=length)
    ]
    numbered_texts = [f"roof {number}" for number in range(0, 30_000, 37)]
    rows = [(0, text) for text in binary_texts + numbered_texts]
    actual, expected = run_edit_join_with_reference(spark, rows[::2], rows[::3], 2)
    assert actual == expected


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_splitting_every_block_preserves_short_text_pairs(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(trigram_similarity, "_PAIRS_PER_ROW", 0)
    texts = [
        "".join(chars) for length in range(8) for chars in product("ab", repeat=length)
    ]
    actual, expected = run_similarity_join_with_reference(spark, texts, threshold)
    assert actual == expected


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_trigram_similarity_finds_every_pair(spark, threshold):
    rng = random.Random(5)
    base_texts = random_texts(rng, 90, lengths=[3, 9, 12, 25, 300])
    texts = ["abcdefghijkl", "abcdefghi", "aaa", "aaaa", "ab", ""]
    texts += [add_typos(rng, text, rng.randrange(3)) for text in base_texts * 5]
    actual, expected = run_similarity_join_with_reference(spark, texts, threshold)
    assert actual == expected


def test_trigram_similarity_is_exact_with_oversized_blocks(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abc", k=14)) for _ in range(2500)]
    actual, expected = run_similarity_join_with_reference(spark, texts, 0.7)
    assert len(expected) > 1000
    assert actual == expected


def test_oversized_block_is_refined_before_pairing(spark):
    items_df = spark.range(3000).select(
        F.col("id").alias("item"), F.lit(0).alias("block"), F.lit(10).alias("cost")
    )
    refined_key = F.when(F.col("item") < 600, 0).otherwise(F.col("item")).alias("block")
    pairs_df = candidate_pairs(
        items_df, items_df, ["block"], lambda df: df.select("item", refined_key)
    )
    assert pairs_df.count() == pairs_df.distinct().count() == 600 * 600 + 2400


def test_edit_distance_join_does_not_broadcast_texts_per_block(spark):
    df = make_df(spark, "g int, text string", [(0, "alder creek"), (0, "alder creak")])
    pairs_df = edit_distance_join(
        df.toDF("g", "a"), df.toDF("g", "b"), ["g"], "a", "b", 2
    )
    assert len(pairs_df.collect()) == 4
    assert "Broadcast" not in pairs_df._jdf.queryExecution().executedPlan().toString()


def test_materialized_row_count_is_bounded_with_common_suffix(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = blocking.materialize
    monkeypatch.setattr(
        blocking,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    prefixes = sorted(set(random_texts(random.Random(7), 1500, lengths=[10])))
    rows = [(0, f"{prefix} creek") for prefix in prefixes]
    actual, expected = run_edit_join_with_reference(spark, rows[::2], rows, 2)
    assert actual == expected
    assert sum(df.count() for df in materialized_dfs) < 20 * len(rows)


def test_deletion_variants_are_partitioned_by_output_row_count(spark, monkeypatch):
    monkeypatch.setattr(edit_distance, "_VARIANTS_PER_TASK", 5000)
    df = make_df(
        spark, "text string", zip(random_texts(random.Random(8), 500, lengths=[20]))
    )
    variants_df = edit_distance._block_by_deletions(df.coalesce(1), 2)
    assert (
        "Aggregate" not in variants_df._jdf.queryExecution().executedPlan().toString()
    )
    assert max(
        collect_sorted_rows(
            variants_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ) < (10_000,)


def test_oversized_trigram_blocks_are_split_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(
        trigram_similarity, "_triple_blocks", lambda _: pytest.fail("shuffled")
    )
    rng = random.Random(9)
    texts = ["".join(rng.choices("abc", k=9)) for _ in range(2000)]
    actual, expected = run_similarity_join_with_reference(spark, texts, 0.7)
    assert actual == expected


@pytest.mark.parametrize(
    ("limit", "value"), [("_BUCKET_TRIPLES", 400), ("_TASK_ALLOWANCE", 0.2)]
)
def test_blocks_exceeding_task_limits_preserve_all_pairs(
    spark, monkeypatch, limit, value
):
    monkeypatch.setattr(trigram_similarity, limit, value)
    candidate_pairs_spy = Mock(wraps=candidate_pairs)
    monkeypatch.setattr(trigram_similarity, "candidate_pairs", candidate_pairs_spy)
    rng = random.Random(10)
    texts = ["".join(rng.choices("abc", k=rng.randrange(3, 14))) for _ in range(600)]
    actual, expected = run_similarity_join_with_reference(spark, texts, 0.7)
    assert candidate_pairs_spy.called
    assert actual == expected
