"""An exact self-join on the Jaccard similarity of trigram sets.

With trigrams sorted by ascending frequency, two similar texts share a trigram in a short prefix
(prefix filtering: Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Those rare trigrams are the blocking keys. Similar texts also share three trigrams in a slightly
longer prefix (Wang et al., "Can We Beat the Prefix Filtering?", 2012), so each block is split into
sub-blocks on two more trigrams. Neither step drops a true match, and every candidate pair is
verified on the full texts.

The trigram vocabulary is finite, so all blocks grow with the table. Blocks are therefore split
within their task, and a text is shuffled once per block regardless of table size. Only blocks that
are too large for one task are split before a shuffle.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.text import trigrams
from gridledger.primitives.blocking import candidate_pairs
from gridledger.primitives.joins import lookup_join, union_by_name
from gridledger.primitives.tasks import filter_without_pushdown
from gridledger.primitives.trigram_buckets import find_bucket_candidates
from gridledger.storage.scratch import materialize

# Shuffling one extra row takes about as long as pruning this many candidate pairs.
_PAIRS_PER_ROW = 16

# Target number of trigram triples per bucket. Blocks with more than this are not bucketed.
_BUCKET_TRIPLES = 500_000

# A block is paired in one task unless that exceeds this multiple of its sub-blocks' shuffle cost.
_TASK_ALLOWANCE = 32

# Sentinels appended to every text's trigrams, so that even the shortest similar texts share three.
_BOUNDARY_MARKERS = (-1, -2)

# Floating-point tolerance: keeps a product such as 0.7 * 10 from rounding up past its exact value.
_ROUNDING_EPSILON = 1e-9


def find_similar_text_pairs(
    df: DataFrame, group: Sequence[str], text: str, threshold: float
) -> DataFrame:
    """Find pairs of distinct texts within each group whose similarity is at least ``threshold``.

    Returns the group columns, ``text_a``, ``text_b`` and ``similarity``, with ``text_a < text_b``.
    Texts shorter than three characters have no trigrams and never match.
    """
    if not 0 < threshold < 1:
        raise ValueError(
            f"the similarity threshold must lie between 0 and 1, not {threshold}"
        )
    texts_df = materialize(df.select(*group, F.col(text).alias("text")).distinct())
    trigram_sets_df = _with_rare_trigrams_first(texts_df)

    # Minimum overlap as a fraction of the sum of both set sizes. The smaller set (the right side)
    # must share a higher fraction of its own trigrams than the larger one, so needs fewer blocks.
    min_pair_overlap_ratio = threshold / (1 + threshold)
    left_df = _block_by_rare_trigrams(trigram_sets_df, group, threshold)
    right_df = _block_by_rare_trigrams(
        trigram_sets_df, group, 2 * min_pair_overlap_ratio
    )

    block_sizes_df = materialize(
        left_df.groupBy("block").agg(F.sum("triples").alias("triples"))
    )
    large_blocks_df = block_sizes_df.filter(F.col("triples") > _BUCKET_TRIPLES).select(
        "block"
    )
    small_block_rows_df = (
        left_df
        if large_blocks_df.isEmpty()
        else lookup_join(left_df, materialize(large_blocks_df), ["block"], "anti")
    )
    buckets = (
        int((block_sizes_df.agg(F.sum("triples")).first()[0] or 0) / _BUCKET_TRIPLES)
        + 1
    )
    bucket_pairs_df = _find_candidate_pairs(
        small_block_rows_df, group, buckets, min_pair_overlap_ratio
    )
    bucket_pairs_df = materialize(
        _filter_by_overlap(bucket_pairs_df, group, min_pair_overlap_ratio)
    )

    pair_dfs = [bucket_pairs_df.dropna(subset="text_a")]
    skewed_blocks_df = large_blocks_df.union(
        bucket_pairs_df.filter(F.isnull("text_a")).select("block")
    )
    if not skewed_blocks_df.isEmpty():
        join_sides = [
            lookup_join(side, skewed_blocks_df, ["block"], "semi")
            for side in (left_df, right_df)
        ]
        join_sides = [
            side.drop("other_parity", "missed", "triples") for side in join_sides
        ]
        candidates_df = candidate_pairs(*join_sides, [*group, "block"], _triple_blocks)
        candidates_df = candidates_df.withColumn(
            "sizes", F.col("left_size") + F.col("right_size")
        )
        min_overlap = F.col("sizes") * min_pair_overlap_ratio - _ROUNDING_EPSILON
        candidates_df = candidates_df.filter(
            (_overlap_upper_bound() >= min_overlap) & _is_left_larger()
        )
        candidates_df = candidates_df.dropDuplicates(
            [*group, "left_text", "right_text"]
        )
        pair_dfs.append(
            _filter_by_overlap(candidates_df, group, min_pair_overlap_ratio)
        )
    return union_by_name(pair_dfs).drop("block").distinct()


def _find_candidate_pairs(
    rows: DataFrame, group: Sequence[str], buckets: int, min_pair_overlap_ratio: float
) -> DataFrame:
    """Shuffle blocks into buckets and run :func:`find_bucket_candidates` on each bucket."""
    group_cols = list(group)
    min_ratio = min_pair_overlap_ratio - _ROUNDING_EPSILON

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from find_bucket_candidates(
            pa.Table.from_batches(batches), group_cols, min_ratio
        )

    # Set the partition count explicitly: AQE sizes by bytes, which underestimates the work here.
    num_partitions = max(
        buckets // 4, rows.sparkSession.sparkContext.defaultParallelism
    )
    text_cols = [F.col("text").alias(name) for name in ("left_text", "right_text")]
    bucketed_df = rows.withColumns(
        {
            "bucket": F.pmod("block", F.lit(max(buckets, num_partitions))),
            "fewer": _trigram_choice_count(2 * min_pair_overlap_ratio),
        }
    )
    shuffled_df = bucketed_df.drop("missed", "triples", "cost").repartition(
        num_partitions, *group, "bucket"
    )
    return (
        shuffled_df.withColumn(
            "allowance", _triple_count() * _PAIRS_PER_ROW * _TASK_ALLOWANCE
        )
        .groupBy(*group, "bucket")
        .applyInArrow(
            generate_candidates,
            rows.select(*group, "block", *text_cols).schema.toNullable(),
        )
    )


def _filter_by_overlap(
    candidates_df: DataFrame, group: Sequence[str], min_pair_overlap_ratio: float
) -> DataFrame:
    """Drop candidate pairs that share too few trigrams. Rows with null texts are kept."""
    text_cols = "left_text", "right_text"
    trigram_sets_df = candidates_df.withColumns(
        {"one": trigrams("left_text"), "other": trigrams("right_text")}
    )
    overlap = F.col("shared")
    combined_size = F.col("sizes")
    counts_df = trigram_sets_df.withColumns(
        {
            "shared": F.array_size(F.array_intersect("one", "other")),
            "sizes": F.array_size("one") + F.array_size("other"),
        }
    )
    is_similar = overlap >= combined_size * min_pair_overlap_ratio - _ROUNDING_EPSILON
    should_keep = overlap.isNull() | (
        is_similar & (F.col("left_text") != F.col("right_text"))
    )
    return filter_without_pushdown(counts_df, should_keep).select(
        *group,
        "block",
        F.least(*text_cols).alias("text_a"),
        F.greatest(*text_cols).alias("text_b"),
        (overlap / (combined_size - overlap)).alias("similarity"),
    )


def _overlap_upper_bound() -> Column:
    """Return a cheap upper bound on a pair's trigram overlap, which prunes nearly all candidates.

    The overlap cannot exceed the trigrams remaining on either side, and each bit that differs
    between the two ``parity`` bitmaps implies at least one trigram that only one side has.
    """
    min_unshared = F.bit_count(F.col("left_parity").bitwiseXOR(F.col("right_parity")))
    return F.least(
        "left_remaining", "right_remaining", (F.col("sizes") - min_unshared) / 2
    )


def _is_left_larger() -> Column:
    left_size = F.col("left_size")
    right_size = F.col("right_size")
    return (left_size > right_size) | (
        (left_size == right_size) & (F.col("left_text") > F.col("right_text"))
    )


def _with_rare_trigrams_first(texts_df: DataFrame) -> DataFrame:
    """Add each text's hashed ``trigrams``, sorted by ascending frequency, and two parity bitmaps.

    Each trigram flips one bit in each bitmap. Hash collisions only produce extra candidates.
    """
    exploded_df = texts_df.withColumn("trigram", F.explode(trigrams("text")))
    exploded_df = exploded_df.withColumn("trigram", F.hash("trigram"))
    with_counts_df = lookup_join(
        exploded_df,
        materialize(exploded_df.groupBy("trigram").count()),
        ["trigram"],
        "inner",
    )
    sort_key = F.shiftleft(F.least("count", F.lit(1 << 30)), 32) + F.col("trigram")
    trigram_sets_df = with_counts_df.groupBy(*texts_df.columns).agg(
        F.sort_array(F.collect_list(sort_key)).alias("trigrams"),
        F.bit_xor(F.expr("shiftleft(1L, trigram & 63)")).alias("parity"),
        F.bit_xor(F.expr("shiftleft(1L, shiftright(trigram, 6) & 63)")).alias(
            "other_parity"
        ),
    )
    hashes = F.transform(
        "trigrams", lambda key: key.bitwiseAND((1 << 31) - 1).cast("int")
    )
    return materialize(trigram_sets_df.withColumn("trigrams", hashes))


def _max_unshared_trigrams(min_overlap_ratio: float) -> Column:
    size = F.col("size")
    return size - F.ceil(size * min_overlap_ratio - _ROUNDING_EPSILON).cast("int")


def _trigram_choice_count(min_overlap_ratio: float) -> Column:
    return _max_unshared_trigrams(min_overlap_ratio) - F.col("missed") + 2


def _triple_count() -> Column:
    return F.size("later") / 2 * (F.size("later") - 1)


def _block_by_rare_trigrams(
    trigram_sets_df: DataFrame, group: Sequence[str], min_overlap_ratio: float
) -> DataFrame:
    """Block texts by group and by each prefix trigram that could be the first a match shares.

    ``later`` lists the candidates for the second and third shared trigrams.
    """
    size, prefix_pos = F.col("size"), F.col("missed")
    prefix_trigrams = F.posexplode(
        F.slice("trigrams", 1, _max_unshared_trigrams(min_overlap_ratio) + 1)
    )
    padded_trigrams = F.concat("trigrams", F.lit(list(_BOUNDARY_MARKERS)))
    with_size_df = trigram_sets_df.withColumn("size", F.size("trigrams"))
    blocks_df = with_size_df.select(
        "*", prefix_trigrams.alias("missed", "first")
    ).select(
        *trigram_sets_df.drop("trigrams").columns,
        size,
        prefix_pos,
        (size - prefix_pos).alias("remaining"),
        F.xxhash64(*group, "first").alias("block"),
        F.slice(
            padded_trigrams, prefix_pos + 2, _trigram_choice_count(min_overlap_ratio)
        ).alias("later"),
    )
    num_triples = _triple_count()
    return blocks_df.withColumns(
        {"triples": num_triples, "cost": num_triples * _PAIRS_PER_ROW}
    )


def _triple_blocks(crowd: DataFrame) -> DataFrame:
    """Split blocks into sub-blocks, one for each combination of second and third trigram."""
    after_second = F.slice("later", F.col("skipped") + 2, F.size("later"))
    return (
        crowd.select("*", F.posexplode("later").alias("skipped", "second"))
        .withColumn("third", F.explode(after_second))
        .withColumn("block", F.xxhash64("block", "second", "third"))
        .drop("later", "skipped", "second", "third")
    )
