"""Jaccard similarity self-join as a Spark job.

1. Deduplicate documents with identical shingle sets, using their lowest id as the set id.
2. Count shingle frequencies and keep only the sets that consist mostly of shared shingles.
3. Sort those sets by family and split them into index shards of bounded size. A directory maps
   tokens to shards, so each set probes only the shards that could contain a match.
4. Join each tile (a shard plus a bounded subset of its probe sets) in one task. Many near
   duplicates of a text produce more tiles, not larger ones, and pairs are never emitted as rows.
5. Merge the connected components from all tiles and join them back to the documents.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.corpus import (
    semi_join_ids,
    anti_join_ids,
    deduplicate_by_id,
    text_or_empty,
)
from gridledger.llm.expressions import ceil_div, floor_div
from gridledger.llm.jaccard.prefixes import compute_shared_prefixes
from gridledger.llm.jaccard.shingles import profile_shingle_set
from gridledger.llm.jaccard.skipping import join_tile
from gridledger.primitives.components import label_components
from gridledger.primitives.joins import lookup_join, union_by_name
from gridledger.primitives.ordering import add_running_totals
from gridledger.primitives.salting import salted_lookup_join
from gridledger.storage.scratch import materialize

SHINGLE_WIDTH = 5
SIMILARITY_THRESHOLD = 0.8

# Number of shingles per index shard. A tile's probe sets add about twice as many.
SHINGLES_PER_SHARD = 1 << 17

# Fixed overhead, in shingles, added to each set's size to bound the number of rows per tile.
_ROW_OVERHEAD = 64


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    similarity: float = SIMILARITY_THRESHOLD,
    shard_shingles: int = SHINGLES_PER_SHARD,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``similarity``.

    Returns ``doc_id``, ``n_shingles`` (the size of its shingle set), ``component_id`` (the lowest
    id in its connected component) and ``n_links`` (the number of directly linked documents). There
    are no false negatives, and the threshold is inclusive. Shingles are compared by 64-bit hashes.

    Null texts and texts without words match nothing, and long texts are not truncated. Rows are
    deduplicated by id, keeping the text that sorts first. Rows with a null id match nothing and
    have no component. Other columns are ignored.
    """
    return _run_jaccard_join(
        deduplicate_by_id(docs.select("doc_id", "text")),
        width,
        similarity,
        shard_shingles,
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    similarity: float = SIMILARITY_THRESHOLD,
    shard_shingles: int = SHINGLES_PER_SHARD,
) -> DataFrame:
    """Keep one row per :func:`jaccard_join` component: the document with the lowest id.

    Rows with a null id are kept.
    """
    docs = deduplicate_by_id(docs)
    components = _run_jaccard_join(docs, width, similarity, shard_shingles)
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return anti_join_ids(docs, materialize(duplicate_ids))


def _run_jaccard_join(
    docs: DataFrame, width: int, similarity: float, shard_shingles: int
) -> DataFrame:
    threshold = Fraction(similarity).limit_denominator(10_000)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the similarity above 0 and at most 1"
        )
    docs = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sets, members = _deduplicate_shingle_sets(docs, width)

    duplicate_ids = members.filter(F.col("doc_id") != F.col("set_id")).select("doc_id")
    texts = anti_join_ids(docs.dropna(), duplicate_ids).toDF("set_id", "text")
    prefixes = materialize(compute_shared_prefixes(texts, sets, width, threshold))
    sharded_sets = materialize(_assign_set_shards(prefixes, shard_shingles))
    tile_assignments = _assign_tiles(
        sharded_sets,
        materialize(_find_probe_shards(sharded_sets, threshold)),
        2 * shard_shingles,
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        return join_tile(tile, width, threshold)

    candidate_texts = semi_join_ids(docs, sharded_sets.select("set_id")).toDF(
        "set_id", "text"
    )
    tiles = candidate_texts.join(sharded_sets.drop("shard"), "set_id").join(
        tile_assignments, "set_id"
    )
    tile_results = materialize(
        tiles.groupBy("shard", "stripe").applyInArrow(
            process_tile, "set_id bigint, root bigint, links bigint"
        )
    )

    link_counts = tile_results.groupBy("set_id").agg(F.sum("links").alias("links"))
    components = materialize(
        label_components(link_counts, "set_id", tile_results.drop("links"), "lowest")
    )
    return salted_lookup_join(members, components, ["set_id"], ["doc_id"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("lowest", "set_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct linkable shingle sets, and each document's set id and copy count."""
    profiled = docs.select("doc_id", profile_shingle_set(width).alias("profile"))
    profiles = materialize(profiled.select("doc_id", "profile.*"))
    sets = materialize(
        profiles.dropna()
        .groupBy("digest", "size", "pick")
        .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
    )
    duplicated_sets = sets.filter(F.col("copies") > 1).select(
        "digest", "set_id", "copies"
    )
    keyed_profiles = profiles.withColumn(
        "digest", F.when(F.col("doc_id").isNotNull(), F.col("digest"))
    )
    members = salted_lookup_join(
        keyed_profiles, duplicated_sets, ["digest"], ["doc_id"]
    ).select(
        "doc_id",
        "size",
        F.coalesce("set_id", "doc_id").alias("set_id"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )
    return sets, materialize(members)


def _set_weight() -> Column:
    return F.col("size") + _ROW_OVERHEAD


def _assign_set_shards(prefixes: DataFrame, shard_shingles: int) -> DataFrame:
    """Assign each set a ``shard``, co-locating sets of the same family where they fit."""
    sort_keys = prefixes.select("set_id", "size", "family", F.lit(0).alias("queue"))
    running_totals = add_running_totals(
        sort_keys, ["queue"], ["family", "size", "set_id"], {"end": _set_weight()}
    )
    shard = floor_div(F.col("end") - _set_weight(), shard_shingles)
    return prefixes.join(
        running_totals.select("set_id", shard.alias("shard")), "set_id"
    )


def _find_probe_shards(sharded_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """For each set, find the shards that could contain a match of equal or smaller size.

    The later a token appears in a set, the fewer shingles remain to overlap. Its ``reach`` is the
    largest set size that can still match. A posting list is skipped if its best entry fails.
    """
    numerator, denominator = threshold.as_integer_ratio()
    size, reach = F.col("size"), F.col("reach")
    remaining = size - F.col("first") - F.col("step")
    postings = sharded_sets.select(
        "*", F.posexplode("prefix").alias("step", "token")
    ).select(
        "set_id",
        "size",
        "shard",
        "token",
        (floor_div(remaining * (numerator + denominator), numerator) - size).alias(
            "reach"
        ),
    )
    directory = (
        postings.filter(reach >= size)
        .groupBy("token", "shard")
        .agg(F.max(reach).alias("furthest"), F.min(size).alias("smallest"))
    )
    candidate_shards = salted_lookup_join(
        postings.drop("shard"), materialize(directory), ["token"], ["set_id"], "inner"
    )
    can_match = (size <= F.col("furthest")) & (
        F.col("smallest") <= F.least(size, reach)
    )
    return (
        candidate_shards.filter(can_match).select("set_id", "size", "shard").distinct()
    )


def _assign_tiles(
    sharded_sets: DataFrame, probes: DataFrame, stripe_shingles: int
) -> DataFrame:
    """Hash each shard's probe sets into stripes and replicate its indexed sets to every stripe."""
    stripes = F.col("stripes")
    stripe_counts = probes.groupBy("shard").agg(
        ceil_div(F.sum(_set_weight()), stripe_shingles).alias("stripes")
    )
    probe_rows = lookup_join(probes, stripe_counts, ["shard"], "inner").select(
        "set_id",
        "shard",
        F.pmod(F.xxhash64("set_id"), stripes).alias("stripe"),
        F.lit(True).alias("visits"),
    )
    indexed_rows = lookup_join(sharded_sets, stripe_counts, ["shard"], "inner").select(
        "set_id",
        "shard",
        F.explode(F.sequence(F.lit(0), stripes - 1)).alias("stripe"),
        F.lit(False).alias("visits"),
    )
    return (
        union_by_name([probe_rows, indexed_rows])
        .groupBy("set_id", "shard", "stripe")
        .agg(
            F.bool_or("visits").alias("probes"),
            F.bool_or(~F.col("visits")).alias("indexed"),
        )
    )
