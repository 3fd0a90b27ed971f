"""Interleave sources to match target weights using proportionate-fair (Pfair) scheduling.

Each source is a stream of fixed-size blocks. With weight ``w``, its block ``j`` is released at slot
``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Every slot goes to the released block
with the earliest deadline, so after any ``t`` slots a source's block count differs from ``w * t``
by less than one (Baruah et al., "Proportionate Progress", 1996).

Every source gets releases and deadlines from its own weight, however small. Weights are stored as
ratios of large integers, so rounding error does not accumulate over the schedule.
"""

import json
from collections.abc import Mapping
from fractions import Fraction
from math import ceil, lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.corpus import text_or_empty
from gridledger.llm.expressions import ceil_div, floor_div
from gridledger.llm.scheduling import assign_slots
from gridledger.primitives.joins import lookup_join, unique_column_name
from gridledger.primitives.ordering import add_running_totals
from gridledger.primitives.salting import salted_lookup_join
from gridledger.storage.scratch import materialize

BLOCK_SIZE = 4096
SLOTS_PER_CYCLE = 2000

# Lane for sources with a zero or missing weight. It is never assigned slots.
_UNUSED = "unused"

# Default targets are in millionths of a size unit. Explicit targets sum to at most about 2 ** 70.
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_UNIT_WEIGHT_SCALE = 10**6
_TOTAL_WEIGHT_SCALE = 2**70
_MAX_SLOTS = 2**62


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    size: Column | None = None,
    block_size: int = BLOCK_SIZE,
    cycle_slots: int = SLOTS_PER_CYCLE,
    seed: int = 0,
) -> DataFrame:
    """Schedule all documents, returning one row for each block that a document overlaps.

    ``weights`` are relative targets by ``source``. By default a source is weighted by its size or,
    if that exceeds the mean size, by the geometric mean of the two. The output ``weight`` is the
    target normalized over all sources present. ``cycle_slots`` is the number of slots computed
    together (at least one per source) and does not affect the result.
    ``size`` measures each document in the units of ``block_size``, by default characters.

    Each source's documents are shuffled by ``seed`` and concatenated in its ``lane``. The document
    segment given by ``start`` and ``length`` is placed at ``offset`` in ``block``, which has a
    ``release``, a ``deadline`` and an assigned ``slot``. ``in_mix`` marks the blocks released
    before the targets exceed the available data, so by default a source of at most the mean size is
    fully included. These blocks fill the first slots without gaps, ending with any still pending at
    the cutoff (at most one per source). Releases and deadlines of the surplus blocks are delayed to
    make room for those, and the surplus then keeps the proportions among the remaining sources.

    Null is treated as its own source. A source with a zero or missing weight has null slots and is
    excluded from the mix. Null and empty texts take one unit, and long texts span multiple blocks.
    Duplicate rows and rows with a null id are all scheduled. Deadline ties are broken by source
    name. Other columns are ignored.
    """
    if weights is not None and (not any(weights.values()) or min(weights.values()) < 0):
        raise ValueError("weights must not be negative, and one must be positive")
    doc_size = F.greatest(F.length(text_or_empty()) if size is None else size, F.lit(1))
    doc_sizes = materialize(
        docs.select("doc_id", "source", doc_size.cast("bigint").alias("size"))
    )
    sources = materialize(_assign_lanes(doc_sizes, weights))
    num_lanes, horizon, mix_slots = _compute_mix_size(
        sources.filter(F.col("lane") != _UNUSED), block_size
    )

    docs_with_lanes = salted_lookup_join(
        doc_sizes, sources.drop("supply"), ["source"], ["doc_id"]
    )
    shuffle_order = [F.xxhash64("doc_id", F.lit(seed)), "doc_id", "source", "size"]
    docs_with_offsets = add_running_totals(
        docs_with_lanes, ["lane"], shuffle_order, {"end": F.col("size")}
    )

    block = F.col("block")
    in_mix = F.coalesce(_release_slot(block) < horizon, F.lit(False))
    delay = F.when(in_mix, 0).otherwise(mix_slots - horizon)
    segments = materialize(
        _split_into_blocks(docs_with_offsets, block_size).select(
            "doc_id",
            "source",
            "start",
            "length",
            "lane",
            _target_weight().alias("weight"),
            "block",
            "offset",
            (_release_slot(block) + delay).alias("release"),
            (_deadline_slot(block) + delay).alias("deadline"),
            in_mix.alias("in_mix"),
        )
    )

    # Each lane has at most one pending block at any time.
    blocks = segments.filter((F.col("offset") == 0) & (F.col("lane") != _UNUSED))
    slots = assign_slots(blocks, max(cycle_slots, num_lanes))
    scheduled = lookup_join(segments, slots, ["lane", "block"])
    return scheduled.select(*segments.drop("in_mix").columns, "slot", "in_mix")


def select_mixed_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the documents that start within a :func:`mix_sources` mix, in schedule order.

    Rows with the same id, including a null id, are kept or dropped together.
    """
    position_column = unique_column_name("place", docs)
    first_segments = schedule.filter(F.col("in_mix") & (F.col("start") == 0))
    positions = first_segments.groupBy("doc_id").agg(
        F.min(F.struct("slot", "offset")).alias(position_column)
    )
    return (
        lookup_join(docs, positions, ["doc_id"], "inner")
        .orderBy(position_column)
        .drop(position_column)
    )


def _assign_lanes(
    doc_sizes: DataFrame, weights: Mapping[str | None, float] | None
) -> DataFrame:
    """Return each source's ``supply``, ``lane`` and ``target`` (if any) out of ``total``."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("supply"))
    supply, target = F.col("supply"), F.col("target")
    if weights is None:
        damped_size = F.sqrt(
            supply * source_sizes.agg(F.sum(supply) / F.count("*")).scalar()
        )
        targets = source_sizes.withColumn(
            "target",
            F.least(
                supply.cast(_INTEGER_DECIMAL_TYPE) * _UNIT_WEIGHT_SCALE,
                (damped_size * _UNIT_WEIGHT_SCALE).cast(_INTEGER_DECIMAL_TYPE),
            ),
        )
    else:
        # Serialize to one JSON string so any number of weights reaches the JVM in a single call.
        weights_json = json.dumps(
            [
                {"source": name, "target": int_weight}
                for name, int_weight in _to_integer_weights(weights).items()
            ]
        )
        entries = F.from_json(
            F.lit(weights_json),
            f"array<struct<source:string,target:{_INTEGER_DECIMAL_TYPE}>>",
        )
        explicit_targets = doc_sizes.sparkSession.range(1).select(F.inline(entries))
        targets = lookup_join(source_sizes, explicit_targets, ["source"])
    lane = F.when(target > 0, F.concat_ws(":", F.lit("source"), "source")).otherwise(
        _UNUSED
    )
    return targets.withColumns(
        {"total": targets.agg(F.sum(target)).scalar(), "lane": lane}
    )


def _to_integer_weights(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Scale the positive weights to proportional integers, allowing for floating-point error."""
    exact_weights = {
        name: Fraction(float(weight)) for name, weight in weights.items() if weight
    }
    min_weight = min(exact_weights.values())
    total = sum(exact_weights.values())
    ratios = {
        name: (weight / min_weight).limit_denominator()
        for name, weight in exact_weights.items()
    }
    scale = lcm(*(ratio.denominator for ratio in ratios.values()))
    if total / min_weight * scale <= _TOTAL_WEIGHT_SCALE:
        return {name: int(ratio * scale) for name, ratio in ratios.items()}
    return {
        name: ceil(weight / total * _TOTAL_WEIGHT_SCALE)
        for name, weight in exact_weights.items()
    }


def _target_weight() -> Column:
    return F.col("target").cast("double") / F.col("total").cast("double")


def _release_slot(block: Column) -> Column:
    return floor_div(block * F.col("total"), F.col("target"))


def _deadline_slot(block: Column) -> Column:
    return ceil_div((block + 1) * F.col("total"), F.col("target"))


def _compute_mix_size(lanes: DataFrame, block_size: int) -> tuple[int, int, int]:
    """Return the lane count, the horizon slot and the number of blocks released before it.

    The horizon is where the targets exceed the available data: the earliest deadline of any
    source's last block. Many sources with nearly empty last blocks end the mix earlier, as soon as
    their combined shortfall reaches a full block.
    """
    supply = F.col("supply")
    target = F.col("target")
    total = F.col("total")
    num_blocks = ceil_div(supply, block_size)
    running_totals = add_running_totals(
        lanes,
        ["total"],
        [supply / _target_weight(), "lane"],
        {"dry_supply": supply, "dry_target": target},
    )
    shortfall_slot = ceil_div(
        (F.col("dry_supply") + block_size) * total, F.col("dry_target") * block_size
    )
    num_lanes, horizon, max_deadline = running_totals.agg(
        F.count("*"),
        F.min(F.least(_deadline_slot(num_blocks - 1), shortfall_slot)),
        F.max(num_blocks / _target_weight()),
    ).first()
    if not num_lanes:
        return 0, 0, 0
    if max_deadline >= _MAX_SLOTS:
        raise ValueError(
            "weights are too far apart for slots to be numbered in 64 bits"
        )
    released_blocks = F.least(num_blocks, ceil_div(target * horizon, total))
    return num_lanes, horizon, lanes.agg(F.sum(released_blocks)).first()[0]


def _split_into_blocks(docs_with_offsets: DataFrame, block_size: int) -> DataFrame:
    """Split each document at block boundaries, given its ``end`` offset within its lane."""
    doc_start = F.col("end") - F.col("size")
    doc_end = F.col("end")
    blocks = F.sequence(
        floor_div(doc_start, block_size), floor_div(doc_end - 1, block_size)
    )
    block_start = F.col("block") * block_size
    segment_start = F.greatest(doc_start, block_start)
    return docs_with_offsets.withColumn("block", F.explode(blocks)).withColumns(
        {
            "start": segment_start - doc_start,
            "length": F.least(doc_end, block_start + block_size) - segment_start,
            "offset": segment_start - block_start,
        }
    )
