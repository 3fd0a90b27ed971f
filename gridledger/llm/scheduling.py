"""Distributed earliest-deadline-first (EDF) scheduling of blocks.

Filling each slot with the released block that has the earliest deadline is equivalent to assigning
blocks, in deadline order, to the first free slot at or after their release. Time is partitioned
into cycles. The backlog at the end of a cycle can be derived from the queue length, which depends
only on release times, so each cycle can be scheduled without the previous cycle's schedule.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.expressions import floor_div, let
from gridledger.storage.scratch import materialize

_BLOCK_KEY = ["lane", "block"]


def assign_slots(blocks: DataFrame, slots_per_cycle: int) -> DataFrame:
    """Assign each (``lane``, ``block``) the ``slot`` it would get from a sequential EDF scheduler.

    Every block must be schedulable at or after its ``release`` and before its ``deadline``, and the
    backlog must never exceed ``slots_per_cycle`` blocks. Deadline ties are broken by lane. A slot
    stays empty if no released block is pending.
    """
    arrivals = materialize(_compute_arrivals(blocks, slots_per_cycle))
    cycles = materialize(_compute_queue_levels(arrivals, slots_per_cycle))
    with_carryover = arrivals.join(
        _find_carryover_blocks(arrivals, cycles, slots_per_cycle), _BLOCK_KEY, "left"
    )
    with_final_cycle = with_carryover.withColumn(
        "cycle", F.coalesce("carried_to", "cycle")
    )

    cycle_start = F.col("cycle") * slots_per_cycle
    min_position = F.greatest(F.col("release") - cycle_start, F.lit(0)).alias("wish")
    queues = with_final_cycle.groupBy("cycle").agg(
        F.sort_array(
            F.collect_list(F.struct("deadline", *_BLOCK_KEY, min_position))
        ).alias("queue")
    )
    assigned_df = _assign_queue_positions(queues, F.lit(slots_per_cycle))
    return assigned_df.select(*_BLOCK_KEY, (cycle_start + F.col("place")).alias("slot"))


def _compute_arrivals(blocks: DataFrame, slots_per_cycle: int) -> DataFrame:
    """Compute each block's release ``cycle``, ``level`` and ``later_low``.

    ``level`` is the number of earlier arrivals minus the elapsed slots, both counted from the start
    of the cycle. ``later_low`` is the minimum level among later arrivals in the same cycle.
    """
    arrival_window = Window.partitionBy("cycle").orderBy("release", *_BLOCK_KEY)
    reverse_window = Window.partitionBy("cycle").orderBy(
        *map(F.desc, ["release", *_BLOCK_KEY])
    )
    later_arrivals_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.select(*_BLOCK_KEY, "release", "deadline")
        .withColumn("cycle", floor_div(F.col("release"), slots_per_cycle))
        .withColumn(
            "level",
            F.row_number().over(arrival_window)
            - 1
            - F.col("release") % slots_per_cycle,
        )
        .withColumn("later_low", F.min("level").over(later_arrivals_window))
    )


def _compute_queue_levels(arrivals: DataFrame, slots_per_cycle: int) -> DataFrame:
    """Compute the ``opening``, ``low`` and ``closing`` levels of each cycle that has arrivals.

    Levels are cumulative from slot 0, and the queue length is the level minus its running minimum.
    ``waiting`` is the queue length at the end of the cycle. No block released in the cycle is still
    queued at the end of any cycle after ``last_busy``. The unpartitioned windows process only one
    row per cycle.
    """
    cycle, count = F.col("cycle"), F.col("count")
    cycle_window = Window.orderBy("cycle")
    running_min = F.min("low").over(cycle_window)
    next_is_busy = (F.lead(cycle).over(cycle_window) == cycle + 1) & F.lead(
        "busy"
    ).over(cycle_window)
    return (
        arrivals.groupBy("cycle")
        .agg(F.count("*").alias("count"), F.min("level").alias("low"))
        .withColumn(
            "opening", F.sum(count).over(cycle_window) - count - cycle * slots_per_cycle
        )
        .withColumn("closing", F.col("opening") + count - slots_per_cycle)
        .withColumn("low", F.least(F.col("opening") + F.col("low"), "closing"))
        .withColumns(
            {
                "waiting": F.col("closing") - running_min,
                "busy": F.col("low") > running_min,
            }
        )
        .withColumn("last_busy", F.when(~next_is_busy.eqNullSafe(True), cycle))
        .withColumn("last_busy", F.min("last_busy").over(Window.orderBy(cycle.desc())))
    )


def _find_carryover_blocks(
    arrivals: DataFrame, cycles: DataFrame, slots_per_cycle: int
) -> DataFrame:
    """Return blocks deferred past their release cycle, with the target cycle in ``carried_to``.

    Queue positions at the end of a cycle go to the blocks with the latest deadlines. A block can
    only hold a position that has existed continuously since its release, which excludes positions
    added since the queue's minimum length over that period.
    """
    cycle = F.col("cycle")
    last_cycle = F.least(
        "last_busy", floor_div(F.col("deadline") - 1, slots_per_cycle) - 1
    )
    candidates = (
        arrivals.join(cycles.select("cycle", "last_busy"), "cycle")
        .filter(cycle <= last_cycle)
        .select(
            *_BLOCK_KEY,
            "deadline",
            "later_low",
            F.posexplode(F.sequence(cycle, last_cycle)).alias("age", "cycle")
        )
        .join(cycles, "cycle")
    )
    min_after_release = F.least(F.col("opening") + F.col("later_low"), "closing")
    min_level = F.when(F.col("age") == 0, min_after_release).otherwise(F.col("low"))
    queue_growth = F.col("closing") - F.min(min_level).over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("cycle")
    )
    queues = (
        candidates.withColumn("wish", queue_growth)
        .groupBy("cycle", "waiting")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("deadline", *_BLOCK_KEY, "wish")), False
            ).alias("queue")
        )
    )
    backlog = _assign_queue_positions(queues, F.col("waiting")).filter(
        F.col("place") >= 0
    )
    return backlog.groupBy(*_BLOCK_KEY).agg((F.max(cycle) + 1).alias("carried_to"))


def _assign_queue_positions(queues: DataFrame, capacity: Column) -> DataFrame:
    """Assign each block, in ``queue`` order, the first free ``place`` at or after ``wish``, or -1."""

    def allocate_position(acc: Column, min_position: Column) -> Column:
        free_mask = acc["free"]
        return let(
            F.position(F.lit("."), free_mask, (min_position + 1).cast("int")),
            lambda pos: F.struct(
                F.when(pos > 0, F.overlay(free_mask, F.lit("x"), pos))
                .otherwise(free_mask)
                .alias("free"),
                F.array_append(acc["taken"], pos - 1).alias("taken"),
            ),
        )

    # Use one character per position: strings are much faster to search and copy than arrays.
    initial = F.struct(
        F.repeat(F.lit("."), capacity.cast("int")).alias("free"),
        F.array().cast("array<int>").alias("taken"),
    )
    positions = F.aggregate(
        "queue.wish", initial, allocate_position, lambda acc: acc["taken"]
    )
    assigned_df = queues.select(
        "cycle", F.inline(F.arrays_zip("queue", positions.alias("place")))
    )
    return assigned_df.select("cycle", "queue.*", "place")
