"""Best-fit decreasing packing of documents into training sequences of several allowed lengths.

Pieces are placed longest first into the open sequence with the tightest fit. If none fits, a new
sequence is opened with the length that has the lowest cost per token and can hold the piece.
Finally, each sequence is resized to the cheapest length that holds its contents (Crainic
et al., "Efficient lower bounds and heuristics for the variable cost and size bin packing problem",
2011).
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions import ColumnOrName
from gridledger.llm.expressions import floor_div
from gridledger.primitives.ordering import number_rows
from gridledger.primitives.tasks import register_module_by_value
from gridledger.storage.scratch import materialize

register_module_by_value(__name__)

# Training step cost by sequence length: fixed overhead, a per-token term and an attention term.
STEP_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096, 8192)
}

# Number of pieces packed per task. Each task leaves about one sequence partially filled.
PIECES_PER_GROUP = 10_000

_PIECE_COLUMNS = ("doc_id", "start", "length")
_PLACEMENT_SCHEMA = "sequence_id bigint, capacity bigint, offset bigint"


def pack_sequences(
    docs: DataFrame,
    length: ColumnOrName = "n_tokens",
    costs: Mapping[int, float] = STEP_COSTS,
    group_pieces: int = PIECES_PER_GROUP,
    order: ColumnOrName | None = None,
) -> DataFrame:
    """Pack all document tokens into sequences, returning one row per document piece.

    ``costs`` maps each allowed sequence length to its cost. Only documents that exceed the maximum
    length are split. The piece of ``length`` tokens beginning at ``start`` is placed at ``offset``
    in sequence ``sequence_id``, whose length is ``capacity``. Sequence ids may have gaps.

    Pieces are sorted and assigned round-robin to groups of at most ``group_pieces``, so every task
    gets the same length distribution and the result does not depend on the partitioning.

    If ``order`` is given (for example, from a mix), each group holds consecutive pieces instead,
    and a sequence takes the position of its longest piece. Reading sequences by id then follows
    that order, with every piece moving fewer than ``group_pieces`` positions. Nulls sort last.

    A null, zero or negative length produces one empty piece. Duplicate rows and rows with a null
    id are all packed, and ties are broken by ``doc_id``. Other columns are ignored.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    costs, max_length = dict(costs), max(costs)
    tokens = F.col("tokens")
    starts = F.sequence(F.lit(0), F.greatest(tokens - 1, F.lit(0)), F.lit(max_length))
    position = F.lit(0) if order is None else order
    pieces = materialize(
        docs.select("doc_id", F.greatest(length, F.lit(0)).cast("bigint"), position)
        .toDF("doc_id", "tokens", "place")
        .withColumn("start", F.explode(starts))
        .withColumn("length", F.least(tokens - F.col("start"), F.lit(max_length)))
        .drop("tokens")
    )
    num_pieces = max(pieces.count(), 1)
    num_groups = ceil(num_pieces / group_pieces)
    rank = F.col("rank")
    if order is None:
        sort_key, group_id = "length", rank % num_groups
    else:
        sort_key = "place"
        group_id = floor_div(rank, ceil(num_pieces / num_groups))
    ranked = number_rows(
        pieces, [sort_key, "doc_id", "start", "length"], "rank", first=0
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("rank", "descending")])
        sequence_indices, offsets, capacities = pack_best_fit(
            group["length"].to_pylist(), costs
        )
        _, first_piece_indices = np.unique(sequence_indices, return_index=True)
        return pa.table(
            {
                **{name: group[name] for name in _PIECE_COLUMNS},
                "sequence_id": group["rank"].take(
                    first_piece_indices[sequence_indices]
                ),
                "capacity": np.array(capacities)[sequence_indices],
                "offset": offsets,
            }
        )

    grouped = ranked.select(*_PIECE_COLUMNS, "rank", group_id.alias("group")).groupBy(
        "group"
    )
    return grouped.applyInArrow(
        pack_group,
        f"{pieces.select(*_PIECE_COLUMNS).schema.toDDL()}, {_PLACEMENT_SCHEMA}",
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack in input order. Return each piece's sequence index and offset, and the capacities."""
    by_cost_per_token = sorted(costs, key=lambda size: (costs[size] / size, size))
    by_cost = sorted(costs, key=lambda size: (costs[size], size))
    open_sequences: list[tuple[int, int]] = []
    sequence_indices, offsets, loads = [], [], []
    for length in lengths:
        best_fit_index = bisect_left(open_sequences, (length, 0))
        if best_fit_index < len(open_sequences):
            free_space, sequence_index = open_sequences.pop(best_fit_index)
        else:
            free_space = _first_fitting_size(by_cost_per_token, length)
            sequence_index = len(loads)
            loads.append(0)
        sequence_indices.append(sequence_index)
        offsets.append(loads[sequence_index])
        loads[sequence_index] += length
        insort(open_sequences, (free_space - length, sequence_index))
    return (
        sequence_indices,
        offsets,
        [_first_fitting_size(by_cost, load) for load in loads],
    )


def _first_fitting_size(sizes: Sequence[int], load: int) -> int:
    return next(size for size in sizes if size >= load)
