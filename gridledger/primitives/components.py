"""Connected components for graphs of any size and diameter.

Edges point from a ``node`` to a smaller ``parent``. The large-star and small-star steps of Kiveris
et al., "Connected Components in MapReduce and Beyond" (2014), contract each component to a star
rooted at its minimum node, in a number of iterations logarithmic in the component's size.
Each step is a per-node minimum and a join, so adjacency lists are never collected. Between
iterations, each task contracts its partition's edges locally, and converged stars leave the loop.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions import ColumnOrName
from gridledger.primitives.joins import lookup_join, union_by_name
from gridledger.primitives.tasks import register_module_by_value
from gridledger.storage.scratch import materialize

register_module_by_value(__name__)

# Number of edges a task contracts in memory at a time.
EDGES_PER_BATCH = 1_000_000


def label_components(
    df: DataFrame,
    node_column: str,
    edges: DataFrame,
    label_column: str,
    batch_size: int = EDGES_PER_BATCH,
) -> DataFrame:
    """Label each row with the minimum node of its connected component.

    ``edges`` has two node columns, of integer or string type. An isolated node is used as its
    own label.
    """
    roots = _contract_to_stars(
        _normalize_edges(edges, *edges.columns), batch_size
    ).toDF(node_column, label_column)
    return lookup_join(df, roots, [node_column]).withColumn(
        label_column, F.coalesce(label_column, node_column)
    )


def build_group_edges(
    members: DataFrame, group_keys: Sequence[str], node_column: str
) -> DataFrame:
    """Build one edge from each node to its group's minimum node, avoiding all-pairs edges."""
    min_nodes = members.groupBy(*group_keys).agg(F.min(node_column).alias("_lowest"))
    return lookup_join(members, min_nodes, group_keys, "inner").select(
        node_column, "_lowest"
    )


def _normalize_edges(
    edges: DataFrame, src: ColumnOrName, dst: ColumnOrName
) -> DataFrame:
    directed_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    return directed_edges.filter(F.col("node") != F.col("parent")).distinct()


def _contract_to_stars(edges: DataFrame, batch_size: int) -> DataFrame:
    """Contract edges until every node points directly to the minimum node of its component."""
    converged_edges = []
    while True:
        edges = materialize(
            edges.mapInArrow(
                lambda batches: _contract_partition(batches, batch_size), edges.schema
            )
        )
        non_star_nodes = _find_non_star_nodes(edges)
        non_star_parents = lookup_join(edges, non_star_nodes, ["node"], "semi").select(
            "parent"
        )
        active_nodes = materialize(non_star_parents.union(non_star_nodes).distinct())
        if active_nodes.isEmpty():
            return union_by_name([*converged_edges, edges])
        converged_edges.append(lookup_join(edges, active_nodes, ["parent"], "anti"))
        edges = lookup_join(edges, active_nodes, ["parent"], "semi")
        edges = _small_star(materialize(_large_star(edges)))


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and at least one other edge, which cannot occur in a star."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("degree") > 1)).select(
        "node"
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    with_grandparents = lookup_join(
        edges, _get_min_parents(edges).toDF("parent", "lowest"), ["parent"]
    )
    return _normalize_edges(with_grandparents, "node", F.coalesce("lowest", "parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its parents to its minimum parent."""
    endpoints = lookup_join(edges, _get_min_parents(edges), ["node"], "inner")
    endpoints = endpoints.select(
        F.explode(F.array("node", "parent")).alias("end"), "lowest"
    )
    return _normalize_edges(endpoints, "end", "lowest")


def _contract_partition(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Contract a partition to stars, about ``batch_size`` edges at a time, preserving connectivity."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            buffer.append(batch.slice(start, batch_size))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= batch_size:
                yield _contract_batch(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
    if buffer:
        yield _contract_batch(pa.Table.from_batches(buffer))


def _contract_batch(edges: pa.Table) -> pa.RecordBatch:
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    src, dst = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(children), nodes.take(root[children])], ["node", "parent"]
    )
