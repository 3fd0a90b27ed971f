"""Tests for connected components against a pure-Python reference implementation."""

import random
from itertools import pairwise

from gridledger.primitives.components import build_group_edges, label_components
from tests.builders import make_df
from tests.support import reference_connected_components, collect_sorted_rows


def test_labels_long_chains_hubs_and_isolated_nodes_with_small_batches(
    spark, many_partitions
):
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 400)
    edges = [
        *pairwise(nodes[:120]),
        *[(nodes[120], spoke) for spoke in nodes[121:260]],
        *[(rng.choice(nodes[260:]), rng.choice(nodes[260:])) for _ in range(70)],
    ]
    components_df = label_components(
        make_df(spark, "node bigint", [(node,) for node in nodes]),
        "node",
        make_df(spark, "a bigint, b bigint", edges + edges),
        "component",
        batch_size=2,
    )
    assert dict(collect_sorted_rows(components_df)) == reference_connected_components(
        nodes, edges
    )


def test_groups_are_connected_by_one_edge_per_member(spark):
    memberships = [
        ("x", "é"),
        ("x", "b"),
        ("y", "b"),
        ("y", "Z"),
        ("z", ""),
        ("z", "c"),
        ("w", "d"),
    ]
    members_df = make_df(spark, "group string, code string", memberships)
    edges_df = build_group_edges(members_df, ["group"], "code")
    assert edges_df.count() == len(memberships)
    components_df = label_components(
        members_df.select("code").distinct(), "code", edges_df, "site"
    )
    assert dict(collect_sorted_rows(components_df)) == {
        "é": "Z",
        "b": "Z",
        "Z": "Z",
        "": "",
        "c": "",
        "d": "d",
    }
