"""Connected components: group members that are transitively connected by shared links.

Uses randomised graph contraction (after Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). Each iteration removes a constant fraction of the nodes in expectation,
so a chain of any length takes a logarithmic number of iterations, each cheaper than the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct, xxhash64

from scanlane.operators.skew import (
    HotKeys,
    estimate_hot_keys,
    join_groups,
    find_hot_keys_by_size,
    lookup_join,
    salted_join,
)
from scanlane.sources.scratch import stage


def group_by_shared_links(memberships: DataFrame) -> DataFrame:
    """Group (member, link) rows and return `member`, `group_id` (the minimum member) and `group_size`.

    Members that share no link are excluded. The input is read twice, so stage it first if it is
    expensive to compute.
    """
    shared_links = (
        memberships.groupBy("link")
        .agg(F.min("member").alias("anchor"), F.max("member").alias("last"))
        .filter("anchor != last")
    )
    # Connecting members to their link's anchor needs one edge per member instead of one per pair.
    anchored = lookup_join(memberships, shared_links.drop("last"), ["link"])
    return connected_components(
        anchored.selectExpr("member as node", "anchor as other")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `member`, `group_id` (the component's minimum node) and `group_size` for (node, other) edges.

    Nodes that only have self-loops are excluded.
    """
    labels = _compute_component_labels(edges)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    joined = join_groups(labels, groups, ["label"], "group_size")
    return joined.selectExpr("node as member", "group_id", "group_size")


def _compute_component_labels(edges: DataFrame) -> DataFrame:
    """Return each `node` of the (node, other) edges with a `label` that identifies its component."""
    contractions: list[DataFrame] = []
    while not (edges := stage(_normalize_edges(edges))).isEmpty():
        label_mapping, hot_nodes = _compute_contraction_labels(
            edges, seed=len(contractions)
        )
        contractions.append(label_mapping)
        for _endpoint in range(2):
            relabeled = salted_join(edges, label_mapping, ["node"], hot_nodes)
            edges = relabeled.selectExpr("other as node", "label as other")

    labels = (
        contractions.pop()
        if contractions
        else edges.withColumnRenamed("other", "label")
    )
    for label_mapping in reversed(contractions):
        final_labels = labels.selectExpr("node as label", "label as final")
        resolved = salted_join(
            label_mapping,
            final_labels,
            ["label"],
            estimate_hot_keys(label_mapping, ["label"]),
            "left",
        )
        labels = resolved.selectExpr("node", "coalesce(final, label) as label")
    return stage(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter("node != other")
    return non_loop_edges.selectExpr(
        "least(node, other) as node", "greatest(node, other) as other"
    ).distinct()


def _compute_contraction_labels(
    edges: DataFrame, seed: int
) -> tuple[DataFrame, HotKeys]:
    """Return the node (`label`) that each `node` merges into in one iteration, and the high-degree nodes.

    Nodes are ranked randomly. Each points to its lowest-ranked neighbour, and merges into that neighbour
    or the node it points to, whichever ranks lower. A star graph therefore contracts in a single iteration.
    """

    def rank_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("rank"), col(column).alias("node")
        )

    pointers = stage(
        edges.selectExpr("stack(2, node, other, other, node) as (node, other)")
        .groupBy("node")
        .agg(F.min(rank_key("other"))["node"].alias("near"), count("*").alias("degree"))
    )
    hot_nodes = find_hot_keys_by_size(pointers, ["node"], col("degree"))
    two_hop_pointers = salted_join(
        pointers,
        pointers.selectExpr("node as near", "near as far"),
        ["near"],
        hot_nodes,
    )
    label = least(rank_key("near"), rank_key("far"))["node"]
    return stage(two_hop_pointers.select("node", label.alias("label"))), hot_nodes
