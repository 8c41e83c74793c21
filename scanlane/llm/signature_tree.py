"""Signature trees for finding similar pairs in a tile of token sets without an all-pairs comparison.

Each node stores the bitwise OR of its descendants' token bitmaps and the range of their set sizes. Node
pairs are compared, and pruned, before their members: the shared bits give an upper bound on the overlap
of any member pair, and the size ranges give a lower bound on the union.

Only tokens that occur in at least two sets of the tile are assigned a bit, one per token. Bitmaps
therefore do not saturate with noise towards the root, and the bound is exact between two leaves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from scanlane.llm.batches import sizes_to_offsets


@dataclass(eq=False)
class Node:
    """A subtree. `member` indexes a representative set; `connected` means all its sets are known to be in one component."""

    bitmap: int
    smallest: int
    largest: int
    member: int
    count: int = 1
    children: tuple[Node, ...] = ()
    connected: bool = True


def build_leaves(sets: Sequence[np.ndarray]) -> list[Node]:
    """Build a leaf for each sorted, non-empty set, ordered by min-hash and size to keep similar sets adjacent."""
    _, token_indices, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    bit_positions = sizes_to_offsets(is_shared)
    leaves = []
    for member, (start, end) in enumerate(
        pairwise(sizes_to_offsets([len(s) for s in sets]).tolist())
    ):
        member_tokens = token_indices[start:end]
        bits = np.zeros(bit_positions[-1], bool)
        bits[bit_positions[member_tokens[is_shared[member_tokens]]]] = True
        bitmap = int.from_bytes(np.packbits(bits).tobytes(), "little")
        leaves.append(Node(bitmap, end - start, end - start, member))
    return sorted(leaves, key=lambda leaf: (sets[leaf.member][0], leaf.smallest))


def build_balanced_tree(nodes: Sequence[Node]) -> Node:
    """Build a balanced binary tree over the nodes and return its root."""
    if len(nodes) == 1:
        return nodes[0]
    left = build_balanced_tree(nodes[: len(nodes) // 2])
    right = build_balanced_tree(nodes[len(nodes) // 2 :])
    size_range = min(left.smallest, right.smallest), max(left.largest, right.largest)
    return Node(
        left.bitmap | right.bitmap,
        *size_range,
        left.member,
        len(nodes),
        (left, right),
        connected=False,
    )


def find_similar_members(
    tree_a: Node,
    tree_b: Node,
    threshold: Fraction,
    should_prune: Callable[[Node, Node], bool] | None = None,
) -> Iterator[tuple[int, int, int]]:
    """Find member pairs across two trees that meet the Jaccard threshold. Pass the same tree twice for a self-join.

    Yields both members and their overlap. Node pairs for which `should_prune` returns true are skipped.
    """
    numerator, denominator = threshold.as_integer_ratio()
    stack = [(tree_a, tree_b)]
    while stack:
        node_a, node_b = stack.pop()
        overlap = min(
            (node_a.bitmap & node_b.bitmap).bit_count(), node_a.largest, node_b.largest
        )
        union = max(node_a.smallest, overlap) + max(node_b.smallest, overlap) - overlap
        if overlap * denominator < union * numerator or (
            should_prune and should_prune(node_a, node_b)
        ):
            continue
        if node_a is node_b:
            if node_a.children:
                left, right = node_a.children
                stack += [(left, right), (right, right), (left, left)]
        elif node_a.count > node_b.count:
            stack += [(child, node_b) for child in node_a.children]
        elif node_b.children:
            stack += [(node_a, child) for child in node_b.children]
        else:
            yield node_a.member, node_b.member, overlap


def find_component_roots(
    tree_a: Node, tree_b: Node, num_members: int, threshold: Fraction
) -> list[int]:
    """Return the smallest index in each member's connected component, using union-find over the trees' similar pairs.

    Subtree pairs already in the same component are pruned, so a tile of near-duplicates takes about
    one comparison per member instead of one per pair.
    """
    parents = list(range(num_members))

    def find_root(member: int) -> int:
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member

    def is_connected(node: Node) -> bool:
        if not node.connected:
            left, right = node.children
            node.connected = (
                left.connected
                and right.connected
                and find_root(left.member) == find_root(right.member)
            )
        return node.connected

    def in_same_component(node_a: Node, node_b: Node) -> bool:
        return is_connected(node_a) & is_connected(node_b) and find_root(
            node_a.member
        ) == find_root(node_b.member)

    for member_a, member_b, _ in find_similar_members(
        tree_a, tree_b, threshold, in_same_component
    ):
        min_root, max_root = sorted((find_root(member_a), find_root(member_b)))
        parents[max_root] = min_root
    return [find_root(member) for member in range(num_members)]
