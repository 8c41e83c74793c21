"""A cover tree over a block of integer points, used to assign whole subtrees to their nearest centre.

Each node has a routing point and a radius that contains all of its points. Its children cover those
points with balls one scale smaller, whose routing points are further apart than that scale; the first
child inherits the parent's routing point. If the second nearest centre is more than two radii further from
the routing point than the nearest, then by the triangle inequality the whole subtree belongs to the nearest.
See Lang and Schubert, "Accelerating k-Means Clustering with Cover Trees" (2023).

In hundreds of dimensions, nearly all points can be further apart than the next scale, and covering them would
compare every pair. The number of new routing points per node is therefore capped. Points left uncovered become
singleton leaves, which are compared exactly if the node is ambiguous, so each level is built in linear time.

The tree is stored as flat arrays. Points are in depth-first order, so a subtree is a contiguous range that
starts with its routing point, and the sum of its points is the difference of two prefix sums.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from scanlane.llm.batches import sizes_to_offsets, expand_ranges, run_bounds

# Ratio between consecutive scales. In high dimensions, the usual value of 2 gives a very large fan-out.
SCALE_RATIO = 1.3
# Maximum number of new routing points per node that may cover other points.
MAX_NEW_CENTRES = 128
# Relative margin by which a distance bound must hold, so that rounding error never decides a tie.
_TOLERANCE = 1e-9


class CoverTree(NamedTuple):
    """The points, plus each node's point range, radius and child count, with nodes in level order."""

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray
    n_children: np.ndarray

    def assign(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return subtrees that partition the points, and the nearest centre of each. Ties go to the lowest index."""
        first_child = sizes_to_offsets(self.n_children) + 1
        nearest = np.zeros(len(self.points), int)
        margins = np.full(len(self.points), np.nan)
        resolved, frontier = [], np.zeros(1, int)
        while len(frontier):
            routing = self.starts[frontier]
            radii = self.radii[frontier]
            uncached = routing[np.isnan(margins[routing])]
            nearest[uncached], margins[uncached] = _nearest(
                self.points[uncached], centres
            )
            is_resolved = (radii == 0) | (margins[routing] > 2 * radii)
            resolved.append(frontier[is_resolved])
            frontier, _ = expand_ranges(
                first_child[frontier[~is_resolved]],
                self.n_children[frontier[~is_resolved]],
            )
        nodes = np.concatenate(resolved)
        return nodes, nearest[self.starts[nodes]]

    def totals(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of the points assigned to each centre."""
        nodes, nearest = self.assign(centres)
        augmented = np.pad(self.points, ((0, 0), (1, 0)), constant_values=1)
        prefix_sums = np.pad(augmented.cumsum(axis=0), ((1, 0), (0, 0)))
        totals = np.zeros((len(centres), augmented.shape[1]), np.int64)
        np.add.at(
            totals,
            nearest,
            prefix_sums[self.ends[nodes]] - prefix_sums[self.starts[nodes]],
        )
        return totals[:, 0], totals[:, 1:]

    def labels(self, centres: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centre, in tree order."""
        nodes, nearest = self.assign(centres)
        order = np.argsort(self.starts[nodes])
        return np.repeat(nearest[order], (self.ends - self.starts)[nodes[order]])


def build_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a tree over one or more points, and return it with each point's original index. Leaves hold equal points."""
    order = np.arange(len(points))
    coordinates = points.astype(float)
    # Distance from each point to the routing point of the deepest node that currently contains it.
    routing_dists = _lengths(coordinates - coordinates[0])
    levels = []
    starts = np.zeros(1, int)
    ends = np.full(1, len(points))
    while len(starts):
        indices, nodes = expand_ranges(starts, ends - starts)
        radii = np.maximum.reduceat(
            routing_dists[indices], sizes_to_offsets(ends - starts)[:-1]
        )
        indices = indices[radii[nodes] > 0]
        nodes = nodes[radii[nodes] > 0]
        scales = _next_lower_scale(radii)[nodes]
        routing = starts[nodes]
        uncovered = np.flatnonzero(routing_dists[indices] > scales)
        # Vectorised over the level: each node's first uncovered point becomes the routing point of a new child.
        for _ in range(MAX_NEW_CENTRES):
            if not len(uncovered):
                break
            bounds = run_bounds(nodes[uncovered])
            new_routing = np.repeat(indices[uncovered[bounds[:-1]]], np.diff(bounds))
            distances = _lengths(
                coordinates[indices[uncovered]] - coordinates[new_routing]
            )
            is_covered = distances <= scales[uncovered]
            (
                routing[uncovered[is_covered]],
                routing_dists[indices[uncovered[is_covered]]],
            ) = (new_routing[is_covered], distances[is_covered])
            uncovered = uncovered[~is_covered]
        routing[uncovered], routing_dists[indices[uncovered]] = indices[uncovered], 0
        child_order = np.argsort(routing, kind="stable")
        for values in (order, coordinates, routing_dists):
            values[indices] = values[indices[child_order]]
        bounds = run_bounds(routing[child_order])
        levels.append(
            (
                starts,
                ends,
                radii,
                np.bincount(nodes[bounds[:-1]], minlength=len(starts)),
            )
        )
        starts = indices[bounds[:-1]]
        ends = indices[bounds[1:] - 1] + 1
    return CoverTree(points[order], *map(np.concatenate, zip(*levels))), order


def _next_lower_scale(radii: np.ndarray) -> np.ndarray:
    """Return the largest scale below each radius. Distinct integer points are at least 1 apart."""
    level = np.ceil(np.log(np.maximum(radii, 1)) / np.log(SCALE_RATIO) - _TOLERANCE)
    return SCALE_RATIO ** (level - 1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's exact nearest centre and a lower bound on the margin to the second nearest."""
    max_abs = int(max(np.abs(points).max(initial=0), np.abs(centres).max()))
    # Doubles multiply much faster, and are exact as long as every sum stays below 2**53.
    dtype = float if 4 * max_abs**2 * centres.shape[1] < 2**53 else np.int64
    points, centres, rows = (
        points.astype(dtype),
        centres.astype(dtype),
        np.arange(len(points)),
    )
    partial_sq_dists = points @ (-2 * centres.T)
    partial_sq_dists += (centres**2).sum(axis=1)
    nearest = partial_sq_dists.argmin(axis=1)
    sq_norms = (points**2).sum(axis=1)
    if len(centres) == 1:
        return nearest, np.full(len(points), np.inf)
    min_dists = np.sqrt(partial_sq_dists[rows, nearest] + sq_norms)
    partial_sq_dists[rows, nearest] = np.iinfo(np.int64).max
    return (
        nearest,
        np.sqrt(partial_sq_dists.min(axis=1) + sq_norms) * (1 - _TOLERANCE) - min_dists,
    )
