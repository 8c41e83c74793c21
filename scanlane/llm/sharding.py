"""Sharding by consistent hashing with bounded loads, using only Spark SQL functions.

Each shard has many virtual nodes on a hash ring, and a key maps to the next node clockwise. Once a
shard is full, its keys overflow to the next node whose shard has spare capacity (Mirrokni, Thorup and
Zadimoghaddam, "Consistent Hashing with Bounded Loads", SODA 2018).

Keys on the same arc share a probe sequence, so allocation needs only one count per arc, regardless of
the number of rows. Each row then needs only its rank on the ring, which takes one balanced shuffle.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from scanlane.llm.columns import bisect_right, long_array_literal
from scanlane.operators.skew import get_fan_out, estimate_hot_keys
from scanlane.sources.scratch import stage


class ShardRange(NamedTuple):
    """A contiguous range of ring ranks assigned to consecutive slots in one shard."""

    first_rank: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's zero-based `shard` and its zero-based, gapless `slot` within that shard.

    For distinct keys, the result is independent of row order and partitioning. Adding a shard or a few
    rows reassigns few keys. Null is treated as a regular key. Rows with duplicate keys each get their
    own slot, in nondeterministic order, and may overflow into different shards.

    Args:
        virtual_nodes: Number of ring points per shard. Higher values reduce overflow.
        slack: Fraction by which a shard may exceed the mean row count. At 0, row counts differ by at
            most one; higher values let more rows stay on their primary node.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    points, node_shards = build_hash_ring(num_shards, virtual_nodes)
    positioned_df = _assign_ring_positions(df, key, points)
    cell_keys = ["arc", "cell", "lane"]
    cell_counts_df = stage(positioned_df.groupBy(*cell_keys).count())
    counts_by_arc = dict(cell_counts_df.groupBy("arc").sum("count").collect())
    arc_counts = [counts_by_arc.get(arc, 0) for arc in range(len(points) + 1)]
    shard_ranges = allocate_arcs(
        arc_counts, node_shards, _shard_capacities(sum(arc_counts), num_shards, slack)
    )

    arc_start = long_array_literal([0, *accumulate(arc_counts)])[col("arc")]
    offset_in_arc = F.sum("count").over(
        Window.partitionBy("arc").orderBy("cell", "lane")
    ) - col("count")
    offsets_df = cell_counts_df.select(
        *cell_keys, (arc_start + offset_in_arc).alias("offset")
    )
    rank_in_cell = (
        row_number().over(
            Window.partitionBy(*cell_keys).orderBy("position", col("row")[key])
        )
        - 1
    )
    ranked_df = positioned_df.withColumn("in_cell", rank_in_cell).join(
        offsets_df, cell_keys
    )
    rank = col("offset") + col("in_cell")
    range_index = bisect_right([r.first_rank for r in shard_ranges], rank) - 1
    shard = get(long_array_literal([r.shard for r in shard_ranges]), "stretch")
    slot_offset = get(
        long_array_literal([r.first_slot - r.first_rank for r in shard_ranges]),
        "stretch",
    )
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    )
    return ranked_df.withColumn("stretch", range_index).select(
        *passthrough_cols,
        shard.cast("int").alias("shard"),
        (rank + slot_offset).alias("slot"),
    )


def build_hash_ring(
    num_shards: int, virtual_nodes: int
) -> tuple[Sequence[int], Sequence[int]]:
    """Return the sorted ring points and the shard owning each. A shard's points are independent of other shards."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.sha256(f"{shard}:{node}".encode()).digest()[:8], "big", signed=True
        )

    nodes = sorted(
        (hash_node(shard, node), shard)
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )
    return [point for point, _ in nodes], [shard for _, shard in nodes]


def allocate_arcs(
    arc_counts: Sequence[int], node_shards: Sequence[int], capacities: Sequence[int]
) -> list[ShardRange]:
    """Allocate rows to shards by probing clockwise from all arcs in lockstep, filling each shard up to capacity.

    Arc n ends at node n. Rows closer to a node take priority over rows overflowing from further away.
    """
    arc_offsets = [0, *accumulate(arc_counts)]
    pending = {arc: count for arc, count in enumerate(arc_counts) if count}
    loads = [0] * len(capacities)
    shard_ranges = []
    step = 0
    while pending:
        for arc, count in pending.items():
            shard = node_shards[(arc + step) % len(node_shards)]
            if allocated := min(count, capacities[shard] - loads[shard]):
                shard_ranges.append(
                    ShardRange(arc_offsets[arc + 1] - count, shard, loads[shard])
                )
                loads[shard] += allocated
                pending[arc] -= allocated
        pending, step = {
            arc: count for arc, count in pending.items() if count
        }, step + 1
    return sorted(shard_ranges)


def _shard_capacities(total_rows: int, num_shards: int, slack: float) -> list[int]:
    headroom = math.floor(slack * total_rows / num_shards)
    return [
        total_rows // num_shards + (shard < total_rows % num_shards) + headroom
        for shard in range(num_shards)
    ]


def _assign_ring_positions(df: DataFrame, key: str, points: Sequence[int]) -> DataFrame:
    """Return each `row` with its ring `position`, its `arc`, and the `cell` and `lane` (salt) that partition the ranking."""
    cell_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 4
    )
    positioned_df = df.select(
        struct("*").alias("row"), xxhash64(key).alias("position")
    ).withColumns(
        {
            "arc": bisect_right(points, col("position")),
            "cell": shiftright("position", 64 - cell_bits),
            "lane": lit(0).cast("bigint"),
        }
    )
    hot_keys = estimate_hot_keys(positioned_df, ["position"])
    if not hot_keys:
        return positioned_df
    # Salt hot keys to mitigate skew. The salt is nondeterministic, so stage it to keep all consumers consistent.
    salt = monotonically_increasing_id() % get_fan_out(df)
    salted_df = stage(
        positioned_df.filter(hot_keys.contain("position")).withColumn("lane", salt)
    )
    return positioned_df.filter(~hot_keys.contain("position")).unionByName(salted_df)
