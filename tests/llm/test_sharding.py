"""Test shard assignment against a Python reference for consistent hashing with bounded loads."""

from bisect import bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from scanlane.llm.sharding import assign_shards, build_hash_ring
from scanlane.operators.skew import HOT_KEY_SETTING
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)
from tests.support import collect_sorted_rows


def keys(spark, count):
    return spark.range(count).toDF("doc_id")


def assert_balanced_and_gapless(result, n_shards, n_rows):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(result, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    loads = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(loads) == n_rows and max(loads) - min(loads) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_assigns_each_key_to_next_shard_on_ring_with_capacity(spark):
    ring_positions, ring_shards = build_hash_ring(5, 8)
    unassigned = sorted(
        collect_sorted_rows(keys(spark, 1_003).select(xxhash64("doc_id"), "doc_id"))
    )
    capacity = [201, 201, 201, 200, 200]
    expected = {}
    step = 0
    while unassigned:
        for key_hash, key in unassigned:
            shard = ring_shards[
                (bisect_right(ring_positions, key_hash) + step) % len(ring_positions)
            ]
            if capacity[shard]:
                capacity[shard] -= 1
                expected[key] = shard
        unassigned, step = [
            row for row in unassigned if row[1] not in expected
        ], step + 1
    result = assign_shards(keys(spark, 1_003), 5, virtual_nodes=8).toArrow()
    assert dict(collect_sorted_rows(result, "doc_id", "shard")) == expected and step > 2
    assert_balanced_and_gapless(result, 5, 1_003)


def test_adding_a_shard_or_rows_reassigns_few_keys(spark):
    baseline, with_extra_shard, with_extra_rows = (
        dict(
            collect_sorted_rows(
                assign_shards(keys(spark, n_rows), n_shards), "doc_id", "shard"
            )
        )
        for n_rows, n_shards in ((20_000, 8), (20_000, 9), (20_200, 8))
    )
    assert (
        sum(baseline[key] != with_extra_shard[key] for key in baseline)
        < 1.6 * len(baseline) / 9
    )
    assert sum(baseline[key] != with_extra_rows[key] for key in baseline) < 0.01 * len(
        baseline
    )


def test_assignment_is_independent_of_partitioning(spark, setting):
    expected = collect_sorted_rows(assign_shards(keys(spark, 2_000), 8))
    setting("spark.sql.shuffle.partitions", 37)
    assert (
        collect_sorted_rows(assign_shards(keys(spark, 2_000).repartition(5), 8))
        == expected
    )


def test_slack_limits_max_shard_size(spark):
    result = assign_shards(keys(spark, 8_000), 8, virtual_nodes=2, slack=0.1)
    assert max(Counter(collect_sorted_rows(result, "shard")).values()) == 1_100


def test_balances_null_and_duplicate_keys_and_preserves_other_columns(spark, setting):
    setting(HOT_KEY_SETTING, 100)
    rows = (
        build_rows_with_edge_cases(["text"] * 300)
        + [(7, "hot")] * 400
        + [(None, None)] * 250
    )
    docs_df = add_conflicting_columns(documents(spark, rows)).withColumn(
        "shard", lit("old")
    )
    result = assign_shards(docs_df, 8).toArrow()
    assert Counter(collect_sorted_rows(result, "doc_id", "text")) == Counter(rows)
    assert_balanced_and_gapless(result, 8, len(rows))
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("total", [0, 3])
def test_fewer_rows_than_shards(spark, total):
    assert_balanced_and_gapless(assign_shards(keys(spark, total), 8), 8, total)
