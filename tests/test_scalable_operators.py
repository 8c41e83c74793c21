"""Tests that skew-aware operators return the same results as their naive equivalents."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from scanlane.operators.components import group_by_shared_links
from scanlane.operators.membership import (
    IDS_PER_BLOCK,
    build_bloom_filter,
    probe_bloom_filter,
)
from scanlane.operators.percentiles import exact_percentiles
from scanlane.operators.skew import (
    HOT_KEY_SETTING,
    join_groups,
    with_running_aggregates,
)
from tests import brute_force
from tests.support import collect_sorted_rows


@pytest.fixture
def skewed(spark, setting):
    """Return a DataFrame where half the rows have key 0. AQE is off so shuffle partitions are not coalesced."""
    setting(HOT_KEY_SETTING, 1_000)
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    return spark.range(8_000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, nullif(id % 301, 1)) as key",
        "nullif(pmod(hash(id), 50), 3) as value",
    )


def get_max_partition_fraction(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_plain_window(skewed, keys, inclusive):
    aggregates = {
        name: (getattr(F, name), col("value")) for name in ("sum", "min", "max")
    }
    split_df = with_running_aggregates(
        skewed, keys, ["id"], inclusive=inclusive, **aggregates
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, inclusive - 1)
    )
    plain_df = skewed.withColumns(
        {name: fn(value).over(window) for name, (fn, value) in aggregates.items()}
    )
    assert collect_sorted_rows(split_df) == collect_sorted_rows(plain_df)
    assert (
        get_max_partition_fraction(split_df)
        < 0.25
        < get_max_partition_fraction(plain_df)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_groups_matches_plain_join(skewed, how):
    counts_df = skewed.filter("key < 200").groupBy("key").count()
    salted_df = join_groups(skewed, counts_df, ["key"], "count", how)
    plain_df = skewed.join(counts_df, "key", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(plain_df)
    assert (
        get_max_partition_fraction(salted_df)
        < 0.25
        < get_max_partition_fraction(plain_df)
    )


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(0)
    groups = {
        "single": [4.0],
        "tied": [1.0] * 19 + [2.0],
        "narrow": [1 + rng.random() / 10_000 for _ in range(1_000)],
        None: [rng.choice([-1, 0, 1]) * rng.lognormvariate(0, 9) for _ in range(999)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    values_df = spark.createDataFrame(
        [*rows, ("no values", None)], "key string, value double"
    )
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    result = collect_sorted_rows(
        exact_percentiles(values_df, ["key"], "value", percentiles), "key", *percentiles
    )
    assert {key: actual for key, *actual in result} == {
        key: [
            sorted(values)[math.ceil(len(values) * p / 100) - 1]
            for p in percentiles.values()
        ]
        for key, values in groups.items()
    }


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(0)
    chain = [(f"chain{n + step:04}", f"c{n}") for n in range(1_500) for step in (0, 1)]
    hub = [
        (member, f"h{n}") for n in range(1_000) for member in ("leaf500x", f"leaf{n}")
    ]
    hot_link_pairs = [(f"crowd{n}", "shared") for n in range(1_000)] * 2
    random_pairs = [
        (f"t{rng.randrange(900)}", f"t{rng.randrange(900)}") for _ in range(1_000)
    ]
    pairs = chain + hub + hot_link_pairs + random_pairs
    components_df = group_by_shared_links(
        spark.createDataFrame(pairs, "member string, link string")
    )
    assert collect_sorted_rows(components_df) == [
        row for row in brute_force.groups(pairs) if row[2] > 1
    ]


def test_connected_components_exclude_members_without_shared_links(spark):
    pairs_df = spark.createDataFrame(
        [("a", "x"), ("a", "x"), ("b", "y")], "member string, link string"
    )
    assert collect_sorted_rows(group_by_shared_links(pairs_df)) == []


@pytest.mark.parametrize("stored", [0, 1, 50_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, stored):
    ids_df = spark.range(100_000).selectExpr("id", "concat('E', id) as name")
    bloom = build_bloom_filter(ids_df.filter(col("id") < stored), "name")
    hits = [
        row_id
        for (row_id,) in collect_sorted_rows(
            probe_bloom_filter(ids_df, "name", bloom, "hit").filter("hit"), "id"
        )
    ]
    assert hits[:stored] == list(range(stored))
    assert len(hits) - stored <= 0.005 * (100_000 - stored)
    assert bloom.count() <= 1 + 1.2 * stored / IDS_PER_BLOCK
