"""Skew-resistant window aggregates and joins.

Hot keys are detected first. All other keys use the standard single-shuffle plan, so only rows
with hot keys incur the cost of splitting. The choice of hot keys never affects the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from scanlane.sources.scratch import stage

# A key with fewer rows than this setting is never split.
HOT_KEY_SETTING = "spark.scanlane.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 10_000

# An aggregate function that can be reapplied to its partial results (sum, min or max), and its input column.
Measure = tuple[Callable[[str], Column], Column]


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot keys. Their number is capped by `get_fan_out`."""

    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contain(self, *keys: str) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        if not self.hashes:
            return lit(False)
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return expr(f"xxhash64({', '.join(keys)}) in ({hash_literals})")


def get_fan_out(df: DataFrame) -> int:
    """Return the number of splits per hot key, which scales with the number of shuffle partitions."""
    shuffle_partitions = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return min(max(int(shuffle_partitions), 32), 4096)


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys_by_size(
    groups: DataFrame, keys: Sequence[str], size: Column
) -> HotKeys:
    """Find the hot keys in a table with one row per key.

    Only the N largest are returned, with N from `get_fan_out`, so a key cut off by the limit holds at
    most 1/N of the rows.
    """
    largest = (
        groups.filter(size >= _get_hot_key_threshold(groups))
        .orderBy(size.desc())
        .limit(get_fan_out(groups))
    )
    return HotKeys(tuple(row[0] for row in largest.select(xxhash64(*keys)).collect()))


def estimate_hot_keys(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> HotKeys:
    """Estimate the hot keys from a sample that has about 100 rows for a key at the threshold.

    The scan is skipped if `n_rows` shows that the table is too small to have a hot key.
    """
    if n_rows is not None and n_rows < _get_hot_key_threshold(df):
        return HotKeys()
    fraction = min(100 / _get_hot_key_threshold(df), 1.0)
    counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return find_hot_keys_by_size(counts, keys, col("count") / fraction)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    inclusive: bool = True,
    hot: HotKeys | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add running aggregates per key, or over the whole table if there are no keys.

    Rows with hot keys are range-partitioned evenly by `order_by`, which should therefore have no
    ties. Each range is aggregated to one row, and the running aggregate of those rows seeds a
    window that spans a single range.

    Args:
        df: Input rows. They are read more than once, so stage them first if they are expensive to compute.
        inclusive: Whether the window frame includes the current row or only preceding rows.
        hot: Precomputed hot keys, if available.
        measures: The aggregates to add, by output column name.
    """
    input_df = df.withColumns({name: value for name, (_, value) in measures.items()})
    frame_end = 0 if inclusive else -1
    if not keys:
        return _running_aggregates_by_range(
            input_df, keys, order_by, frame_end, measures
        )
    hot = estimate_hot_keys(df, keys) if hot is None else hot
    window = Window.partitionBy(*keys).orderBy(*order_by)
    non_hot_df = _apply_window_aggregates(
        input_df.filter(~hot.contain(*keys)), window, frame_end, measures
    )
    if not hot:
        return non_hot_df
    hot_df = _running_aggregates_by_range(
        input_df.filter(hot.contain(*keys)), keys, order_by, frame_end, measures
    )
    return non_hot_df.unionByName(hot_df)


def _running_aggregates_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    frame_end: int,
    measures: Mapping[str, Measure],
) -> DataFrame:
    num_partitions = min(
        4 * df.count() // _get_hot_key_threshold(df) + 1, get_fan_out(df)
    )
    # Spark resamples range boundaries for each job; staging ensures both consumers see the same partitions.
    partitioned = df.repartitionByRange(num_partitions, *keys, *order_by)
    partitioned = stage(partitioned.withColumn("_range", spark_partition_id()))
    totals = partitioned.groupBy(*keys, "_range").agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items())
    )
    seeds = _apply_window_aggregates(
        totals, Window.partitionBy(*keys).orderBy("_range"), -1, measures
    )
    seeded = partitioned.withColumn("_own", lit(True)).unionByName(
        seeds, allowMissingColumns=True
    )
    seeded = seeded.repartition(num_partitions, *keys, "_range")
    window = Window.partitionBy(*keys, "_range").orderBy(
        asc_nulls_first("_own"), *order_by
    )
    return (
        _apply_window_aggregates(seeded, window, frame_end, measures)
        .filter("_own")
        .drop("_own", "_range")
    )


def _apply_window_aggregates(
    df: DataFrame, window: WindowSpec, frame_end: int, measures: Mapping[str, Measure]
) -> DataFrame:
    frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return df.withColumns(
        {name: agg_func(name).over(frame) for name, (agg_func, _) in measures.items()}
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Join to a table with one row per key, salting hot keys to spread their rows across partitions."""
    if not hot:
        return df.join(lookup_df, list(keys), how)
    num_salts = when(hot.contain(*keys), get_fan_out(df)).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), num_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key. Any key, including a hot one, may be missing from it.

    The lookup table is staged, so Spark broadcasts it only if its actual size is small enough.
    """
    return salted_join(df, stage(lookup_df), keys, estimate_hot_keys(df, keys), how)


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group, detecting hot keys from the per-group row counts in `size_col`.

    Unlike `lookup_join`, this reads `df` only once, but `groups` must contain every large group.
    """
    groups = stage(groups)
    return salted_join(
        df, groups, keys, find_hot_keys_by_size(groups, keys, col(size_col)), how
    )
