"""Exact percentiles per group, without sorting a whole group in a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log1p, signum, when

from scanlane.functions.joins import null_safe_join

# Values that differ by about 0.1% fall into different bins.
_BINS_PER_LOG_UNIT = 1024


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per group: the smallest value with at least p% of the values at or below it.

    A log-scale histogram locates the bin that contains each target rank, and only the distinct
    values in those bins are sorted. Nulls are ignored, groups with only nulls are omitted, and
    `observations` is each group's non-null count.
    """
    numeric_value = col(value_column).cast("double")
    bin_index = signum(numeric_value) * floor(
        log1p(F.abs(numeric_value)) * _BINS_PER_LOG_UNIT
    )
    value_counts = (
        df.groupBy(*keys, value_column)
        .agg(count(value_column).alias("n"))
        .withColumn("bin", bin_index)
    )

    def reaches_percentile(rank: Column, percentile: int) -> Column:
        return rank * 100 >= col("observations") * percentile

    group_window = Window.partitionBy(*keys)
    histogram = (
        value_counts.groupBy(*keys, "bin")
        .agg(F.sum("n").alias("in_bin"))
        .withColumn("observations", F.sum("in_bin").over(group_window))
        .withColumn(
            "below", F.sum("in_bin").over(group_window.orderBy("bin")) - col("in_bin")
        )
    )
    count_below = col("below")
    is_target_bin = lit(False)
    for percentile in percentiles.values():
        is_target_bin |= ~reaches_percentile(
            count_below, percentile
        ) & reaches_percentile(count_below + col("in_bin"), percentile)

    ranked = null_safe_join(
        value_counts, histogram.filter(is_target_bin), [*keys, "bin"]
    ).withColumn(
        "rank",
        count_below
        + F.sum("n").over(Window.partitionBy(*keys, "bin").orderBy(value_column)),
    )
    return ranked.groupBy(*keys, "observations").agg(
        *(
            F.min(
                when(reaches_percentile(col("rank"), percentile), col(value_column))
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
