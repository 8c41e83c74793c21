"""Approximate metrics from mergeable sketches, for cases where exact results need too large a shuffle."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from scanlane.functions.rules import has_value, is_known_modality
from scanlane.functions.times import micros_between, utc_day
from scanlane.operators.codec import decode_sender_ids
from scanlane.operators.membership import probe_bloom_filter
from scanlane.operators.skew import get_fan_out
from scanlane.reports.topic import get_first_delivery_times

# 2^15 registers: at most 32 KB per sketch, with a standard error of 0.6%.
_HLL_LOG_REGISTERS = 15
# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def build_patient_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of patient IDs per UTC processing day and modality."""
    return (
        records.filter(has_value("patient_id") & is_known_modality())
        .groupBy(utc_day("processed_at").alias("processed_day"), "modality")
        .agg(hll_sketch_agg("patient_id", _HLL_LOG_REGISTERS).alias("sketch"))
    )


def estimate_patients_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct `patients` per modality over an inclusive date range."""
    return (
        sketches.filter(col("processed_day").between(first_day, last_day))
        .groupBy("modality")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"))
    )


def estimate_active_patients(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 30-day distinct patient counts per day and modality."""
    daily_estimate = when(col("days_on") == 0, hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("days_on", explode(sequence(lit(0), lit(29))))
        .groupBy(
            date_add("processed_day", "days_on").alias("processed_day"), "modality"
        )
        .agg(
            F.max(daily_estimate).alias("patients_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patients_30d"),
        )
        .filter("patients_day is not null")
    )


def estimate_delivery_latency(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Estimate percentiles of the latency from publish to first delivery, per publish day."""
    percentiles = (50, 95, 99)
    latency = micros_between("published_at", "delivered_at")
    estimates = percentile_approx(
        latency, [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        get_first_delivery_times(messages, deliveries)
        .groupBy(utc_day("published_at").alias("published_day"))
        .agg(
            count("*").alias("messages"),
            count("delivered_at").alias("delivered"),
            *(
                estimates[index].alias(f"p{percentile}_us")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_hot_event_ids(deliveries: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the sender event IDs that account for at least `min_share` of the rows with an ID.

    IDs slightly below the threshold may be included, but none below half of it.

    A single pass builds a frequent-items sketch per task. Only the sketches are shuffled, and they
    are merged in two stages. The count error is less than `min_share` / 6 of the rows.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        decode_sender_ids(deliveries)
        .filter("event_id is not null")
        .withColumn("part", spark_partition_id() % get_fan_out(deliveries))
        .groupBy("part")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(event_id, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so empty input yields no rows; a global merge of zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    return (
        merged_sketch.selectExpr(
            "total_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(col("count") >= 0.75 * min_share * col("total_rows"))
        .selectExpr("item as event_id", "count as estimated_rows", "total_rows")
    )


def flag_possibly_stored_ids(
    messages: DataFrame, stored_ids_filter: DataFrame
) -> DataFrame:
    """Count messages per sender event ID and flag IDs that may be in the Bloom filter `stored_ids_filter`."""
    message_counts = (
        decode_sender_ids(messages)
        .filter("event_id is not null")
        .groupBy("event_id")
        .agg(count_distinct("message_id").alias("messages"))
    )
    return probe_bloom_filter(
        message_counts, "event_id", stored_ids_filter, "maybe_stored"
    )
