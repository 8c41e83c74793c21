"""Intake reports on validation failures, the devices that cause them, and undeclared request fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    desc,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
)

from scanlane.functions.json_fields import as_string, json_type, parse_members
from scanlane.functions.times import micros_between, utc_day, utc_hour
from scanlane.operators.skew import join_groups, with_running_aggregates
from scanlane.operators.validation import split_valid, validate_requests
from scanlane.schemas import MODALITIES, RECORD_FIELDS
from scanlane.sources.scratch import stage


def list_violations(requests: DataFrame) -> DataFrame:
    """Return one row per invalid field of each rejected request, numbered in field order."""
    _, rejected = split_valid(validate_requests(requests))
    exploded_errors = rejected.select(
        "request_id", posexplode_outer("errors").alias("index", "error")
    )
    return exploded_errors.select(
        "request_id", "error.*", (col("index") + 1).alias("error_no")
    )


def count_daily_rejections(requests: DataFrame) -> DataFrame:
    """Count violations per UTC day, field and error code, with their share of that day's requests."""
    error_pattern_counts = (
        validate_requests(requests)
        .groupBy(utc_day("received_at").alias("received_day"), "errors")
        .count()
        .withColumn(
            "day_total", F.sum("count").over(Window.partitionBy("received_day"))
        )
    )
    return (
        error_pattern_counts.select(
            "received_day", "count", "day_total", inline("errors")
        )
        .groupBy("received_day", "field", "code")
        .agg(
            F.sum("count").alias("violations"),
            (F.sum("count") / F.max("day_total")).alias("request_share"),
        )
    )


def count_hourly_requests(requests: DataFrame) -> DataFrame:
    """Count total, accepted (by modality) and rejected requests per UTC hour."""
    is_valid = col("valid")
    accepted_counts = (
        count_if(is_valid & (col("modality") == modality)).alias(
            f"accepted_{modality.lower()}"
        )
        for modality in MODALITIES
    )
    return (
        validate_requests(requests)
        .groupBy(utc_hour("received_at").alias("hour_start"))
        .agg(
            count("*").alias("requests"),
            *accepted_counts,
            count_if(~is_valid).alias("rejected"),
        )
    )


def build_device_scorecard(requests: DataFrame) -> DataFrame:
    """Rank devices by rejected request count. Requests without a device ID are grouped under null.

    The ranking window runs over the distinct counts only, at most sqrt(2N) rows for N requests.
    """
    is_rejected = ~col("valid")
    device_stats = stage(
        validate_requests(requests)
        .groupBy("device_id")
        .agg(
            count("*").alias("requests"),
            count_if(is_rejected).alias("rejected"),
            F.max(when(is_rejected, col("received_at"))).alias("last_rejected_at"),
        )
    )
    higher_ranked_count = F.sum("count").over(Window.orderBy(desc("rejected"))) - col(
        "count"
    )
    ranks = (
        device_stats.groupBy("rejected")
        .count()
        .withColumn("reject_rank", higher_ranked_count + 1)
    )
    return join_groups(device_stats, ranks, ["rejected"], "count").select(
        "device_id",
        "requests",
        "rejected",
        (col("rejected") / col("requests")).alias("reject_rate"),
        "last_rejected_at",
        "reject_rank",
    )


def find_resubmissions(requests: DataFrame) -> DataFrame:
    """Return valid requests that duplicate an earlier record, with the time since the previous submission."""
    accepted, _ = split_valid(validate_requests(requests))
    records = stage(accepted.select("request_id", "received_at", *RECORD_FIELDS))
    order_columns = ["received_at", "request_id"]
    history = with_running_aggregates(
        records,
        RECORD_FIELDS,
        order_columns,
        inclusive=False,
        earlier=(F.sum, lit(1)),
        first=(F.min, struct(*order_columns)),
        previous_at=(F.max, col("received_at")),
    )
    return history.filter("earlier > 0").select(
        "request_id",
        col("first.request_id").alias("first_request_id"),
        (col("earlier") + 1).alias("copy_no"),
        micros_between("previous_at", "received_at").alias("gap_us"),
    )


def profile_body_keys(requests: DataFrame) -> DataFrame:
    """Count request bodies per top-level key and JSON type, with first-seen and last-seen timestamps.

    A key that is duplicated within a body is counted once, using its last value.
    """
    keys = col("key_tokens")
    key = col("key")
    index = col("index")
    return (
        parse_members(requests, col("body"))
        .withColumn("all_differ", size(array_distinct(keys)) == size(keys))
        .select("*", posexplode(keys).alias("index", "key"))
        .filter(col("all_differ") | (array_position(keys, key) == index + 1))
        .groupBy(
            as_string(key).alias("key_name"),
            json_type(get("value_tokens", index)).alias("json_type"),
        )
        .agg(
            count("*").alias("requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("declared", col("key_name").isin(*RECORD_FIELDS))
    )
