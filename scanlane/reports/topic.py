"""Reports on whether requests are published to the topic and messages are delivered to the worker."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    size,
    struct,
    when,
)

from scanlane.functions.json_fields import (
    as_number,
    as_string,
    parse_members,
    token_column,
    decode_utf8,
)
from scanlane.functions.times import (
    HOUR_US,
    SECOND_US,
    micros_between,
    ceil_period_index,
    period_start,
    generate_full_hours,
)
from scanlane.operators.codec import parse_payloads, sender_id
from scanlane.operators.components import group_by_shared_links
from scanlane.operators.percentiles import exact_percentiles
from scanlane.operators.skew import with_running_aggregates
from scanlane.operators.validation import request_value, split_valid, validate_requests
from scanlane.schemas import RECORD_FIELDS, TTL_SECONDS
from scanlane.sources.scratch import stage


def find_discrepancies(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile requests with the topic, returning each mismatched request id and its first matching finding:

    * `orphan`: a message references a request that does not exist;
    * `unexpected`: an invalid request has a message;
    * `missing`: a valid request has no message;
    * `altered`: a payload does not exactly match the request's record;
    * `repeated`: the request has multiple messages.
    """
    request_messages = messages.filter("request_id is not null").select(
        "request_id", "message_id", "data"
    )
    payloads = parse_members(
        request_messages.distinct(), decode_utf8(col("data")), RECORD_FIELDS
    )
    content = struct(*(request_value(field).alias(field) for field in RECORD_FIELDS))
    # If the min and max payloads both equal the request's record, then all of its payloads do.
    payload_stats = (
        payloads.withColumns(
            {"content": content, "keys": size(array_distinct("key_tokens"))}
        )
        .groupBy("request_id")
        .agg(
            count("*").alias("messages"),
            F.max("keys").alias("most_keys"),
            F.min("content").alias("least"),
            F.max("content").alias("greatest"),
        )
    )
    validated_requests = validate_requests(requests).select(
        "request_id", "valid", struct(*RECORD_FIELDS).alias("record")
    )
    is_altered = expr(
        f"least != record or greatest != record or most_keys != {len(RECORD_FIELDS)}"
    )
    finding = (
        when(col("valid").isNull(), "orphan")
        .when(~col("valid"), when(col("messages") > 0, "unexpected"))
        .when(col("messages").isNull(), "missing")
        .when(is_altered, "altered")
        .when(col("messages") > 1, "repeated")
    )
    return (
        validated_requests.join(payload_stats, "request_id", "full")
        .select("request_id", finding.alias("finding"), "messages")
        .filter("finding is not null")
        .fillna({"messages": 0})
    )


def find_outages(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Find runs of consecutive valid requests that have no message, and when publishing recovered.

    Failed requests belong to the same run exactly when they share the next published request.
    """
    valid_requests, _ = split_valid(validate_requests(requests))
    published_ids = messages.select(
        "request_id", lit(True).alias("published")
    ).distinct()
    attempts = stage(
        valid_requests.select("request_id", "received_at").join(
            published_ids, "request_id", "left"
        )
    )
    sort_key = struct("received_at", "request_id")
    with_recovery_df = with_running_aggregates(
        attempts,
        [],
        [desc("received_at"), desc("request_id")],
        recovery=(F.min, when(col("published"), sort_key)),
    )
    return (
        with_recovery_df.filter("published is null")
        .groupBy("recovery")
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            count("*").alias("failed"),
        )
        .selectExpr(
            "first.request_id as first_request_id",
            "last.request_id as last_request_id",
            "first.received_at as started_at",
            "last.received_at as ended_at",
            "failed",
            "recovery.received_at as recovered_at",
        )
    )


def request_traces(
    requests: DataFrame, messages: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return each request's furthest stage, message and delivery counts, and latency to first delivery."""
    message_stats = (
        deliveries.select("message_id", "attempt", "delivered_at")
        .distinct()
        .groupBy("message_id")
        .agg(
            count("*").alias("deliveries"), F.min("delivered_at").alias("delivered_at")
        )
    )
    request_stats = (
        messages.filter("request_id is not null")
        .select("message_id", "request_id", "published_at")
        .distinct()
        .join(message_stats, "message_id", "left")
        .groupBy("request_id")
        .agg(
            count("*").alias("messages"),
            F.sum("deliveries").alias("deliveries"),
            F.min("published_at").alias("first_published_at"),
            F.min("delivered_at").alias("first_delivered_at"),
        )
    )
    furthest_stage = (
        when(col("deliveries") > 0, "delivered")
        .when(col("messages") > 0, "published")
        .otherwise("received")
    )
    return (
        requests.join(request_stats, "request_id", "left")
        .fillna({"messages": 0, "deliveries": 0})
        .select(
            "request_id",
            furthest_stage.alias("stage"),
            "messages",
            "deliveries",
            "first_published_at",
            "first_delivered_at",
            micros_between("received_at", "first_delivered_at").alias("total_us"),
        )
    )


def get_first_delivery_times(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each distinct message with its size in `bytes` and its earliest `delivered_at`, if any."""
    distinct_messages = messages.groupBy("message_id").agg(
        F.min("published_at").alias("published_at"),
        F.min(octet_length("data")).alias("bytes"),
    )
    first_deliveries = deliveries.groupBy("message_id").agg(
        F.min("delivered_at").alias("delivered_at")
    )
    return distinct_messages.join(first_deliveries, "message_id", "left")


def compute_hourly_backlog(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the backlog of undelivered messages and its oldest publish time at each hour boundary.

    Each message contributes +1 at the hour it enters the backlog and -1 at the hour it leaves,
    so the unpartitioned windows below run over only one row per hour.
    """
    max_hour_index = lit((2**63 - 1) // HOUR_US)
    wait_intervals = (
        get_first_delivery_times(messages, deliveries)
        .withColumn("starts", ceil_period_index("published_at", HOUR_US))
        .withColumn(
            "stops",
            coalesce(ceil_period_index("delivered_at", HOUR_US), max_hour_index),
        )
        .filter("starts < stops")
    )
    deltas = wait_intervals.selectExpr(
        "published_at", "bytes", "stack(2, starts, 1, stops, -1) as (hour, sign)"
    )
    report_hours = generate_full_hours(messages, "published_at").withColumn(
        "reported", lit(True)
    )
    sign = col("sign")
    hourly_deltas = (
        deltas.unionByName(report_hours, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            F.sum(sign).alias("change"),
            F.sum(sign * col("bytes")).alias("bytes_change"),
            F.min(when(sign < 0, col("published_at"))).alias("oldest_leaving"),
            F.max("reported").alias("reported"),
        )
    )
    cumulative_window = Window.orderBy("hour")
    later_hours_window = Window.orderBy(desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    backlog = F.sum("change").over(cumulative_window)
    hourly_backlog = hourly_deltas.select(
        period_start(col("hour"), HOUR_US).alias("at_time"),
        backlog.alias("backlog"),
        F.sum("bytes_change").over(cumulative_window).alias("backlog_bytes"),
        when(backlog > 0, F.min("oldest_leaving").over(later_hours_window)).alias(
            "oldest_published_at"
        ),
        "reported",
    )
    return hourly_backlog.filter("reported").drop("reported").fillna(0)


def compute_attempt_gaps(
    deliveries: DataFrame, ttl_seconds: int = TTL_SECONDS
) -> DataFrame:
    """Summarize retry delays per attempt number, and count those that reach or exceed the dedup TTL."""
    gap_endpoints = deliveries.selectExpr(
        "message_id",
        "stack(2, bigint(attempt), null, delivered_at, attempt + 1L, delivered_at, null)"
        " as (attempt, earlier, later)",
    )
    gaps = stage(
        gap_endpoints.groupBy("message_id", "attempt")
        .agg(micros_between(F.min("earlier"), F.min("later")).alias("gap"))
        .filter("gap is not null")
        .selectExpr("int(attempt) as attempt", "gap")
    )
    gap_stats = gaps.groupBy("attempt").agg(
        count("*").alias("pairs"),
        F.min("gap").alias("min_gap_us"),
        F.max("gap").alias("max_gap_us"),
        count_if(col("gap") >= ttl_seconds * SECOND_US).alias("beyond_ttl"),
    )
    medians = exact_percentiles(gaps, ["attempt"], "gap", {"median_gap_us": 50})
    return gap_stats.join(medians, "attempt").select(
        "attempt", "pairs", "min_gap_us", "median_gap_us", "max_gap_us", "beyond_ttl"
    )


def cluster_messages(messages: DataFrame) -> DataFrame:
    """Cluster decodable messages into connected components, linked by a shared event id or identical record."""
    field_exprs = {field: as_string(token_column(field)) for field in RECORD_FIELDS}
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    field_exprs["slice_thickness"] = (
        as_number(token_column("slice_thickness")) + 0.0
    ).cast("string")
    field_exprs["event_id"] = sender_id()
    # Length prefixes keep field boundaries unambiguous. Any null field makes the whole key null.
    record_key = concat(
        *(concat(octet_length(field), lit(":"), field) for field in RECORD_FIELDS)
    )
    decoded_df = stage(
        parse_payloads(messages)
        .filter("is_object")
        .withColumns(field_exprs)
        .select(
            col("message_id").alias("member"),
            concat(lit("id:"), "event_id").alias("by_id"),
            record_key.alias("by_record"),
        )
        .distinct()
    )
    links = decoded_df.select(
        "member", explode(array("by_id", "by_record")).alias("link")
    )
    return decoded_df.join(
        group_by_shared_links(links.dropna()), "member", "left"
    ).select(
        col("member").alias("message_id"),
        coalesce("group_id", "member").alias("cluster_id"),
        coalesce("group_size", lit(1)).alias("cluster_size"),
    )
