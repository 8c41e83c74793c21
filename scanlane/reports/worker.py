"""Reports on worker outcomes, and on where deduplication loses data or misses duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    lag,
    lit,
    sequence,
    when,
)

from scanlane.functions.times import (
    HOUR_US,
    micros_between,
    ceil_period_index,
    period_start,
    add_seconds,
    utc_day,
    utc_hour,
    generate_full_hours,
)
from scanlane.operators.audit import audit_events
from scanlane.operators.codec import WORKER_FIELDS
from scanlane.operators.dedup import dedup_ttl
from scanlane.operators.outcomes import (
    ACKNOWLEDGED_OUTCOMES,
    REJECTED_OUTCOMES,
    classify_deliveries,
    prepare_deliveries,
    assign_outcomes,
)
from scanlane.operators.receipts import build_publish_receipts
from scanlane.operators.skew import estimate_hot_keys, with_running_aggregates
from scanlane.operators.validation import split_valid, validate_requests
from scanlane.schemas import RECORD_FIELDS, TTL_SECONDS
from scanlane.sources.scratch import stage

# A minute, an hour, six hours, a day and a week.
TTL_CHOICES = (60, 3_600, 21_600, 86_400, 604_800)


def count_hourly_outcomes(
    deliveries: DataFrame, ttl_seconds: int = TTL_SECONDS
) -> DataFrame:
    """Count distinct deliveries by outcome for each UTC hour, and compute the nack rate."""
    counts = (
        count_if(col("outcome") == name).alias(name)
        for name in ACKNOWLEDGED_OUTCOMES + REJECTED_OUTCOMES
    )
    return (
        classify_deliveries(deliveries, ttl_seconds)
        .groupBy(utc_hour("delivered_at").alias("hour_start"))
        .agg(
            count("*").alias("deliveries"),
            *counts,
            (count_if(~col("ack")) / count("*")).alias("nack_rate"),
        )
    )


def find_id_conflicts(
    deliveries: DataFrame, ttl_seconds: int = TTL_SECONDS
) -> DataFrame:
    """Find duplicates whose record differs from the one processed under the same event id."""
    keyed_deliveries = prepare_deliveries(deliveries, RECORD_FIELDS).filter(
        "event_id is not null"
    )
    holder_cols = ["message_id", "attempt", *RECORD_FIELDS]
    flagged_df = dedup_ttl(
        stage(keyed_deliveries), ttl_seconds, holder_columns=holder_cols
    )
    changed_fields = (
        when(~col(field).eqNullSafe(col(f"holder_{field}")), field)
        for field in RECORD_FIELDS
    )
    return (
        flagged_df.filter("duplicate")
        .select(
            "message_id",
            "attempt",
            "event_id",
            col("holder_message_id").alias("winner_message_id"),
            col("holder_attempt").alias("winner_attempt"),
            concat_ws(",", *changed_fields).alias("changed_fields"),
        )
        .filter("changed_fields != ''")
    )


def find_double_processed(
    deliveries: DataFrame, ttl_seconds: int = TTL_SECONDS
) -> DataFrame:
    """Find messages processed more than once because they had no event id or their dedup marker expired."""
    return (
        classify_deliveries(deliveries, ttl_seconds)
        .filter("outcome = 'processed'")
        .groupBy("message_id")
        .agg(
            count("*").alias("times_processed"),
            F.min("delivered_at").alias("first_processed_at"),
            F.max("delivered_at").alias("last_processed_at"),
            when(F.max("id_generated"), "generated_id")
            .otherwise("mark_expired")
            .alias("cause"),
        )
        .filter("times_processed > 1")
    )


def compare_ttls(
    deliveries: DataFrame, candidate_ttls: Sequence[int] = TTL_CHOICES
) -> DataFrame:
    """Count the deliveries that each candidate TTL would process, skip as duplicates and nack.

    Payloads are parsed once, and all TTLs are evaluated in a single pass.
    """
    outcomes = assign_outcomes(
        dedup_ttl(stage(prepare_deliveries(deliveries)), candidate_ttls)
    )
    ttl_col = explode(lit(list(candidate_ttls))).alias("ttl_seconds")
    all_ttls_df = deliveries.sparkSession.range(1).select(ttl_col)
    return (
        outcomes.unionByName(all_ttls_df, allowMissingColumns=True)
        .groupBy("ttl_seconds")
        .agg(
            count_if(col("outcome") == "processed").alias("processed"),
            count_if(col("outcome") == "duplicate").alias("duplicates"),
            count_if(~col("ack")).alias("nacked"),
        )
    )


def count_hourly_live_marks(
    deliveries: DataFrame, ttl_seconds: int = TTL_SECONDS
) -> DataFrame:
    """Count unexpired dedup markers for sender ids at each hour boundary, and those generated ids would add."""
    is_generated = col("id_generated")
    lifetimes = (
        classify_deliveries(deliveries, ttl_seconds)
        .filter("outcome = 'processed'")
        .groupBy(
            ceil_period_index("delivered_at", HOUR_US).alias("starts"),
            ceil_period_index(add_seconds("delivered_at", ttl_seconds), HOUR_US).alias(
                "stops"
            ),
        )
        .agg(
            count_if(~is_generated).alias("sender"),
            count_if(is_generated).alias("generated"),
        )
        .filter("starts < stops")
    )
    live_counts = (
        lifetimes.withColumn("hour", explode(sequence("starts", col("stops") - 1)))
        .groupBy("hour")
        .agg(
            F.sum("sender").alias("sender_marks"),
            F.sum("generated").alias("generated_marks"),
        )
    )
    return (
        generate_full_hours(deliveries, "delivered_at")
        .join(live_counts, "hour", "left")
        .select(
            period_start(col("hour"), HOUR_US).alias("at_time"),
            *live_counts.columns[1:],
        )
        .fillna(0)
    )


def summarize_batches(outcomes: DataFrame, ledger_sizes: Sequence[int]) -> DataFrame:
    """Summarize each streaming micro-batch: its outcomes, and the dedup markers added, evicted and retained.

    `ledger_sizes` holds the number of markers in the ledger after each batch.
    """
    is_processed = col("outcome") == "processed"
    batch_window = Window.orderBy("batch_id")
    elapsed_hours = micros_between(first("at").over(batch_window), "at") / HOUR_US
    evicted_count = (
        lag("live_marks", 1, 0).over(batch_window)
        + col("marks_set")
        - col("live_marks")
    )
    return (
        outcomes.groupBy("batch_id")
        .agg(
            F.max("delivered_at").alias("at"),
            count("outcome").alias("deliveries"),
            count_if(is_processed).alias("processed"),
            count_if(col("outcome") == "duplicate").alias("duplicates"),
            count_if(is_processed & ~col("id_generated")).alias("marks_set"),
        )
        .withColumn(
            "live_marks", lit(list(ledger_sizes))[col("batch_id")].cast("bigint")
        )
        .withColumns({"marks_released": evicted_count, "elapsed_hours": elapsed_hours})
        .drop("at")
    )


def find_overlapping_marks(ledger: DataFrame) -> DataFrame:
    """Find dedup markers set before an earlier marker for the same event id expired (`held_until`)."""
    history = with_running_aggregates(
        ledger.distinct(),
        ["event_id"],
        ["processed_at"],
        inclusive=False,
        hot=estimate_hot_keys(ledger, ["event_id"]),
        previous_at=(F.max, col("processed_at")),
        held_until=(F.max, col("expires_at")),
    )
    return history.filter("processed_at < held_until").select(
        "event_id",
        "processed_at",
        "held_until",
        micros_between("previous_at", "processed_at").alias("since_previous_us"),
    )


def count_daily_audit_actions(
    requests: DataFrame, messages: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Count intake and worker audit events by UTC day, action and level."""
    valid_requests, _ = split_valid(validate_requests(requests))
    outcomes = classify_deliveries(deliveries, keep=WORKER_FIELDS)
    audit_df = audit_events(build_publish_receipts(valid_requests, messages), outcomes)
    return audit_df.groupBy(utc_day("ts").alias("audit_day"), "action", "level").agg(
        count("*").alias("steps")
    )
