"""Queries for the batch worker, its deduplication ledger, retries and outcome reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from scanlane.functions.times import from_micros, get_time_range
from scanlane.operators.codec import decode_sender_ids
from scanlane.operators.ledger import flag_seen
from scanlane.operators.outcomes import sender_event_id
from scanlane.operators.retries import MAX_ATTEMPTS
from scanlane.plans.increments import run_increment
from scanlane.plans.upkeep import advance_snapshot
from scanlane.plans.worker import drain_topic, run_worker, triage_rejections
from scanlane.queries.dataset import load, get_input_path, create_temp_output
from scanlane.reports import worker as reports
from scanlane.schemas import RECORD_FIELDS
from scanlane.sources.scratch import stage


def consume_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the worker and return the outcome of each distinct delivery."""
    warehouse = run_worker(
        spark, get_input_path(data_dir, "deliveries"), create_temp_output(spark)
    )
    generated_id = when(col("id_generated"), col("event_id")).alias("generated_id")
    return warehouse.outcomes.read().select(
        "message_id",
        "attempt",
        "delivered_at",
        sender_event_id(),
        generated_id,
        "outcome",
        "ack",
    )


def consume_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the worker in two increments, starting from the stored ledger, and return the outcomes."""
    deliveries_path = get_input_path(data_dir, "deliveries")
    ledger_path = get_input_path(data_dir, "ledger")
    first_us, last_us = get_time_range(
        load(spark, data_dir, "deliveries"), "delivered_at"
    ) or (0, 0)
    output_dir = create_temp_output(spark)
    run_increment(
        spark,
        deliveries_path,
        output_dir,
        from_micros((first_us + last_us) // 2),
        ledger=ledger_path,
    )
    warehouse = run_increment(
        spark, deliveries_path, output_dir, from_micros(last_us + 1)
    )
    return warehouse.outcomes.read().select(
        "message_id", "attempt", sender_event_id(), "outcome", "ack"
    )


def consume_topic_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic with retries and return the outcome of each message's last attempt."""
    warehouse = drain_topic(
        spark, get_input_path(data_dir, "messages"), create_temp_output(spark)
    )
    last_attempts = warehouse.outcomes.read().filter(
        col("ack") | (col("attempt") == MAX_ATTEMPTS)
    )
    return last_attempts.selectExpr(
        "message_id",
        "attempt as attempts",
        "outcome",
        "delivered_at",
        "not ack as dead_letter",
    )


def store_processed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the worker's processed records into the day-partitioned store and return the store."""
    deliveries_path = get_input_path(data_dir, "deliveries")
    output_dir = create_temp_output(spark)
    warehouse = run_worker(
        spark, deliveries_path, output_dir, save_marks=False, outcomes=False, store=True
    )
    return warehouse.store.read().select(
        "message_id",
        "attempt",
        sender_event_id(),
        "processed_at",
        "processed_day",
        *RECORD_FIELDS,
    )


def audit_worker_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the worker and return the audit entry for each delivery."""
    deliveries_path = get_input_path(data_dir, "deliveries")
    output_dir = create_temp_output(spark)
    warehouse = run_worker(
        spark, deliveries_path, output_dir, save_marks=False, outcomes=False, audit=True
    )
    audit_columns = [
        "action",
        "level",
        "ts",
        sender_event_id(),
        "patient_id",
        "modality",
        "error",
    ]
    return warehouse.audit.read().select("message_id", "attempt", *audit_columns)


def update_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next ledger snapshot: existing and new entries, one per ID, excluding expired ones."""
    deliveries_path = get_input_path(data_dir, "deliveries")
    ledger_path = get_input_path(data_dir, "ledger")
    return (
        advance_snapshot(spark, deliveries_path, ledger_path, create_temp_output(spark))
        .versioned("live_marks")
        .read()
    )


def flag_seen_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries whose ID has an unexpired entry in the stored ledger, and include its expiry time."""
    deliveries = stage(
        decode_sender_ids(load(spark, data_dir, "deliveries")).distinct()
    )
    flagged = flag_seen(deliveries, load(spark, data_dir, "ledger"))
    return flagged.select("message_id", "attempt", "event_id", "seen", "expires_at")


def pending_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queued retry for each message that was never acknowledged."""
    warehouse = triage_rejections(
        spark, get_input_path(data_dir, "deliveries"), create_temp_output(spark)
    )
    failure_reasons = warehouse.versioned("failing_messages").read()
    return (
        warehouse.retries.read()
        .join(failure_reasons, "message_id")
        .selectExpr(
            "message_id",
            "attempt",
            "delivered_at",
            "reason as last_outcome",
            "bigint(octet_length(data)) as data_bytes",
        )
    )


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that are dead-lettered because they still fail after five attempts."""
    warehouse = triage_rejections(
        spark,
        get_input_path(data_dir, "deliveries"),
        create_temp_output(spark),
        max_attempts=MAX_ATTEMPTS,
    )
    return warehouse.dead_letters.read().drop("data")


def outcome_rates_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly delivery counts by outcome, with the worker's rejection rate."""
    return reports.count_hourly_outcomes(load(spark, data_dir, "deliveries"))


def skipped_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data lost to ID reuse: skipped duplicates whose record differs from the processed one."""
    return reports.find_id_conflicts(load(spark, data_dir, "deliveries"))


def double_processed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages processed more than once despite deduplication, with the cause."""
    return reports.find_double_processed(load(spark, data_dir, "deliveries"))


def ttl_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare what the worker would process and skip with ledger TTLs from one minute to one week."""
    return reports.compare_ttls(load(spark, data_dir, "deliveries"))


def live_marks_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unexpired ledger entries at each hour, for sender-supplied and generated IDs."""
    return reports.count_hourly_live_marks(load(spark, data_dir, "deliveries"))


def overlapping_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger entries written before the ID's previous entry expired, a sign of a race between workers."""
    return reports.find_overlapping_marks(load(spark, data_dir, "ledger"))


def audit_actions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count intake and worker audit actions per day to show where records drop out of the pipeline."""
    tables = ("request_history", "messages", "deliveries")
    return reports.count_daily_audit_actions(
        *(load(spark, data_dir, table) for table in tables)
    )
