"""Queries that replay a full table through each streaming job in micro-batches, with a restart midway."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, octet_length, pmod

from scanlane.functions.times import HOUR_US, period_index
from scanlane.operators.codec import decode_messages
from scanlane.operators.outcomes import sender_event_id
from scanlane.operators.retries import MAX_ATTEMPTS
from scanlane.operators.steps import make_rule_step
from scanlane.plans.increments import run_increment
from scanlane.plans.upkeep import create_ledger
from scanlane.plans.worker import run_worker
from scanlane.queries.dataset import load, create_temp_output
from scanlane.reports.worker import summarize_batches
from scanlane.schemas import RECORD_FIELDS
from scanlane.sources.scratch import create_scratch_folder
from scanlane.sources.warehouse import Warehouse
from scanlane.streaming import deadlines, monitors
from scanlane.streaming.intake import start_intake
from scanlane.streaming.replay import (
    ReplaySource,
    caught_up,
    replay_remaining_batches,
    replay_with_restart,
    stop_after_first_batch,
)
from scanlane.streaming.subscriptions import get_inbox_table, start_subscription
from scanlane.streaming.worker import start_live_worker, start_replay_worker


def ingest_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming intake and return the topic, which holds one message per valid request."""
    source = ReplaySource.scattered(load(spark, data_dir, "requests"))
    output_dir = create_temp_output(spark)
    replay_with_restart(partial(start_intake, spark, source.path, output_dir), source)
    messages = decode_messages(Warehouse(spark, output_dir).topic.read())
    return messages.select("request_id", "message_id", *RECORD_FIELDS)


def ingest_to_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run intake and the live worker concurrently, connected only by the topic, and return the store.

    Each query is restarted once, and intake ingests a batch while the worker is stopped.
    """
    source = ReplaySource.scattered(load(spark, data_dir, "requests"))
    output_dir = create_temp_output(spark)
    warehouse = Warehouse(spark, output_dir)
    start_worker = partial(
        start_live_worker, spark, warehouse.topic.path, output_dir, store=True
    )
    for restarted in (False, True):
        source.release()
        with caught_up(start_intake(spark, source.path, output_dir)) as intake_query:
            with caught_up(start_worker(follow_commits=True)) as worker_query:
                if restarted:
                    replay_remaining_batches(intake_query, source)
                    worker_query.processAllAvailable()
    return warehouse.store.read().select(
        "request_id", "event_id", "processed_at", *RECORD_FIELDS
    )


def consume_deliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded deliveries through the streaming worker and return its outcomes."""
    source = ReplaySource.in_time_order(
        load(spark, data_dir, "deliveries"), "delivered_at"
    )
    output_dir = create_temp_output(spark)
    replay_with_restart(
        partial(start_replay_worker, spark, source.path, output_dir), source
    )
    outcomes = Warehouse(spark, output_dir).outcomes.read()
    return outcomes.select("message_id", "attempt", sender_event_id(), "outcome", "ack")


def consume_topic_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the worker on processing time and count total and processed deliveries per sender event ID."""
    source = ReplaySource.scattered(load(spark, data_dir, "messages"))
    output_dir = create_temp_output(spark)
    replay_with_restart(
        partial(start_live_worker, spark, source.path, output_dir, retry=False), source
    )
    outcomes = Warehouse(spark, output_dir).outcomes.read()
    return outcomes.groupBy(sender_event_id()).agg(
        count("*").alias("deliveries"),
        count_if(col("outcome") == "processed").alias("processed"),
    )


def expire_marks_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch stats showing that the live worker's one-day TTL keeps the ledger size bounded.

    A simulated clock advances 16 hours per batch, so the run spans several days without waiting.
    """
    source = ReplaySource.in_time_order(
        load(spark, data_dir, "messages"), "published_at", batches=4
    )
    output_dir = create_temp_output(spark)
    started_at = datetime.now(timezone.utc)

    def simulated_clock(batch_id: int) -> datetime:
        return started_at + timedelta(hours=16 * batch_id)

    warehouse = Warehouse(spark, output_dir)
    ledger_sizes = []
    start_worker = partial(
        start_live_worker,
        spark,
        source.path,
        output_dir,
        retry=False,
        clock=simulated_clock,
    )
    replay_with_restart(
        start_worker,
        source,
        after_batch=lambda: ledger_sizes.append(warehouse.ledger().read().count()),
    )
    return summarize_batches(warehouse.outcomes.read(), ledger_sizes)


def consume_live_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live worker with retries on weekly batches and return each message's final outcome.

    The processing step succeeds for CT and US on the first attempt and for MRI from the second attempt,
    and fails for anything else. The worker is stopped after the first week, with retries still pending.
    """
    failure_condition = (
        "modality not in ('CT', 'US') and not (modality == 'MRI' and attempt >= 2)"
    )
    step = make_rule_step(
        lambda batch: batch.eval(failure_condition), "modality not handled"
    )
    weekly_source = ReplaySource.by_week(
        load(spark, data_dir, "messages").distinct(), "published_at"
    )
    warehouse = Warehouse(spark, create_temp_output(spark))
    options = {
        "step": step,
        "max_attempts": MAX_ATTEMPTS,
        "follow_commits": True,
        "max_files": 1,
    }
    start_worker = partial(
        start_live_worker, spark, warehouse.topic.path, warehouse.root, **options
    )
    weekly_source.publish(warehouse.topic)
    stop_after_first_batch(start_worker(interval="3650 days"))
    while weekly_source.pending:
        weekly_source.publish(warehouse.topic)
    start_worker(drain=True).awaitTermination()
    last_attempts = warehouse.outcomes.read().filter(
        col("ack") | (col("attempt") == MAX_ATTEMPTS)
    )
    return last_attempts.selectExpr(
        "message_id", "attempt as attempts", "outcome", "not ack as dead_letter"
    )


def consume_shared_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch, incremental and streaming workers in sequence on a shared ledger and return the outcomes.

    Deliveries are assigned round-robin by hour of day, so each worker receives data that is weeks late.
    """
    run_no = (
        (1 + pmod(period_index("delivered_at", HOUR_US), 3)).cast("int").alias("run_no")
    )
    partitions_dir = create_scratch_folder(spark, "shares")
    output_dir = create_temp_output(spark)
    load(spark, data_dir, "deliveries").select("*", run_no).write.partitionBy(
        "run_no"
    ).parquet(partitions_dir.path)
    batch_path, incremental_path, stream_path = (
        (partitions_dir / f"run_no={number}").create().path for number in (1, 2, 3)
    )
    ledger_path = create_ledger(spark, create_temp_output(spark)).folder.path
    run_worker(spark, batch_path, output_dir, ledger=ledger_path)
    run_increment(
        spark, incremental_path, output_dir, datetime(9999, 1, 1), ledger=ledger_path
    )
    start_replay_worker(
        spark, stream_path, output_dir, ledger=ledger_path, drain=True
    ).awaitTermination()
    outcomes = Warehouse(spark, output_dir).outcomes.read()
    return outcomes.select(
        "message_id", "attempt", run_no, sender_event_id(), "outcome", "ack"
    )


def fan_out_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two consumers of the topic in sequence and return the messages each one received."""
    source = ReplaySource.scattered(load(spark, data_dir, "messages"))
    warehouse = Warehouse(spark, create_temp_output(spark))
    poll = partial(
        start_subscription,
        spark,
        warehouse.topic.path,
        warehouse.root,
        drain=True,
        max_commits=1,
    )
    source.publish(warehouse.topic)
    poll("store").awaitTermination()
    while source.pending:
        source.publish(warehouse.topic)
    for name in ("store", "archive"):
        poll(name).awaitTermination()
    inbox_dfs = (
        get_inbox_table(warehouse, name).read().withColumn("consumer", lit(name))
        for name in ("store", "archive")
    )
    data_bytes = octet_length("data").cast("bigint").alias("data_bytes")
    return (
        reduce(DataFrame.unionByName, inbox_dfs)
        .groupBy("consumer", "message_id", "published_at", data_bytes)
        .agg(count("*").alias("copies"))
    )


def stream_intake_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming hourly counts of accepted and rejected requests, updated as late data arrives."""
    source = ReplaySource.scattered(load(spark, data_dir, "requests"))
    output_dir = create_temp_output(spark)
    replay_with_restart(
        partial(monitors.start_intake_rates, spark, source.path, output_dir), source
    )
    return Warehouse(spark, output_dir).versioned("intake_rates").read()


def stream_redelivery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect retry storms: one-hour sliding windows in which over 25% of deliveries are redeliveries."""
    source = ReplaySource.scattered(load(spark, data_dir, "deliveries"))
    output_dir = create_temp_output(spark)
    replay_with_restart(
        partial(monitors.start_redelivery_alerts, spark, source.path, output_dir),
        source,
    )
    return Warehouse(spark, output_dir).versioned("redelivery_alerts").read()


def stream_patient_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's most recently processed record, maintained incrementally from a stream."""
    source = ReplaySource.scattered(load(spark, data_dir, "imaging_records"))
    output_dir = create_temp_output(spark)
    replay_with_restart(
        partial(monitors.start_patient_latest, spark, source.path, output_dir), source
    )
    return monitors.get_patient_table(Warehouse(spark, output_dir)).read()


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's activity sessions, maintained incrementally from a stream."""
    source = ReplaySource.scattered(load(spark, data_dir, "imaging_records"))
    output_dir = create_temp_output(spark)
    replay_with_restart(
        partial(monitors.start_device_sessions, spark, source.path, output_dir), source
    )
    return monitors.get_session_table(Warehouse(spark, output_dir)).read()


def stream_delivery_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages not delivered within ten minutes, flushing both streams with a final heartbeat."""
    message_source = ReplaySource.in_time_order(
        load(spark, data_dir, "messages"), "published_at"
    )
    delivery_source = ReplaySource.in_time_order(
        load(spark, data_dir, "deliveries"), "delivered_at"
    )
    output_dir = create_temp_output(spark)
    start_monitor = partial(
        deadlines.start_deadline_watch,
        spark,
        message_source.path,
        delivery_source.path,
        output_dir,
    )
    send_final_heartbeat = partial(
        deadlines.send_heartbeat, spark, output_dir, datetime(9999, 1, 1)
    )
    replay_with_restart(
        start_monitor, message_source, delivery_source, finish=send_final_heartbeat
    )
    return deadlines.get_active_alerts(Warehouse(spark, output_dir))
