"""Resilience drills that run the jobs under outages, persistent failures, concurrent workers and a growing history."""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce
from itertools import count
from threading import Barrier

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    lit,
    max_by,
    octet_length,
    pmod,
    size,
    unix_micros,
)

from scanlane.functions.times import (
    HOUR_US,
    SECOND_US,
    from_micros,
    period_index,
    get_time_range,
    utc_day,
)
from scanlane.operators.outcomes import sender_event_id
from scanlane.operators.receipts import get_current_receipts
from scanlane.operators.steps import make_rule_step
from scanlane.plans import upkeep
from scanlane.plans.intake import run_intake
from scanlane.plans.worker import Worker
from scanlane.queries.dataset import load, get_input_path, create_temp_output
from scanlane.schemas import MESSAGES, TTL_SECONDS
from scanlane.session import run_concurrently
from scanlane.sources.ledger import Ledger
from scanlane.sources.scratch import stage
from scanlane.sources.tables import read_table
from scanlane.sources.warehouse import Warehouse
from scanlane.streaming.intake import start_intake
from scanlane.streaming.replay import ReplaySource, caught_up, replay_remaining_batches
from scanlane.streaming.retries import RetryQueue
from scanlane.streaming.subscriptions import get_inbox_table, start_subscription
from scanlane.streaming.worker import start_live_worker, start_replay_worker


def ingest_through_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run intake in weekly batches with the topic down every other week, rerun it, and return the receipts after each run.

    `copies` is the number of messages in the topic for a request after that run.
    """
    weekly_source = ReplaySource.by_week(
        load(spark, data_dir, "requests"), "received_at"
    )
    write_counter = count(1)
    warehouse = Warehouse(spark, create_temp_output(spark))

    def flaky_publish(messages: DataFrame, **options) -> None:
        if next(write_counter) % 2 == 0:
            raise OSError("the topic is down for a drill")
        warehouse.topic.append(messages, **options)

    def read_receipts(run_no: int) -> DataFrame:
        message_counts = (
            warehouse.topic.read()
            .groupBy("request_id")
            .agg(F.count("*").alias("copies"))
        )
        receipts = (
            get_current_receipts(warehouse.receipts.read())
            .join(message_counts, "request_id", "left")
            .fillna({"copies": 0})
        )
        return receipts.select(
            lit(run_no).alias("run_no"),
            "request_id",
            "status",
            "message_id",
            "message",
            "copies",
        )

    with caught_up(
        start_intake(
            spark, weekly_source.path, warehouse.root, audit=True, publish=flaky_publish
        )
    ) as query:
        replay_remaining_batches(query, weekly_source)
    after_outages = stage(read_receipts(1))
    run_intake(spark, get_input_path(data_dir, "requests"), warehouse.root, audit=True)
    return after_outages.unionByName(read_receipts(2))


def consume_until_acknowledged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live worker in daily batches with unlimited retries, and return each message's status after the last day.

    Each batch uses its latest message's timestamp as the clock, and the backoff doubles from one hour. The step
    fails on MRI records through their sixth attempt. The worker is restarted halfway, while retries are pending.
    """
    messages = load(spark, data_dir, "messages")
    warehouse = Warehouse(spark, create_temp_output(spark))
    daily_source = ReplaySource.by_day(messages.distinct(), "published_at")
    latest_per_day = messages.groupBy(utc_day("published_at")).agg(
        F.max(unix_micros("published_at")).alias("us")
    )
    batch_times = sorted(
        from_micros(row.us) for row in latest_per_day.select("us").collect()
    ) or [from_micros(0)]
    options = {
        "step": make_rule_step(
            lambda records: (records["modality"] == "MRI") & (records["attempt"] <= 6),
            "the MRI reader is down",
        ),
        "first_wait_seconds": 3600,
        "longest_wait_seconds": float("inf"),
        "clock": lambda batch_id: batch_times[batch_id],
    }
    start_worker = partial(
        start_live_worker, spark, warehouse.topic.path, warehouse.root, **options
    )
    for remaining_days in (len(daily_source.pending) // 2, 0):
        while len(daily_source.pending) > remaining_days:
            daily_source.publish(warehouse.topic)
        start_worker(follow_commits=True, max_files=1, drain=True).awaitTermination()
    last_attempt_aggs = [
        F.max("attempt").alias("attempts"),
        max_by("outcome", "attempt").alias("outcome"),
    ]
    pending_retries = (
        RetryQueue(warehouse).read().select("message_id", "due_at").hint("merge")
    )
    return (
        warehouse.outcomes.read()
        .groupBy("message_id")
        .agg(*last_attempt_aggs)
        .join(pending_retries, "message_id", "left")
    )


def consume_concurrently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two workers concurrently on one ledger, and count deliveries, workers and successes per sender event id.

    One worker gets the even minutes and the other the odd. Both read the ledger before either commits a mark,
    which forces a commit conflict on the ids they share. The TTL exceeds the table's time range, so no mark expires.
    """
    deliveries = load(spark, data_dir, "deliveries")
    warehouse = Warehouse(spark, create_temp_output(spark))
    first_us, last_us = get_time_range(deliveries, "delivered_at") or (0, 0)
    ttl_seconds = (last_us - first_us) // SECOND_US + TTL_SECONDS
    barrier = Barrier(2)
    ledger_path = upkeep.create_ledger(spark, create_temp_output(spark)).folder.path

    def consume_shard(worker_no: int) -> None:
        ledger = _RacingLedger(spark, ledger_path, barrier)
        shard = deliveries.filter(
            pmod(period_index("delivered_at", 60 * SECOND_US), 2) == worker_no - 1
        )
        try:
            Worker(
                warehouse, ledger, ttl_seconds=ttl_seconds, name=f"worker-{worker_no}"
            ).consume(shard)
        except Exception:
            barrier.abort()
            raise

    run_concurrently(spark, partial(consume_shard, 1), partial(consume_shard, 2))
    return (
        warehouse.outcomes.read()
        .groupBy(sender_event_id())
        .agg(
            F.count("*").alias("deliveries"),
            size(collect_set("worker")).alias("workers"),
            count_if(col("outcome") == "processed").alias("processed"),
        )
    )


def release_shared_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a ledger while a backfill lags two weeks behind the live worker, and again after it deregisters.

    Returns the marks retained after each pass, and the time through which that pass released the others.
    """
    marks = load(spark, data_dir, "ledger")
    ledger_path = create_temp_output(spark)
    daily_source = ReplaySource.by_day(marks.distinct(), "processed_at")
    ledger = upkeep.create_ledger(spark, ledger_path)
    with ledger.turn():
        while daily_source.pending:
            ledger.add(daily_source.take(), after_us=None)
    now = from_micros((get_time_range(marks, "processed_at") or (0, 0))[1])
    upkeep.register_worker(spark, ledger_path, "live", now)
    upkeep.register_worker(spark, ledger_path, "backfill", now - timedelta(weeks=2))

    def compact_and_snapshot(pass_no: int) -> DataFrame:
        released_through = (
            lit(upkeep.compact_ledger(spark, ledger_path))
            .cast("timestamp")
            .alias("released_through")
        )
        return stage(
            ledger.read().select(
                lit(pass_no).alias("pass_no"), *marks.columns, released_through
            )
        )

    with_backfill = compact_and_snapshot(1)
    upkeep.sign_off_worker(spark, ledger_path, "backfill")
    return with_backfill.unionByName(compact_and_snapshot(2))


def consume_after_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a worker on weeks of late deliveries after the ledger has released the marks that block them.

    `punctual` consumes the even UTC hours, and the ledger is compacted to its last day. Then `latecomer` consumes
    the odd hours. Each distinct delivery gets the same outcome as if no mark had been released.
    """
    deliveries = load(spark, data_dir, "deliveries")
    warehouse = Warehouse(spark, create_temp_output(spark))
    ledger = upkeep.create_ledger(spark, create_temp_output(spark))
    is_late = pmod(period_index("delivered_at", HOUR_US), 2) == 1
    Worker(warehouse, ledger, name="punctual").consume(deliveries.filter(~is_late))
    upkeep.compact_ledger(spark, ledger.folder.path)
    Worker(warehouse, ledger, name="latecomer").consume(deliveries.filter(is_late))
    return warehouse.outcomes.read().select(
        "message_id", "attempt", "worker", sender_event_id(), "outcome", "ack"
    )


def subscribe_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one day per commit while two subscriptions poll and trim the topic, and return statistics for each poll.

    `store` polls after every 5th commit, `archive` after every 12th, and both after the last.
    """
    daily_source = ReplaySource.by_day(
        load(spark, data_dir, "messages"), "published_at"
    )
    poll_intervals = {"store": 5, "archive": 12}
    warehouse = Warehouse(spark, create_temp_output(spark))
    poll_stats = []
    topic = warehouse.topic

    def poll(name: str) -> DataFrame:
        from_offset = topic.offsets()[name]
        start_subscription(
            spark, topic.path, warehouse.root, name, trim=True, drain=True
        ).awaitTermination()
        offsets = {"from_offset": from_offset, "to_offset": topic.offsets()[name]}
        return read_table(
            spark,
            f"{get_inbox_table(warehouse, name).path}/after={from_offset}",
            MESSAGES,
        ).agg(
            lit(name).alias("subscription"),
            *(
                lit(offset).cast("bigint").alias(column)
                for column, offset in offsets.items()
            ),
            F.count("*").alias("received"),
            F.sum(octet_length("data")).alias("data_bytes"),
            F.min("published_at").alias("first_published_at"),
            F.max("published_at").alias("last_published_at"),
            lit(topic.read().count()).cast("bigint").alias("retained"),
        )

    for name in poll_intervals:
        topic.subscribe(name)
    while daily_source.pending:
        daily_source.publish(topic)
        poll_stats += [
            poll(name)
            for name, interval in poll_intervals.items()
            if topic.last_offset() % interval == 0 or not daily_source.pending
        ]
    return reduce(DataFrame.unionByName, poll_stats).filter("received > 0")


def audit_worker_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay deliveries in weekly batches, restarting the worker after the second, and return its batch audit rows."""
    weekly_source = ReplaySource.by_week(
        load(spark, data_dir, "deliveries"), "delivered_at"
    )
    output = create_temp_output(spark)
    start_worker = partial(
        start_replay_worker, spark, weekly_source.path, output, audit_batches=True
    )
    with caught_up(start_worker()) as query:
        for _ in range(2):
            weekly_source.release()
            query.processAllAvailable()
    with caught_up(start_worker()) as query:
        replay_remaining_batches(query, weekly_source)
    return (
        Warehouse(spark, output)
        .batch_audit.read()
        .filter("deliveries > 0")
        .drop("worker", "step_failed")
    )


class _RacingLedger(Ledger):
    """A ledger that blocks a worker's first commit on a barrier until the other workers have classified their deliveries."""

    def __init__(self, spark: SparkSession, path: str, start_line: Barrier):
        super().__init__(spark, path)
        self._start_lines = [start_line]

    def add(self, *args, **kwargs) -> None:
        if self._start_lines:
            self._start_lines.pop().wait()
        super().add(*args, **kwargs)
