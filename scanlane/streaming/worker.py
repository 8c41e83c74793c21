"""Streaming worker jobs that run on processing time (live) or on the event time of recorded deliveries (replay).

Deduplication state is stored in the ledger rather than in Spark's keyed state. Keyed state would send all
deliveries of a hot key to one task and could not be shared with a batch run. There is no watermark,
so late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    current_timestamp,
    lit,
    pmod,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from scanlane.functions.times import timestamp_literal, to_micros
from scanlane.models.scoring import Model, scoring_step
from scanlane.operators.dedup import dedup_at
from scanlane.operators.retries import Backoff
from scanlane.operators.skew import estimate_hot_keys
from scanlane.operators.steps import Step
from scanlane.plans.worker import KEYED_COUNT, Sinks, StagedBatch, Worker
from scanlane.schemas import DELIVERIES, MESSAGES, TTL_SECONDS
from scanlane.sources.commit_source import parse_offset
from scanlane.sources.progress import worker_folder_name
from scanlane.sources.scratch import stage_with_metrics
from scanlane.sources.tables import stream_marker_files, stream_table
from scanlane.sources.topic import Topic
from scanlane.sources.warehouse import Warehouse
from scanlane.streaming.retries import RetryQueue
from scanlane.streaming.runner import create_batch_writer, start, stop_when_idle

# Each micro-batch uses at most one write task, and so one output file, per this many deliveries.
_ROWS_PER_FILE = 100_000


def start_live_worker(
    spark: SparkSession,
    topic: str,
    output: str,
    *,
    ledger: str | None = None,
    name: str | None = None,
    share: str = "1/1",
    ttl_seconds: int = TTL_SECONDS,
    model: Model | None = None,
    step: Step | None = None,
    retry: bool = True,
    max_attempts: int | None = None,
    first_wait_seconds: float | None = None,
    wait_factor: float = Backoff.factor,
    longest_wait_seconds: float = Backoff.longest_seconds,
    store: bool = False,
    audit: bool = False,
    audit_batches: bool = False,
    follow_commits: bool = False,
    trim: bool = False,
    release_when_idle: bool = False,
    drain: bool = False,
    max_files: int | None = None,
    interval: str | None = None,
    clock: Callable[[int], datetime] | None = None,
) -> StreamingQuery:
    """Consume a topic on processing time. Every row is a delivery, and each attempt gets a row in `outcomes`.

    Rejected rows are retried with exponential backoff until acknowledged, even while the topic is idle. Each
    micro-batch is processed in publish order and evicts the ledger entries that have expired for all workers
    sharing the ledger. Do not change `share`, `retry`, `follow_commits` or `release_when_idle` across restarts.

    Args:
        topic: Folder of Parquet message files.
        output: Root folder for the output tables.
        ledger: A shared ledger, or a table of initial ledger entries. Defaults to `ledger` in the output folder.
        name: Worker name used in its tables, the ledger and the topic. Must be unique among concurrent workers.
        share: The shard to consume, by hash of the message ID; "2/3" is the second of three workers.
        ttl_seconds: How long further deliveries of a processed ID are treated as duplicates.
        model: Scores each record into `scores` before it is marked processed; on the command line, `module:function`.
        step: A custom processing step to use instead of a model.
        retry: Retry rejected rows. Disable this if an upstream system redelivers them.
        max_attempts: Dead-letter a row after this many failed attempts. Unlimited by default.
        first_wait_seconds: Delay before the first retry. Defaults to 10, or 0 if there is an attempt limit.
        wait_factor: Backoff multiplier applied to each subsequent delay.
        longest_wait_seconds: Maximum delay between retries.
        store: Also write the processed records to `store`.
        audit: Also write the processing steps to `audit`.
        audit_batches: Also write each batch's counts and duration to `batch_audit`.
        follow_commits: Subscribe to the commits of a topic written by intake, instead of listing its files.
        trim: When following commits, remove those that all subscriptions have consumed.
        release_when_idle: Evict expired ledger entries even when no messages arrive. Incompatible with `drain`.
        drain: Stop after processing all available data and due retries. Later retries wait for the next run.
        max_files: Maximum number of files (or commits, when following commits) per micro-batch.
        interval: Trigger interval between micro-batches, e.g. "1 minute".
        clock: Maps a batch ID to its timestamp, overriding the wall clock.
    """
    if model and step:
        raise ValueError("give a model or a step, not both")
    if release_when_idle and drain:
        raise ValueError("a job that releases marks while idle cannot drain")
    if max_attempts is not None and not retry:
        raise ValueError("an attempt limit needs retries")
    if first_wait_seconds is None:
        first_wait_seconds = Backoff.first_seconds if max_attempts is None else 0
    warehouse = Warehouse(spark, output)
    sinks = Sinks(store=store, audit=audit, batch_audit=audit_batches)
    step = scoring_step(model) if model else step
    shard_filter = _build_shard_filter(share)
    worker = Worker(
        warehouse, warehouse.ledger(ledger), sinks, ttl_seconds, step, name, kind="live"
    )
    backoff = Backoff(first_wait_seconds, wait_factor, longest_wait_seconds)
    retry_queue = RetryQueue(warehouse, backoff, max_attempts, name) if retry else None
    source = Topic(spark, topic)
    if follow_commits:
        source.subscribe(worker.identity)
        stream_df = stream_marker_files(source.manifest, "commit", max_files)
    else:
        stream_df = _to_deliveries(stream_table(spark, topic, MESSAGES, max_files))
    if retry_queue:
        stream_df = stream_df.unionByName(retry_queue.calls(), allowMissingColumns=True)
    if release_when_idle:
        stream_df = stream_df.unionByName(
            _create_heartbeat_stream(spark), allowMissingColumns=True
        )

    def get_new_deliveries(batch_df: DataFrame) -> DataFrame:
        if not follow_commits:
            return batch_df.filter("position is not null").drop("call", "now_us")
        commit_rows = batch_df.filter("commit is not null").collect()
        commit_locations = source.take(
            worker.identity, [parse_offset(row.commit) for row in commit_rows]
        )
        if trim:
            source.trim()
        return _to_deliveries(
            source.read_commits(commit_locations), placed=bool(commit_locations)
        )

    def process_batch(batch_df: DataFrame, batch_id: int, known_new: bool) -> None:
        if not (first_row := batch_df.select("now_us").first()):
            return
        now_us = to_micros(clock(batch_id)) if clock else first_row.now_us
        if release_when_idle:
            batch_df = batch_df.filter("tick is null").drop("tick")
            if batch_df.isEmpty():
                with worker.ledger.turn(worker.identity, (now_us, now_us)):
                    worker.ledger.merge_small(release=True)
                return
        _process_micro_batch(
            worker,
            retry_queue,
            get_new_deliveries(batch_df).filter(shard_filter),
            batch_id,
            now_us,
            known_new,
        )

    wall_clock_retries = retry_queue and not clock
    immediate_retries = retry_queue and not first_wait_seconds
    if wall_clock_retries:
        retry_queue.call_if_due()
    # Spark stores the batch timestamp in the checkpoint, so a replayed batch gets the same value.
    timestamped_df = stream_df.withColumn("now_us", unix_micros(current_timestamp()))
    writer = create_batch_writer(timestamped_df, process_batch)
    query = start(
        writer,
        warehouse,
        worker_folder_name("worker", name),
        drain and not immediate_retries,
        interval,
    )
    if wall_clock_retries and not drain and not immediate_retries:
        retry_queue.keep_calling(query)
    return stop_when_idle(query) if drain and immediate_retries else query


def _process_micro_batch(
    worker: Worker,
    retry_queue: RetryQueue | None,
    new_df: DataFrame,
    batch_id: int,
    now_us: int,
    known_new: bool,
) -> None:
    """Process new deliveries and due retries at a single timestamp, and enqueue rejected rows for retry."""
    outcomes_table = worker.warehouse.outcomes
    join_keys = ["position", "attempt"]
    with worker.batch(batch_id) as batch:
        input_df = (
            new_df.unionByName(
                retry_queue.due(batch_id, now_us), allowMissingColumns=True
            )
            if retry_queue
            else new_df
        )
        input_df = input_df.withColumn("delivered_at", timestamp_literal(now_us))
        # Steps may be non-deterministic, so a replayed batch keeps the outcomes it has already written.
        is_replay = (
            not known_new
            and not (
                existing_df := outcomes_table.read_between(now_us, now_us)
            ).isEmpty()
        )
        pending_df = (
            input_df.join(existing_df, join_keys, "left_anti")
            if is_replay
            else input_df
        )
        prepared_df = worker.prepare(
            pending_df, "published_at", *(["first_failed_at"] if retry_queue else [])
        )
        prepared_df, metrics = stage_with_metrics(
            prepared_df, KEYED_COUNT, "count(*) as offered"
        )
        hot_keys = estimate_hot_keys(
            prepared_df.filter("event_id is not null"), ["event_id"], metrics["keyed"]
        )
        staged = StagedBatch(prepared_df, metrics["keyed"])
        classify = worker.judging(
            staged,
            lambda ledger_df: partial(dedup_at, hot=hot_keys, held=ledger_df),
            hot_keys,
            known_new,
        )

        def classify_and_coalesce(
            ledger_df: DataFrame | None, contested_df: DataFrame | None
        ) -> DataFrame:
            return classify(ledger_df, contested_df).coalesce(
                metrics["offered"] // _ROWS_PER_FILE + 1
            )

        outcomes_df = worker.commit(
            classify_and_coalesce,
            (now_us, now_us),
            batch,
            known_new,
            unanswered=True,
            staged=staged,
        )
        if not retry_queue:
            return
        if is_replay:
            outcomes_df = input_df.join(
                outcomes_table.read_between(now_us, now_us).select(
                    *join_keys, "outcome", "ack"
                ),
                join_keys,
            )
        n_rejected = (
            batch.counts["deliveries"]
            - batch.counts["processed"]
            - batch.counts["duplicate"]
        )
        retry_queue.settle(
            outcomes_df.filter("not ack") if n_rejected or is_replay else None,
            batch_id,
            now_us,
        )


def _build_shard_filter(share: str) -> Column:
    shard_number, _, num_shards = share.partition("/")
    if not (
        shard_number.isdecimal()
        and num_shards.isdecimal()
        and 1 <= int(shard_number) <= int(num_shards)
    ):
        raise ValueError(f'a share is written like "2/3", not {share!r}')
    return pmod(xxhash64("message_id"), int(num_shards)) == int(shard_number) - 1


def _create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per second, because Spark runs no micro-batch without input."""
    return (
        spark.readStream.format("rate")
        .option("numPartitions", 1)
        .load()
        .selectExpr("value as tick")
    )


def _to_deliveries(messages_df: DataFrame, placed: bool = True) -> DataFrame:
    """Convert messages to first-attempt deliveries, adding a file `position` that distinguishes duplicate rows."""
    position = concat_ws(
        "-", F.hex(xxhash64("_metadata.file_path")), "_metadata.row_index"
    )
    return messages_df.withColumns(
        {"attempt": lit(1), "position": position if placed else lit("")}
    )


def start_replay_worker(
    spark: SparkSession,
    deliveries: str,
    output: str,
    *,
    ledger: str | None = None,
    name: str | None = None,
    ttl_seconds: int = TTL_SECONDS,
    store: bool = False,
    audit: bool = False,
    audit_batches: bool = False,
    drain: bool = False,
    max_files: int | None = None,
) -> StreamingQuery:
    """Consume recorded deliveries using `delivered_at` as event time, writing one outcome per delivery.

    If files arrive in event-time order, the outcomes match those of the batch worker. An out-of-order
    delivery is a duplicate if its ID was processed less than the TTL before or after it.

    Args:
        deliveries: Landing folder of Parquet delivery files.
        output: Root folder for the output tables.
        ledger: A shared ledger, or a table of initial ledger entries. Defaults to `ledger` in the output folder.
        name: Worker name used in its tables and the ledger. Must be unique among concurrent workers.
        ttl_seconds: How long further deliveries of a processed ID are treated as duplicates.
        store: Also write the processed records to `store`.
        audit: Also write the processing steps to `audit`.
        audit_batches: Also write each batch's counts and duration to `batch_audit`.
        drain: Stop after processing all available data.
        max_files: Maximum number of files per micro-batch.
    """
    warehouse = Warehouse(spark, output)
    sinks = Sinks(store=store, audit=audit, batch_audit=audit_batches)
    worker = Worker(
        warehouse,
        warehouse.ledger(ledger),
        sinks,
        ttl_seconds,
        name=name,
        kind="replay",
    )
    stream_df = stream_table(spark, deliveries, DELIVERIES, max_files)
    return start(
        create_batch_writer(stream_df, worker.consume),
        warehouse,
        worker_folder_name("replay_worker", name),
        drain,
    )
