"""Maintenance jobs for the ledger, the topic and versioned tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from scanlane.functions.times import (
    EARLIEST_US,
    from_micros,
    timestamp_literal,
    to_micros,
)
from scanlane.operators.dedup import dedup_ttl
from scanlane.operators.ledger import live_marks, build_new_marks
from scanlane.operators.outcomes import classify_prepared, prepare_deliveries
from scanlane.plans.publishing import Publisher
from scanlane.schemas import DELIVERIES, LEDGER, MARKS, TTL_SECONDS
from scanlane.sources.folders import Folder
from scanlane.sources.ledger import Ledger
from scanlane.sources.scratch import stage_with_metrics, staging_scope
from scanlane.sources.tables import empty_table, read_table
from scanlane.sources.topic import Topic
from scanlane.sources.warehouse import Warehouse
from scanlane.streaming.retries import RetryQueue


def create_ledger(spark: SparkSession, output: str) -> Ledger:
    """Create an empty ledger that workers can share. An existing ledger is left unchanged.

    Args:
        output: The ledger's folder.
    """
    ledger = Ledger(spark, output)
    if not ledger.versions():
        ledger.add(empty_table(spark, MARKS))
    return ledger


def compact_ledger(spark: SparkSession, output: str) -> datetime | None:
    """Compact a ledger into one version, evicting the marks that have expired for every registered worker.

    Safe to run while workers are active. Returns their earliest position; if there is none, no marks are evicted.
    The new version is committed atomically, so an interrupted run changes nothing.

    Args:
        output: The ledger's folder.
    """
    ledger = Ledger.open(spark, output)
    with ledger.turn():
        watermark_us = ledger.compact()
    return None if watermark_us == EARLIEST_US else from_micros(watermark_us)


def register_worker(
    spark: SparkSession, output: str, name: str, position: datetime
) -> None:
    """Register a worker before its first run so that the ledger retains the marks it needs.

    Args:
        output: The ledger's folder.
        name: Worker name.
        position: Time up to which it has processed deliveries; UTC if no time zone is given. The worker
            advances this itself on later runs.
    """
    Ledger.open(spark, output).register(name, to_micros(position))


def sign_off_worker(spark: SparkSession, output: str, name: str) -> None:
    """Deregister a finished or failed worker to stop retaining marks for it. It re-registers if it runs again.

    Args:
        output: The ledger's folder.
        name: Worker name, as shown by `list-workers`.
    """
    Ledger.open(spark, output).workers.sign_off(name)


def list_workers(spark: SparkSession, output: str) -> list[str]:
    """List a ledger's workers and their positions, earliest first. The first one limits which marks can be evicted.

    Args:
        output: The ledger's folder.
    """
    positions = Ledger.open(spark, output).positions()
    return [
        f"{name} {from_micros(positions[name]).isoformat()}"
        for name in sorted(positions, key=positions.get)
    ]


def list_histories(spark: SparkSession, output: str) -> list[str]:
    """List the history tables a ledger checks late deliveries against, with the number of missing parts in each.

    Args:
        output: The ledger's folder.
    """
    histories = Ledger.open(spark, output).histories
    return sorted(
        f"{history.path} kind={history.kind} worker={history.worker or '-'} lost={len(histories.lost(history))}"
        for history in histories.all()
    )


def move_history(spark: SparkSession, output: str, old: str, new: str) -> None:
    """Update a ledger's reference to a history table that has been moved. No data files are moved.

    Args:
        output: The ledger's folder.
        old: The table's previous path, as shown by `list-histories`, or any of its parent folders.
        new: The corresponding new path.
    """
    Ledger.open(spark, output).histories.move(old, new)


def forget_lost_history(spark: SparkSession, output: str) -> list[str]:
    """Remove a ledger's references to deleted history tables and day partitions, and list them.

    A late delivery whose event id was recorded as processed only in the deleted data will be reprocessed.

    Args:
        output: The ledger's folder.
    """
    return Ledger.open(spark, output).histories.forget_lost()


def snapshot_ledger(
    spark: SparkSession, output: str, as_of: datetime, *, ledger: str | None = None
) -> Warehouse:
    """Write a snapshot of `live_marks`, with one mark per event id that has an unexpired mark at a given time.

    Args:
        output: Root folder of the output table.
        as_of: Marks that expire at or before this time are excluded; UTC if no time zone is given.
        ledger: The ledger to read. Defaults to `ledger` under the output folder.
    """
    warehouse = Warehouse(spark, output)
    with (dedup_ledger := warehouse.ledger(ledger)).pinned() as versions:
        warehouse.save(
            "live_marks",
            live_marks(
                dedup_ledger.read(versions), timestamp_literal(to_micros(as_of))
            ),
        )
    return warehouse


@staging_scope()
def advance_snapshot(
    spark: SparkSession,
    deliveries: str,
    marks: str,
    output: str,
    *,
    ttl_seconds: int = TTL_SECONDS,
) -> Warehouse:
    """Write the next `live_marks` snapshot from existing marks and new deliveries, as of the last delivery.

    Args:
        deliveries: Parquet table of deliveries.
        marks: A plain or versioned table of marks, such as the previous `live_marks`. It is not modified.
        output: Root folder of the output table.
        ttl_seconds: Deduplication window for a processed event id.
    """
    warehouse = Warehouse(spark, output)
    deliveries_df = read_table(spark, deliveries, DELIVERIES)
    prepared_df, metrics = stage_with_metrics(
        prepare_deliveries(deliveries_df), "unix_micros(max(delivered_at)) as last"
    )
    candidates_df = prepared_df.filter("eligible and event_id is not null")
    with (dedup_ledger := warehouse.ledger(marks)).pinned() as versions:
        existing_marks_df = dedup_ledger.read(versions).select(*LEDGER.columns)
        classified_df = classify_prepared(
            candidates_df,
            partial(dedup_ttl, ttl_seconds=ttl_seconds, ledger=existing_marks_df),
        )
        all_marks_df = existing_marks_df.unionByName(
            build_new_marks(classified_df, ttl_seconds).select(*LEDGER.columns)
        )
        warehouse.save(
            "live_marks",
            live_marks(
                all_marks_df,
                timestamp_literal(
                    EARLIEST_US if metrics["last"] is None else metrics["last"]
                ),
            ),
        )
    return warehouse


def subscribe(spark: SparkSession, output: str, name: str) -> None:
    """Register a subscription before its first poll so that the topic retains commits for it.

    Args:
        output: Root folder containing the topic.
        name: Subscription name.
    """
    _open_topic(spark, output).subscribe(name)


def unsubscribe(spark: SparkSession, output: str, name: str) -> None:
    """Remove a subscription so that the topic stops retaining commits for it.

    Args:
        output: Root folder containing the topic.
        name: Subscription name, as shown by `list-subscriptions`.
    """
    _open_topic(spark, output).subscriptions.sign_off(name)


def list_subscriptions(spark: SparkSession, output: str) -> list[str]:
    """List the topic's subscriptions with their offsets and their lag in commits.

    Args:
        output: Root folder containing the topic.
    """
    topic = _open_topic(spark, output)
    last_offset = topic.last_offset()
    return [
        f"{name} offset={offset} behind={last_offset - offset}"
        for name, offset in topic.offsets().items()
    ]


def trim_topic(spark: SparkSession, output: str) -> None:
    """Trim the commits that all subscriptions have consumed; `list-superseded` then lists their folders.

    Args:
        output: Root folder containing the topic.
    """
    _open_topic(spark, output).trim()


def list_superseded(
    spark: SparkSession,
    output: str,
    *,
    ledger: str | None = None,
    keep_snapshots: int = 3,
) -> list[str]:
    """List the paths that no job reads any more, so that a retention policy can delete them.

    Jobs delete only what they created in the same run, so data from earlier runs must be cleaned up externally:
    old snapshots, compacted and evicted ledger versions, trimmed commits, redelivered retries and resolved intents.

    Args:
        output: Root folder of the tables.
        ledger: The ledger to inspect. Defaults to `ledger` under the output folder.
        keep_snapshots: Number of snapshots to retain per versioned table, at least one.
    """
    warehouse = Warehouse(spark, output)
    tables = map(warehouse.versioned, Folder(spark, warehouse.root).children())
    dedup_ledger = warehouse.ledger(ledger)
    snapshot_paths = [
        path for table in tables for path in table.superseded(keep_snapshots).values()
    ]
    retry_queues = RetryQueue.all_in(warehouse)
    components = (
        dedup_ledger,
        dedup_ledger.workers,
        dedup_ledger.histories,
        warehouse.topic,
        *retry_queues,
        Publisher(warehouse),
    )
    return snapshot_paths + [
        folder.path for component in components for folder in component.superseded()
    ]


def _open_topic(spark: SparkSession, output: str) -> Topic:
    return Warehouse(spark, output).topic
