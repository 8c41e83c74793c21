"""Alerts for messages that missed their delivery deadline, computed from the topic and delivery streams.

No Spark watermark is used. Timestamps from both streams are stored in tables partitioned by day. A message
is evaluated once delivery event time passes its deadline, or on arrival if it already has. Each micro-batch
reads only the partitions it needs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from scanlane.functions.times import (
    EARLIEST_US,
    SECOND_US,
    timestamp_literal,
    micros_between,
    add_seconds,
    to_micros,
)
from scanlane.schemas import DELIVERIES, MESSAGES, TableSpec
from scanlane.session import run_concurrently
from scanlane.sources.scratch import stage
from scanlane.sources.tables import Table, read_table, stream_table
from scanlane.sources.versions import VersionedTable
from scanlane.sources.warehouse import Warehouse
from scanlane.streaming.runner import create_batch_writer, start

DEADLINE_SECONDS = 600

HEARTBEATS = TableSpec({"at": "timestamp"}, key=("at",))
PUBLISHING_TIMES = TableSpec(
    {"message_id": "string", "published_at": "timestamp"},
    ("message_id",),
    "published_at",
    "published_day",
)
DELIVERY_TIMES = TableSpec(
    {"message_id": "string", "delivered_at": "timestamp"},
    ("message_id", "delivered_at"),
    "delivered_at",
    "delivered_day",
)
DEADLINE_ALERTS = TableSpec(
    {**PUBLISHING_TIMES.columns, "deadline": "timestamp"},
    ("message_id",),
    "published_at",
    "published_day",
)
WITHDRAWALS = TableSpec(
    {**PUBLISHING_TIMES.columns, "delivered_at": "timestamp"},
    ("message_id",),
    "published_at",
    "published_day",
)


def get_alert_table(warehouse: Warehouse) -> Table:
    """Return the table of messages that had no on-time delivery when they were evaluated."""
    return warehouse.table("deadline_alerts", DEADLINE_ALERTS)


def get_withdrawal_table(warehouse: Warehouse) -> Table:
    """Return the table of alerts withdrawn by a late-arriving record of an on-time delivery, with its timestamp."""
    return warehouse.table("withdrawn_alerts", WITHDRAWALS)


def get_active_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the alerts that have not been withdrawn. The result is independent of arrival order."""
    alerts_df = get_alert_table(warehouse).read().select(*DEADLINE_ALERTS.columns)
    return alerts_df.join(
        get_withdrawal_table(warehouse).read(), "message_id", "left_anti"
    )


def send_heartbeat(spark: SparkSession, output: str, until: datetime) -> Warehouse:
    """Notify the deadline monitor that all deliveries up to a given time have arrived.

    The monitor otherwise advances only with delivery event time. A heartbeat flushes the alerts that
    an idle or finished stream would leave pending.

    Args:
        output: Root output folder of the monitor.
        until: Time up to which deliveries are complete; treated as UTC if it has no time zone.
    """
    warehouse = Warehouse(spark, output)
    heartbeat_df = (
        spark.range(1)
        .select(timestamp_literal(to_micros(until)).alias("at"))
        .coalesce(1)
    )
    warehouse.table("heartbeats", HEARTBEATS).append(heartbeat_df, known_new=True)
    return warehouse


def start_deadline_watch(
    spark: SparkSession,
    topic: str,
    deliveries: str,
    output: str,
    *,
    deadline_seconds: int = DEADLINE_SECONDS,
    disorder_seconds: int = 60,
    drain: bool = False,
    max_files: int | None = None,
) -> StreamingQuery:
    """Write each message that misses its delivery deadline to `deadline_alerts` exactly once.

    If the record of an on-time delivery arrives after the alert, it is written to `withdrawn_alerts`.

    Args:
        topic: Folder of Parquet files with messages.
        deliveries: Folder of Parquet files with deliveries.
        output: Root folder of the output tables.
        deadline_seconds: Maximum time between publishing and an on-time delivery, in either direction.
        disorder_seconds: Allowed lateness for out-of-order deliveries. Higher values mean fewer withdrawals.
        drain: Stop after processing all available data.
        max_files: Maximum number of files per source in each micro-batch.
    """
    warehouse = Warehouse(spark, output)
    streams = (
        stream_table(spark, topic, MESSAGES, max_files).select(
            *PUBLISHING_TIMES.columns
        ),
        stream_table(spark, deliveries, DELIVERIES, max_files).select(
            *DELIVERY_TIMES.columns
        ),
        stream_table(spark, warehouse.path("heartbeats"), HEARTBEATS),
    )
    events_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), streams
    )
    horizons = warehouse.versioned("deadline_horizon")
    monitor = _DeadlineMonitor(
        warehouse, horizons, deliveries, deadline_seconds, disorder_seconds
    )
    return start(
        create_batch_writer(events_df, monitor.take_in, horizons),
        warehouse,
        "deadlines",
        drain,
    )


@dataclass(frozen=True)
class _DeadlineMonitor:
    """Evaluates deadlines. `horizons` stores each micro-batch's cutoff, before which all have been evaluated."""

    warehouse: Warehouse
    horizons: VersionedTable
    delivery_feed: str
    deadline_seconds: int
    disorder_seconds: int

    def take_in(self, batch_df: DataFrame, batch_id: int, _known_new: bool) -> None:
        warehouse = self.warehouse
        spark = self.warehouse.spark
        deadline_us = self.deadline_seconds * SECOND_US
        events_df = stage(batch_df.distinct())
        prev_horizon_df = self.horizons.read(before=batch_id)
        prev_cutoff_us = (
            EARLIEST_US if prev_horizon_df is None else prev_horizon_df.first().until_us
        )
        delivery_cutoff = (
            F.max(unix_micros("delivered_at")) - self.disorder_seconds * SECOND_US
        )
        delivery_cutoff, heartbeat_us = events_df.agg(
            delivery_cutoff, F.max(unix_micros("at"))
        ).first()
        cutoff_us = max(
            ts
            for ts in (prev_cutoff_us, delivery_cutoff, heartbeat_us)
            if ts is not None
        )

        messages_df = events_df.select(*PUBLISHING_TIMES.columns).dropna()
        deliveries_df = events_df.select(*DELIVERY_TIMES.columns).dropna()
        if heartbeat_us is not None:
            # A heartbeat covers every delivery in the source, so also read those the stream has not reached yet.
            source_df = read_table(spark, self.delivery_feed, DELIVERIES).select(
                *DELIVERY_TIMES.columns
            )
            backlog_df = source_df.filter(
                col("delivered_at")
                >= timestamp_literal(prev_cutoff_us - 2 * deadline_us)
            )
            deliveries_df = stage(deliveries_df.unionByName(backlog_df).distinct())
        publish_times = warehouse.table("publishing_times", PUBLISHING_TIMES)
        delivery_times = warehouse.table("delivery_times", DELIVERY_TIMES)
        run_concurrently(
            spark,
            partial(publish_times.append, messages_df),
            partial(delivery_times.append, deliveries_df),
            partial(
                self._withdraw,
                deliveries_df.filter(
                    col("delivered_at") < timestamp_literal(prev_cutoff_us)
                ),
            ),
        )

        due_df = publish_times.read_between(
            prev_cutoff_us - deadline_us, cutoff_us - deadline_us - 1
        )
        late_df = messages_df.filter(
            col("published_at") < timestamp_literal(prev_cutoff_us - deadline_us)
        )
        self._alert(due_df.unionByName(late_df), delivery_times)
        self.horizons.write(
            spark.range(1, numPartitions=1).selectExpr(f"{cutoff_us}L as until_us"),
            batch_id,
        )
        self.horizons.retire()

    def _alert(self, due_df: DataFrame, delivery_times: Table) -> None:
        candidates_df = delivery_times.around(
            due_df, "published_at", self.deadline_seconds
        )
        if candidates_df is not None:
            due_df = due_df.join(
                self._on_time(due_df, candidates_df), "message_id", "left_anti"
            )
        deadline = add_seconds("published_at", self.deadline_seconds)
        get_alert_table(self.warehouse).append(
            stage(due_df.withColumn("deadline", deadline))
        )

    def _withdraw(self, late_df: DataFrame) -> None:
        alerts_df = get_alert_table(self.warehouse).around(
            late_df, "delivered_at", self.deadline_seconds
        )
        if alerts_df is not None:
            get_withdrawal_table(self.warehouse).append(
                self._on_time(alerts_df, late_df)
            )

    def _on_time(self, messages_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
        """Return the earliest on-time delivery of each message that has one."""
        is_on_time = (
            F.abs(micros_between("published_at", "delivered_at"))
            <= self.deadline_seconds * SECOND_US
        )
        matched_df = deliveries_df.join(messages_df, "message_id").filter(is_on_time)
        return matched_df.groupBy("message_id", "published_at").agg(
            F.min("delivered_at").alias("delivered_at")
        )
