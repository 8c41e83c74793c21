"""Helpers for starting streaming jobs: triggers, checkpoints and state store configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scanlane.session import apply_defaults
from scanlane.sources.scratch import stage, staging_scope
from scanlane.sources.tables import Table
from scanlane.sources.versions import VersionedTable
from scanlane.sources.warehouse import Warehouse

# Keep state on disk and upload only each batch's changelog. Explicit session configs take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Config key for the processing-time trigger interval, e.g. "1 minute".
TRIGGER_INTERVAL_KEY = "spark.scanlane.triggerInterval"

# Called with (batch_df, batch_id, known_new). `known_new` is true if no part of the batch can have been written yet.
BatchHandler = Callable[[DataFrame, int, bool], None]


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    job_name: str,
    drain: bool,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query under the job's checkpoint. With `drain`, it ends once it has caught up."""
    writer = writer.option("checkpointLocation", warehouse.checkpoint(job_name))
    interval = interval or warehouse.spark.conf.get(TRIGGER_INTERVAL_KEY, "0 seconds")
    writer = (
        writer.trigger(availableNow=True)
        if drain
        else writer.trigger(processingTime=interval)
    )
    with _apply_default_configs(warehouse.spark):
        return writer.start()


def stop_when_idle(query: StreamingQuery) -> StreamingQuery:
    """Stop a query once its sources have no new data. Use this to drain a query that produces its own input."""

    def drain_and_stop() -> None:
        # Failures propagate to the caller through `awaitTermination`.
        with suppress(StreamingQueryException):
            query.processAllAvailable()
        query.stop()

    Thread(target=drain_and_stop, daemon=True).start()
    return query


def create_batch_writer(
    stream_df: DataFrame,
    handler: BatchHandler,
    versioned_table: VersionedTable | None = None,
) -> DataStreamWriter:
    """Create a `foreachBatch` writer that passes each micro-batch to `handler`.

    Only the first batch after a start can be a replay of an interrupted batch. Later batches are
    passed with `known_new` set, so the handler can append them without checking for existing rows.

    `versioned_table` is a table that the handler versions by batch ID. If it is ahead of the
    checkpoint, new batches would be mistaken for replays and dropped, so the job fails instead.
    """
    known_new = False

    @staging_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal known_new
        if (
            versioned_table
            and not known_new
            and max(versioned_table.versions(), default=0) > batch_id
        ):
            raise RuntimeError(
                f"{versioned_table.folder.path} is ahead of the job's checkpoint"
            )
        handler(batch_df, batch_id, known_new)
        known_new = True

    return stream_df.writeStream.foreachBatch(process_batch)


def create_versioned_writer(
    stream_df: DataFrame, table: VersionedTable
) -> DataStreamWriter:
    """Create a writer that commits each micro-batch as a table version, using the batch ID as the version."""

    def commit_batch(batch_df: DataFrame, batch_id: int, _known_new: bool) -> None:
        if not table.write(batch_df, batch_id):
            # The batch is already committed, but it must still be evaluated to update the query's state.
            batch_df.write.format("noop").mode("append").save()
        table.retire()

    return create_batch_writer(stream_df, commit_batch, table)


def create_dedup_writer(
    stream_df: DataFrame,
    keys_table: Table,
    handler: Callable[[DataFrame, int], None],
    versioned_table: VersionedTable,
) -> DataStreamWriter:
    """Create a writer that passes `handler` only the distinct rows whose key appeared in no earlier batch.

    Seen keys are stored in `keys_table`, which is partitioned by day and has a `batch_id` column.
    Each batch reads only the partitions for its own days. Duplicates are therefore dropped however
    late they arrive, without using Spark's state store.
    """
    key_cols = list(keys_table.layout.key)

    def process_batch(batch_df: DataFrame, batch_id: int, known_new: bool) -> None:
        deduped_df = batch_df.distinct()
        if (seen_df := keys_table.around(batch_df)) is not None:
            deduped_df = deduped_df.join(
                seen_df.filter(col("batch_id") != batch_id), key_cols, "left_anti"
            )
        deduped_df = stage(deduped_df)
        handler(deduped_df, batch_id)
        keys_table.append(
            deduped_df.withColumn("batch_id", lit(batch_id)), known_new=known_new
        )

    return create_batch_writer(stream_df, process_batch, versioned_table)


@contextmanager
def _apply_default_configs(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults while a starting query copies the session config."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and the default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
