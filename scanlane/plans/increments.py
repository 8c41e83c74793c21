"""Run the worker as a scheduled incremental job, processing only deliveries that earlier runs have not."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scanlane.functions.times import EARLIEST_US, timestamp_literal, to_micros
from scanlane.operators.ledger import live_marks
from scanlane.plans.worker import Sinks, Worker
from scanlane.schemas import DELIVERIES, TTL_SECONDS
from scanlane.session import run_concurrently
from scanlane.sources.scratch import stage, staging_scope
from scanlane.sources.tables import read_table
from scanlane.sources.warehouse import Warehouse


@staging_scope()
def run_increment(
    spark: SparkSession,
    deliveries: str,
    output: str,
    until: datetime,
    *,
    ledger: str | None = None,
    ttl_seconds: int = TTL_SECONDS,
    store: bool = False,
    audit: bool = False,
    audit_batches: bool = False,
    name: str | None = None,
) -> Warehouse:
    """Classify all unprocessed deliveries before a cutoff time, including late-arriving ones.

    Each increment appends to `outcomes` and adds its marks to the ledger. It then writes two snapshots,
    versioned by its end time: `live_marks`, the ledger as of its last delivery, and `consumed_files`. The next
    increment reads only rows at or after that end time from the listed files, and reads any other file in full.

    Args:
        deliveries: Parquet table of deliveries.
        output: Root folder of the output tables.
        until: Exclusive end of the increment; UTC if no time zone is given.
        ledger: A shared ledger, or a table of marks to seed from. Defaults to `ledger` under the output folder.
        ttl_seconds: Deduplication window for a processed event id.
        store: Also write the processed records to `store`.
        audit: Also write the processing steps to `audit`.
        audit_batches: Also write this run's counts and duration to `batch_audit`.
        name: The worker's name in its tables and in the ledger. Must be unique among concurrent workers.
    """
    warehouse = Warehouse(spark, output)
    sinks = Sinks(store=store, audit=audit, batch_audit=audit_batches)
    worker = Worker(
        warehouse,
        warehouse.ledger(ledger),
        sinks,
        ttl_seconds,
        name=name,
        kind="scheduled",
    )
    checkpoint = warehouse.versioned("consumed_files")
    previous_ends_us = checkpoint.versions()
    end_us = max([to_micros(until), *previous_ends_us])
    delivered_at = col("delivered_at")
    # List files before reading them, so a file that arrives in between is re-read next time rather than missed.
    files_df = stage(_list_file_fingerprints(spark, deliveries))
    batch_df = read_table(spark, deliveries, DELIVERIES).filter(
        delivered_at < timestamp_literal(end_us)
    )
    if previous_ends_us:
        start = timestamp_literal(max(previous_ends_us))
        batch_df = batch_df.filter(delivered_at >= start)
        if new_paths := [
            file.path
            for file in files_df.join(
                checkpoint.read(), files_df.columns, "left_anti"
            ).collect()
        ]:
            batch_df = batch_df.unionByName(
                spark.read.schema(DELIVERIES.ddl)
                .parquet(*new_paths)
                .filter(delivered_at < start)
            )
    worker.consume(batch_df)
    position_us = worker.position()
    with worker.ledger.turn(worker.identity):
        marks_df = live_marks(
            worker.ledger.read(),
            timestamp_literal(EARLIEST_US if position_us is None else position_us),
        )
        write_snapshot = partial(
            warehouse.versioned("live_marks").write, marks_df, end_us
        )
        run_concurrently(
            spark, write_snapshot, partial(checkpoint.write, files_df, end_us)
        )
    return warehouse


def _list_file_fingerprints(spark: SparkSession, table_path: str) -> DataFrame:
    """Return each file's path, size and modification time, so that both new and overwritten files can be detected."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_path)
    )
    return files_df.select(
        "path", "length", col("modificationTime").alias("modified_at")
    )
