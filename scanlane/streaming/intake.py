"""Streaming intake job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scanlane.operators.codec import DEFAULT_SOURCE
from scanlane.operators.validation import validate_requests
from scanlane.plans.publishing import PublishFn, Publisher
from scanlane.schemas import REQUESTS
from scanlane.sources.tables import stream_table
from scanlane.sources.warehouse import Warehouse
from scanlane.streaming.runner import create_batch_writer, start


def start_intake(
    spark: SparkSession,
    requests: str,
    output: str,
    *,
    source: str = DEFAULT_SOURCE,
    strict_dates: bool = False,
    keep_event_id: bool = False,
    audit: bool = False,
    drain: bool = False,
    max_files: int | None = None,
    publish: PublishFn | None = None,
) -> StreamingQuery:
    """Validate requests as they arrive, writing `topic`, `receipts` and `quarantine` exactly once.

    If publishing a batch fails, its requests get `error` receipts and the job continues. To publish them
    later, run the batch intake over the landing folder.

    Args:
        requests: Landing folder of Parquet files with raw requests.
        output: Root folder of the output tables.
        source: Prefix of the message ids.
        strict_dates: Also reject study dates that are not valid YYYY-MM-DD dates.
        keep_event_id: Publish the caller's event id, so that the worker can skip resubmissions.
        audit: Also log the processing steps to `audit`.
        drain: Stop after processing all available data.
        max_files: Maximum number of files per micro-batch.
        publish: Function that commits a batch of messages, replacing the topic's `append`.
    """
    warehouse = Warehouse(spark, output)
    publisher = Publisher(warehouse, source, keep_event_id, audit, publish)

    def process_batch(batch_df: DataFrame, _batch_id: int, known_new: bool) -> None:
        publisher.admit(validate_requests(batch_df, strict_dates), known_new)

    stream_df = stream_table(spark, requests, REQUESTS, max_files)
    return start(
        create_batch_writer(stream_df, process_batch), warehouse, "intake", drain
    )
