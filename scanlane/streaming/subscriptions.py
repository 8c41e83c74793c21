"""Independent consumers of a single topic."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scanlane.schemas import MESSAGES
from scanlane.sources import commit_source
from scanlane.sources.commit_source import CommitSource, place_of
from scanlane.sources.folders import Folder
from scanlane.sources.scratch import create_scratch_folder
from scanlane.sources.tables import Table, stream_table
from scanlane.sources.topic import Topic
from scanlane.sources.warehouse import Warehouse
from scanlane.streaming.runner import start, stop_when_idle

# Pickle the data source by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(commit_source)


def start_subscription(
    spark: SparkSession,
    topic: str,
    output: str,
    name: str,
    *,
    trim: bool = False,
    drain: bool = False,
    max_commits: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Copy the commits after a subscription's offset, unchanged and exactly once, to `consumers/<name>`.

    The offset is the only progress state: each run resumes from it without listing or reading earlier commits.
    Each micro-batch is written to the folder `after=<offset>` before the offset advances. If the job crashes
    between the two steps, the next run finds the folder and advances the offset instead of copying it again.

    Args:
        topic: A topic published by intake or another job in this library.
        output: Root folder for the output tables.
        name: Subscription name. Each subscription has its own table and offset.
        trim: After each batch, remove the commits that all subscriptions have consumed.
        drain: Poll once: stop after processing the commits that exist at startup.
        max_commits: Maximum number of commits per micro-batch.
        interval: Trigger interval between micro-batches, e.g. "1 minute".
    """
    source = Topic(spark, topic)
    inbox_dir = Folder(spark, get_inbox_table(Warehouse(spark, output), name).path)
    offset = source.subscribe(name)
    while (inbox_dir / f"after={offset}").exists():
        offset = int((inbox_dir / f"after={offset}").read_note("_through"))
        source.advance(name, offset)

    def copy_commits(batch_df: DataFrame, _batch_id: int) -> None:
        [(start_offset, end_offset)] = batch_df.collect()
        if end_offset > start_offset:
            with (inbox_dir / f"after={start_offset}").drafted() as tmp_dir:
                source.read_commits(
                    map(place_of, range(start_offset + 1, end_offset + 1))
                ).write.parquet(tmp_dir.path)
                tmp_dir.write_note("_through", str(end_offset))
            source.advance(name, end_offset)
        if trim:
            source.trim()

    spark.dataSource.register(CommitSource)
    limits = {"last": source.last_offset() if drain else None, "most": max_commits}
    options = {key: value for key, value in limits.items() if value is not None}
    commits_df = spark.readStream.format(CommitSource.name()).load(
        uri=Folder(spark, topic).uri, after=offset, **options
    )
    # The Spark checkpoint is temporary and used only for this run.
    tmp_warehouse = Warehouse(spark, create_scratch_folder(spark, "subscription").path)
    query = start(
        commits_df.writeStream.foreachBatch(copy_commits),
        tmp_warehouse,
        name,
        False,
        interval,
    )
    return stop_when_idle(query) if drain else query


def start_consumer(
    spark: SparkSession,
    topic: str,
    output: str,
    name: str,
    *,
    drain: bool = False,
    max_files: int | None = None,
) -> StreamingQuery:
    """Copy every message in a plain folder, unchanged and exactly once, to `consumers/<name>`.

    This lists the folder and tracks every processed file. For a topic with commits, prefer a subscription.

    Args:
        topic: Folder of Parquet message files.
        output: Root folder for the output tables.
        name: Consumer name. Each consumer has its own table and checkpoint, and progresses independently.
        drain: Stop after processing all available data.
        max_files: Maximum number of files per micro-batch.
    """
    warehouse = Warehouse(spark, output)
    messages_df = stream_table(spark, topic, MESSAGES, max_files)
    writer = messages_df.writeStream.format("parquet").option(
        "path", get_inbox_table(warehouse, name).path
    )
    return start(writer, warehouse, f"consumers/{name}", drain)


def get_inbox_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table of messages received by a consumer."""
    return warehouse.table(f"consumers/{name}", MESSAGES)
