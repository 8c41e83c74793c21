"""Replay a stored table into a streaming job, for backfills or to test restart recovery."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, unix_date, unix_micros
from pyspark.sql.streaming import StreamingQuery

from scanlane.functions.times import floor_div, get_time_range, utc_day, utc_week_start
from scanlane.sources.scratch import create_scratch_folder
from scanlane.sources.topic import Topic

NUM_BATCHES = 3


class ReplaySource:
    """Splits a table's rows, unchanged, into batches and moves them to the landing folder `path` one at a time."""

    def __init__(self, df: DataFrame, batch_no: Column):
        root = create_scratch_folder(df.sparkSession, "replay")
        self._held = root / "held"
        self._landing = (root / "landing").create()
        df.withColumn("batch", batch_no).write.partitionBy("batch").parquet(
            self._held.path
        )
        if not self._held.children():
            # Replay an empty table as one empty batch, so that the job still writes its output tables.
            self._held.publish("batch=0", df)
        self.pending = sorted(
            self._held.children(), key=lambda name: int(name.partition("=")[2])
        )
        self.files_per_batch = (self._held / self.pending[0]).file_count()
        self.path = self._landing.path
        self._schema = df.schema

    @classmethod
    def in_time_order(
        cls, df: DataFrame, time_col: str, batches: int = NUM_BATCHES
    ) -> ReplaySource:
        """Split `df` into batches that cover equal, consecutive ranges of `time_col`."""
        min_us, max_us = get_time_range(df, time_col) or (0, 0)
        return cls(
            df,
            floor_div(unix_micros(time_col) - min_us, (max_us - min_us) // batches + 1),
        )

    @classmethod
    def by_day(cls, df: DataFrame, time_col: str) -> ReplaySource:
        """Split `df` into one batch per UTC day present in `time_col`."""
        return cls(df, unix_date(utc_day(time_col)))

    @classmethod
    def by_week(cls, df: DataFrame, time_col: str) -> ReplaySource:
        """Split `df` into one batch per UTC week (starting Monday) present in `time_col`."""
        return cls(df, unix_date(utc_week_start(time_col)))

    @classmethod
    def scattered(cls, df: DataFrame, batches: int = NUM_BATCHES) -> ReplaySource:
        """Split `df` round-robin, so that each batch spans the full time range and most rows arrive late."""
        return cls(df, monotonically_increasing_id() % batches)

    def release(self) -> None:
        """Atomically move the next batch, if any, to the landing folder."""
        if self.pending:
            name = self.pending.pop(0)
            (self._held / name).move_to(self._landing / name)

    def take(self) -> DataFrame:
        """Pop the next batch and return it as a DataFrame, bypassing the landing folder."""
        return self._held.spark.read.schema(self._schema).parquet(
            (self._held / self.pending.pop(0)).path
        )

    def publish(self, topic: Topic) -> None:
        """Publish the next batch to a topic as a single commit, bypassing the landing folder."""
        topic.append(self.take(), known_new=True)


@contextmanager
def caught_up(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Process all available data, yield the query, and stop it on exit."""
    try:
        query.processAllAvailable()
        yield query
    finally:
        query.stop()


def stop_after_first_batch(query: StreamingQuery) -> None:
    """Stop a query after its first batch. The query must have pending input and a long trigger interval."""
    try:
        while not query.lastProgress and not query.awaitTermination(0.05):
            pass
    finally:
        query.stop()


def replay_remaining_batches(
    query: StreamingQuery,
    *sources: ReplaySource,
    after_batch: Callable[[], object] = lambda: None,
) -> None:
    """Release the sources' remaining batches, waiting for the query to process each one."""
    while any(source.pending for source in sources):
        for source in sources:
            source.release()
        query.processAllAvailable()
        after_batch()


def replay_with_restart(
    start_query: Callable[[], StreamingQuery],
    *sources: ReplaySource,
    after_batch: Callable[[], object] = lambda: None,
    finish: Callable[[], object] | None = None,
) -> None:
    """Replay all batches, stopping the job after the first and restarting it once the second has arrived.

    `after_batch` is called after each batch is processed. `finish` is called after the last one, and
    the job then processes any remaining data.
    """
    for restarted in (False, True):
        for source in sources:
            source.release()
        with caught_up(start_query()) as query:
            after_batch()
            if restarted:
                replay_remaining_batches(query, *sources, after_batch=after_batch)
            if restarted and finish:
                finish()
                query.processAllAvailable()
