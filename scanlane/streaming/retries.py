"""Retry queue for the streaming worker's rejected deliveries, stored in a table partitioned by due time.

Deliveries rejected in the same batch with the same backoff delay form a cohort, stored in the partition
`due_hour=<hour>/cohort=<due time>_<batch>`. A cohort is written once and read once, by the first later batch
whose timestamp reaches its due time. The only state besides the files is the id and timestamp of the last batch.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Iterator
from threading import Thread

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from scanlane.functions.times import EARLIEST_US, HOUR_US
from scanlane.operators.retries import Backoff
from scanlane.schemas import WAITING_RETRIES
from scanlane.session import run_with_metrics
from scanlane.sources.folders import Folder
from scanlane.sources.progress import ProgressCheckpoint, worker_folder_name
from scanlane.sources.tables import conform_to_schema, empty_table, stream_marker_files
from scanlane.sources.warehouse import Warehouse

_RETRY_TABLE_NAME = "waiting_retries"
_WAKEUP_SECONDS = 0.2
# A retried batch rereads its wake-up markers, so retain the most recent ones.
_MAX_RETAINED_CALLS = 8


class RetryQueue:
    """Manages `waiting_retries`, or a named worker's own table, and writes `dead_letters` if `max_attempts` is set."""

    def __init__(
        self,
        warehouse: Warehouse,
        backoff: Backoff = Backoff(),
        max_attempts: int | None = None,
        worker: str | None = None,
    ):
        if max_attempts is not None and max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")
        self.warehouse = warehouse
        self.backoff = backoff
        self.max_attempts = max_attempts
        self.worker = worker
        self.folder = Folder(
            warehouse.spark,
            warehouse.path(worker_folder_name(_RETRY_TABLE_NAME, worker)),
        )
        self._progress = ProgressCheckpoint(self.folder / "_progress")
        self._calls = Folder(
            warehouse.spark,
            warehouse.checkpoint(worker_folder_name("retry_calls", worker)),
        )
        self._called, self._next_due_us = deque(), self._earliest()

    @classmethod
    def all_in(cls, warehouse: Warehouse) -> list[RetryQueue]:
        """Return the retry queues of all workers that write to a warehouse."""
        name_parts = (
            name.partition("-")
            for name in Folder(warehouse.spark, warehouse.root).children()
        )
        return [
            cls(warehouse, worker=worker)
            for table, _, worker in name_parts
            if table == _RETRY_TABLE_NAME
        ]

    def read(self) -> DataFrame:
        """Return the next delivery of each pending message, with its payload and `due_at`."""
        return self._rows([cohort for _, cohort in self._waiting()])

    def due(self, batch_id: int, now_us: int) -> DataFrame:
        """Return the deliveries due for retry in a batch, without listing or reading other cohorts' files."""
        if self._settled()["batch_id"] > batch_id:
            raise RuntimeError(f"{self.folder.path} is ahead of the job's checkpoint")
        # The previous batch is now checkpointed, so the cohorts it read will not be read again.
        for consumed_dir in self._spent(batch_id):
            consumed_dir.discard()
        return self._rows(
            [
                cohort
                for _, cohort in self._waiting(batch_id, self._clock(batch_id, now_us))
            ]
        )

    def settle(self, rejected_df: DataFrame | None, batch_id: int, now_us: int) -> None:
        """Enqueue or dead-letter a batch's rejected deliveries, which must have an `outcome` column. Idempotent."""
        clock_us = self._clock(batch_id, now_us)
        if rejected_df is not None:
            rejected_df = rejected_df.withColumn(
                "first_failed_at", coalesce("first_failed_at", "delivered_at")
            )
            is_exhausted = (
                "false"
                if self.max_attempts is None
                else f"attempt >= {self.max_attempts}"
            )

            def enqueue(df: DataFrame) -> None:
                self._queue(df.filter(f"not ({is_exhausted})"), batch_id, clock_us)

            # Each file is parsed by a single task when due, so rebalance to spread a large cohort across files.
            if run_with_metrics(
                rejected_df.hint("rebalance", "position"),
                [f"count_if({is_exhausted}) as n"],
                enqueue,
            )["n"]:
                self._give_up(rejected_df.filter(is_exhausted))
        self._progress.write({"batch_id": batch_id, "clock_us": clock_us}, batch_id)
        self._next_due_us = self._earliest()
        if self._next_due_us is not None and self._next_due_us <= clock_us:
            self._call(f"batch-{batch_id}")

    def calls(self) -> DataFrame:
        """Return a stream of wake-up markers that triggers a batch when retries are due, even on an idle topic."""
        return stream_marker_files(self._calls, "call")

    def call_if_due(self) -> None:
        """Trigger a batch if a retry is due. The wall clock is truncated to milliseconds to match batch timestamps."""
        if (
            due_us := self._next_due_us
        ) is not None and due_us <= time.time_ns() // 10**6 * 1000:
            self._call(f"due-{due_us}")

    def keep_calling(self, query: StreamingQuery) -> None:
        """Poll for due retries in a background thread while the query is active."""

        def poll() -> None:
            while query.isActive:
                self.call_if_due()
                time.sleep(_WAKEUP_SECONDS)

        Thread(target=poll, daemon=True).start()

    def superseded(self) -> list[Folder]:
        """Return the paths left by earlier runs that are no longer needed, even to retry the last batch."""
        return [*self._spent(self._settled()["batch_id"]), *self._progress.superseded()]

    def _call(self, name: str) -> None:
        if name not in self._called:
            self._calls.write_note(name, name)
            self._called.append(name)
        if len(self._called) > _MAX_RETAINED_CALLS:
            (self._calls / self._called.popleft()).discard()

    def _settled(self, before: int | None = None) -> dict:
        return self._progress.read(before) or {"batch_id": -1, "clock_us": EARLIEST_US}

    def _clock(self, batch_id: int, now_us: int) -> int:
        """Return a monotonic batch timestamp, so a clock rollback cannot make a redelivered cohort due again."""
        return max(now_us, self._settled(batch_id)["clock_us"])

    def _earliest(self) -> int | None:
        return next((due_us for due_us, _ in self._waiting()), None)

    def _waiting(
        self, before: int | None = None, until_us: int | None = None
    ) -> Iterator[tuple[int, Folder]]:
        """Yield the due time and folder of each cohort pending now or before a given batch, earliest first."""
        last_batch = self._settled(before)
        for due_us, batch_id, cohort_path in self._cohorts(
            last_batch["clock_us"], until_us
        ):
            if batch_id <= last_batch["batch_id"] and not _was_redelivered(
                due_us, batch_id, last_batch
            ):
                yield due_us, self.folder / cohort_path

    def _spent(self, before: int) -> Iterator[Folder]:
        """Yield the cohorts redelivered before a given batch, then any past hour partitions that are empty."""
        last_batch = self._settled(before)
        for due_us, batch_id, cohort_path in self._cohorts(
            EARLIEST_US, last_batch["clock_us"]
        ):
            if _was_redelivered(due_us, batch_id, last_batch):
                yield self.folder / cohort_path
        past_dirs = (
            self.folder / f"due_hour={hour}"
            for hour in self._hours()
            if hour < last_batch["clock_us"] // HOUR_US
        )
        yield from (hour_dir for hour_dir in past_dirs if not hour_dir.children())

    def _hours(self) -> list[int]:
        return sorted(
            int(name.removeprefix("due_hour=")) for name in self.folder.children()
        )

    def _cohorts(
        self, start_us: int, end_us: int | None
    ) -> Iterator[tuple[int, int, str]]:
        for hour in self._hours():
            if start_us // HOUR_US <= hour and (
                end_us is None or hour <= end_us // HOUR_US
            ):
                names = (
                    name.removeprefix("cohort=")
                    for name in (self.folder / f"due_hour={hour}").children()
                )
                for due_us, batch_id in sorted(
                    tuple(map(int, name.split("_"))) for name in names
                ):
                    if end_us is None or due_us <= end_us:
                        yield due_us, batch_id, _build_partition_path(due_us, batch_id)

    def _rows(self, cohorts: list[Folder]) -> DataFrame:
        if not cohorts:
            return empty_table(self.warehouse.spark, WAITING_RETRIES)
        return self.warehouse.spark.read.schema(WAITING_RETRIES.ddl).parquet(
            *(cohort.path for cohort in cohorts)
        )

    def _queue(self, rejected_df: DataFrame, batch_id: int, clock_us: int) -> None:
        due_at = timestamp_micros(clock_us + self.backoff.wait_us(col("attempt")))
        retries_df = conform_to_schema(
            rejected_df.withColumns({"due_at": due_at, "attempt": col("attempt") + 1}),
            WAITING_RETRIES,
        )
        staging_dir = self.folder.new_child("_draft")
        try:
            retries_df.withColumn("due_us", unix_micros("due_at")).write.parquet(
                staging_dir.path, partitionBy="due_us"
            )
            for name in staging_dir.children():
                (
                    self.folder
                    / _build_partition_path(int(name.removeprefix("due_us=")), batch_id)
                ).claim(staging_dir / name)
        finally:
            staging_dir.remove()

    def _give_up(self, rejected_df: DataFrame) -> None:
        dead_letters_df = rejected_df.dropDuplicates(["message_id"]).selectExpr(
            "*",
            "outcome as reason",
            "attempt as last_attempt",
            "attempt as failures",
            "delivered_at as last_failed_at",
            "bigint(attempt) * octet_length(data) as wasted_bytes",
        )
        self.warehouse.dead_letters.append(
            dead_letters_df, beside_others=bool(self.worker)
        )


def _build_partition_path(due_us: int, batch_id: int) -> str:
    return f"due_hour={due_us // HOUR_US}/cohort={due_us}_{batch_id}"


def _was_redelivered(due_us: int, batch_id: int, last_batch: dict) -> bool:
    return batch_id < last_batch["batch_id"] and due_us <= last_batch["clock_us"]
