"""Per-batch audit metrics for the worker: delivery count, outcome counts and duration."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql.functions import col, lit

from scanlane.functions.times import timestamp_literal
from scanlane.schemas import OUTCOME_NAMES
from scanlane.sources.folders import Folder
from scanlane.sources.progress import ProgressCheckpoint
from scanlane.sources.warehouse import Warehouse

# Metrics collected while a batch's outcomes are written.
OUTCOME_COUNTS = (
    "count(*) as deliveries",
    *(f"count_if(outcome = '{name}') as {name}" for name in OUTCOME_NAMES),
)


@dataclass
class BatchStats:
    """Statistics for an in-progress batch. The worker populates `counts` from the outcomes that it writes."""

    batch_id: int | None = None
    batch_no: int | None = None
    counts: dict[str, int] = field(default_factory=dict)


class BatchAudit:
    """Writes one `batch_audit` row per batch of a worker run. Run and batch numbers start at 1."""

    def __init__(self, warehouse: Warehouse, worker: str):
        self.warehouse, self.worker = warehouse, worker
        self._progress = ProgressCheckpoint(
            Folder(warehouse.spark, warehouse.checkpoint(f"batch_audit/{worker}"))
        )
        self._last = self._progress.read() or {
            "run_no": 0,
            "batch_no": 0,
            "batch_id": None,
            "ended": True,
        }
        self.run_no = self._last["run_no"] + 1

    @contextmanager
    def batch(self, batch_id: int | None = None) -> Iterator[BatchStats]:
        """Time a micro-batch, or a whole run if `batch_id` is omitted, and record it if the block succeeds.

        A batch resumed from an earlier run keeps its number and is not recorded twice. Only resumed batches
        recompute their counts from `outcomes`, since the earlier run may have written some of those rows.
        """
        started_us = time.time_ns() // 1000
        start_monotonic = time.monotonic()
        is_resumed = batch_id == self._last["batch_id"] and (
            batch_id is not None or not self._last["ended"]
        )
        stats = BatchStats(batch_id, self._last["batch_no"] + (not is_resumed))
        self._note(stats, ended=False)
        yield stats
        if is_resumed:
            batch_filter = (col("worker") == self.worker) & (
                col("batch_no") == stats.batch_no
            )
            stats.counts = (
                self.warehouse.outcomes.read()
                .filter(batch_filter)
                .selectExpr(*OUTCOME_COUNTS)
                .first()
                .asDict()
            )
        duration_ms = round(1000 * (time.monotonic() - start_monotonic))
        row = {
            "worker": self.worker,
            "run_no": self.run_no,
            "batch_no": stats.batch_no,
            **stats.counts,
        }
        row |= {"started_at": timestamp_literal(started_us), "duration_ms": duration_ms}
        audit_df = self.warehouse.spark.range(1, numPartitions=1).withColumns(
            {name: lit(row[name]) for name in row}
        )
        self.warehouse.batch_audit.written_by(self.worker).append(
            audit_df, known_new=not is_resumed
        )
        self._note(stats, ended=True)

    def _note(self, stats: BatchStats, ended: bool) -> None:
        self._last = {
            "run_no": self.run_no,
            "batch_no": stats.batch_no,
            "batch_id": stats.batch_id,
            "ended": ended,
        }
        self._progress.write(self._last)
