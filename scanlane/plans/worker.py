"""The worker: classify deliveries against the dedup ledger and write the resulting tables."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scanlane.functions.times import timestamp_literal, get_time_range
from scanlane.models.scoring import Model, scoring_step, stored_model_step
from scanlane.operators import retries
from scanlane.operators.audit import audit_worker
from scanlane.operators.codec import WORKER_FIELDS
from scanlane.operators.dedup import dedup_ttl
from scanlane.operators.ledger import (
    get_blocking_marks,
    build_new_marks,
    clear_errors_for_mark_holders,
)
from scanlane.operators.outcomes import (
    classify_deliveries,
    classify_prepared,
    prepare_deliveries,
)
from scanlane.operators.records import to_processed_records
from scanlane.operators.skew import HotKeys, lookup_join
from scanlane.operators.steps import Dedup, Step, run_step
from scanlane.plans.batch_audit import OUTCOME_COUNTS, BatchStats, BatchAudit
from scanlane.schemas import (
    DELIVERIES,
    MESSAGES,
    RECORD_FIELDS,
    THICKNESS_MODEL,
    TTL_SECONDS,
)
from scanlane.session import run_concurrently
from scanlane.sources.folders import Folder
from scanlane.sources.histories import MarkHistory
from scanlane.sources.ledger import Ledger, CommitConflictError
from scanlane.sources.progress import validate_name
from scanlane.sources.scratch import (
    stage,
    stage_with_metrics,
    staging_scope,
    write_each,
)
from scanlane.sources.tables import Table, read_table
from scanlane.sources.warehouse import Warehouse

# Classifies a batch against the ledger's marks, if there are any. After a commit conflict it is
# called again, and also receives the ids whose marks have changed.
Classifier = Callable[[DataFrame | None, DataFrame | None], DataFrame]

KEYED_COUNT = "count(event_id) as keyed"


class StagedBatch(NamedTuple):
    """A batch's staged deliveries and the number that have a sender event id, and so can create a mark."""

    deliveries: DataFrame | None = None
    keyed: int = 0


def stage_with_time_range(
    prepared: DataFrame,
) -> tuple[StagedBatch, tuple[int, int] | None]:
    """Stage decoded deliveries and collect their time range during the same write. The range is None if empty."""
    time_metrics = (
        "unix_micros(min(delivered_at)) as first",
        "unix_micros(max(delivered_at)) as last",
    )
    deliveries, metrics = stage_with_metrics(prepared, *time_metrics, KEYED_COUNT)
    return StagedBatch(deliveries, metrics["keyed"]), (
        None if metrics["first"] is None else (metrics["first"], metrics["last"])
    )


@dataclass(frozen=True)
class Sinks:
    """Flags that select which of the worker's tables a job writes."""

    outcomes: bool = True
    marks: bool = True
    store: bool = False
    audit: bool = False
    batch_audit: bool = False

    def __post_init__(self) -> None:
        if self.batch_audit and not self.outcomes:
            raise ValueError(
                "the audit of batches counts written outcomes, so those must be written"
            )

    def columns(self, deliveries: DataFrame) -> list[str]:
        """Return the delivery columns that the enabled sinks need in addition to the outcome."""
        lineage_columns = [
            name for name in ("request_id", "position") if name in deliveries.columns
        ]
        fields = RECORD_FIELDS if self.store else WORKER_FIELDS if self.audit else ()
        payload_columns = ["data"] if self.outcomes or self.store else []
        return [*lineage_columns, *fields, *payload_columns]


@dataclass(frozen=True)
class Worker:
    """Processing logic shared by the batch, scheduled and streaming workers.

    A delivery is checked, run through the processing step, stored and marked, and only then acknowledged
    in `outcomes`. A delivery is never blocked by its own mark, so reprocessing is idempotent: after a failure
    at any point, deliveries with no outcome yet get the same classification and the missing rows are written.

    Any number of workers can share a ledger concurrently, and also an output if each has a `name`. When two
    workers mark the same id, the later commit conflicts and that worker reclassifies its batch. On a shared
    ledger, marks are therefore committed before the store is written, so a conflict leaves nothing stored.
    """

    warehouse: Warehouse
    ledger: Ledger
    sinks: Sinks = Sinks()
    ttl_seconds: int = TTL_SECONDS
    step: Step | None = None
    name: str | None = None
    kind: str = "batch"

    @property
    def label(self) -> str:
        """The worker's name in its output tables."""
        return validate_name(self.name or self.kind)

    @cached_property
    def identity(self) -> str:
        """The worker's id in the ledger. Unnamed workers of one kind are distinguished by a hash of the output path."""
        output_path = Folder(self.warehouse.spark, self.warehouse.root).qualified
        return self.name or f"{self.kind}-{crc32(output_path.encode()):08x}"

    @property
    def _releases_marks(self) -> bool:
        """Only live workers release marks: the wall clock is monotonic, but recorded deliveries can be arbitrarily late."""
        return self.kind == "live"

    @property
    def _history(self) -> MarkHistory:
        """The table from which this worker's marks can be reconstructed after they are released."""
        kind = (
            "outcomes"
            if self.sinks.outcomes
            else "store" if self.sinks.store else "past_marks"
        )
        return MarkHistory(
            kind,
            self.warehouse.path(kind),
            self.ttl_seconds,
            self.label if self.sinks.outcomes else None,
        )

    @cached_property
    def _batch_audit(self) -> BatchAudit:
        return BatchAudit(self.warehouse, self.label)

    def batch(self, batch_id: int | None = None) -> AbstractContextManager[BatchStats]:
        """Return a context manager that wraps all work on one batch and records it in `batch_audit`, if enabled."""
        return (
            self._batch_audit.batch(batch_id)
            if self.sinks.batch_audit
            else nullcontext(BatchStats(batch_id))
        )

    @staging_scope()
    def consume(
        self,
        deliveries: DataFrame,
        batch_id: int | None = None,
        known_new: bool = False,
    ) -> None:
        """Classify and commit recorded deliveries, however late, using `delivered_at` as the event time."""
        with self.batch(batch_id) as batch_stats:
            self.settle(
                self.prepare(self._unanswered(deliveries)),
                batch_stats,
                known_new,
                unanswered=not self.step,
            )

    def settle(
        self,
        prepared: DataFrame,
        batch_stats: BatchStats | None = None,
        known_new: bool = False,
        *,
        unanswered: bool = False,
    ) -> DataFrame:
        """Stage, classify and `commit` decoded deliveries using `delivered_at` as the event time, and return their outcomes."""
        (staged, time_range), dedup = stage_with_time_range(prepared), partial(
            dedup_ttl, ttl_seconds=self.ttl_seconds
        )
        classify = self.judging(staged, lambda marks: partial(dedup, ledger=marks))
        return self.commit(
            classify,
            time_range,
            batch_stats,
            known_new,
            unanswered=unanswered,
            staged=staged,
        )

    def prepare(self, deliveries: DataFrame, *extra_columns: str) -> DataFrame:
        """Decode deliveries into the columns that the step and the sinks need, plus `extra_columns`."""
        fields = RECORD_FIELDS if self.step else ()
        return prepare_deliveries(
            deliveries, [*self.sinks.columns(deliveries), *fields, *extra_columns]
        )

    def judging(
        self,
        staged: StagedBatch,
        make_dedup: Callable[[DataFrame | None], Dedup],
        hot: HotKeys | None = None,
        known_new: bool = False,
    ) -> Classifier:
        """Build a classifier for staged deliveries. After a commit conflict it reruns the step only for conflicting ids."""
        prepared, step_results = staged.deliveries, None

        def classify(
            marks: DataFrame | None, conflicting_ids: DataFrame | None
        ) -> DataFrame:
            nonlocal step_results
            dedup = make_dedup(
                get_blocking_marks(prepared, marks, known_new, staged.keyed)
            )
            if self.step and conflicting_ids is None:
                step_results = run_step(
                    prepared, dedup, self.step, self.ttl_seconds, hot
                )
            elif self.step:
                recomputed = run_step(
                    lookup_join(prepared, conflicting_ids, ["event_id"]),
                    dedup,
                    self.step,
                    self.ttl_seconds,
                    hot,
                )
                # Other workers' marks can also turn deliveries we rejected into duplicates, so drop every `duplicate` flag.
                reused = step_results.join(conflicting_ids, "event_id", "left_anti")
                step_results = reused.drop("duplicate").unionByName(
                    recomputed.drop("duplicate")
                )
            if self.step and marks is not None and not known_new:
                step_results = clear_errors_for_mark_holders(step_results, marks)
            return classify_prepared(prepared, dedup, step_results)

        return classify

    def commit(
        self,
        classify: Classifier,
        time_range: tuple[int, int] | None,
        batch_stats: BatchStats | None = None,
        known_new: bool = False,
        *,
        unanswered: bool = False,
        staged: StagedBatch = StagedBatch(),
    ) -> DataFrame:
        """Classify the deliveries in `time_range` (None for an empty batch), write the sinks and return the outcomes.

        `known_new` means that no table has rows for them yet, and `unanswered` that at least `outcomes` has none.
        `staged` does not affect outcomes: it narrows the lookup of released marks and sizes the buckets for new ones.
        """
        batch_stats = batch_stats or BatchStats()
        with (
            self.ledger.turn(self.identity, time_range)
            if self.sinks.marks
            else self.ledger.pinned()
        ) as pinned_versions:
            if self.sinks.marks:
                classified = self._store_and_mark(
                    classify, time_range, known_new, staged
                )
            else:
                classified = classify(
                    self.ledger.blocking(
                        time_range, pinned_versions, staged.deliveries
                    ),
                    None,
                )
                self._store(classified, known_new)
            if self.sinks.outcomes:
                self._acknowledge(classified, batch_stats, known_new or unanswered)
            if self.sinks.marks:
                self.ledger.histories.enter(self._history)
                self.ledger.merge_small(release=self._releases_marks)
        return classified

    def position(self) -> int | None:
        """Return the time up to which this worker has classified deliveries, as recorded in the ledger."""
        return self.ledger.positions().get(self.identity)

    def _store_and_mark(
        self,
        classify: Classifier,
        time_range: tuple[int, int] | None,
        known_new: bool,
        staged: StagedBatch,
    ) -> DataFrame:
        self.ledger.histories.enter(self._history)
        versions = self.ledger.versions()
        conflicting_ids = None
        first_us = time_range[0] if time_range else 0
        while True:
            classified = classify(
                self.ledger.blocking(time_range, versions, staged.deliveries),
                conflicting_ids,
            )
            if is_sole_writer := self._has_ledger_to_itself():
                self._store(classified, known_new)
            marks = build_new_marks(classified, self.ttl_seconds)
            after_us = None if known_new else first_us
            if writes_past_marks := self._history.kind == "past_marks":
                marks = stage(marks)
            try:
                self.ledger.add(
                    marks,
                    versions,
                    after_us=after_us,
                    release=self._releases_marks,
                    expected=staged.keyed,
                )
            except CommitConflictError as conflict:
                versions, conflicting_ids, known_new = (
                    conflict.versions,
                    conflict.ids,
                    known_new and not is_sole_writer,
                )
                continue
            if writes_past_marks:
                self._append(self.warehouse.past_marks, marks, known_new)
            if not is_sole_writer:
                self._store(classified, known_new)
            return classified

    def _has_ledger_to_itself(self) -> bool:
        in_own_output = self.ledger.folder.path == self.warehouse.path("ledger")
        return (
            not self.name
            and in_own_output
            and self.ledger.workers.folder.children() == [self.identity]
        )

    def _store(self, classified: DataFrame, known_new: bool) -> None:
        warehouse = self.warehouse
        records = to_processed_records(classified)
        writes = []
        if "score" in classified.columns:
            writes.append((warehouse.scores, records))
        if self.sinks.store:
            writes.append((warehouse.store, records))
        if self.sinks.audit:
            writes.append(
                (warehouse.audit.written_by("worker"), audit_worker(classified))
            )
        run_concurrently(
            warehouse.spark,
            *(partial(self._append, *write, known_new) for write in writes),
        )

    def _acknowledge(
        self, classified: DataFrame, batch_stats: BatchStats, known_new: bool
    ) -> None:
        lineage_columns = {
            "worker": lit(self.label),
            "batch_id": lit(batch_stats.batch_id),
            "batch_no": lit(batch_stats.batch_no),
        }
        batch_stats.counts = self._append(
            self.warehouse.outcomes,
            classified.withColumns(lineage_columns),
            known_new,
            *OUTCOME_COUNTS,
        )

    def _append(
        self, table: Table, df: DataFrame, known_new: bool, *metrics: str
    ) -> dict:
        is_single_day = self.kind == "live"
        return table.append(
            df,
            known_new=known_new,
            beside_others=bool(self.name),
            one_day=is_single_day,
            metrics=metrics,
        )

    def _unanswered(self, deliveries: DataFrame) -> DataFrame:
        """Filter out deliveries that already have an outcome. Step failures are retried, as the step may have been fixed."""
        existing_outcomes = (
            self.warehouse.outcomes.around(deliveries) if self.sinks.outcomes else None
        )
        if existing_outcomes is None:
            return deliveries
        return deliveries.join(
            existing_outcomes.where("outcome != 'step_failed'"),
            list(DELIVERIES.key),
            "left_anti",
        )


def run_worker(
    spark: SparkSession,
    deliveries: str,
    output: str,
    *,
    ledger: str | None = None,
    ttl_seconds: int = TTL_SECONDS,
    save_marks: bool = True,
    outcomes: bool = True,
    store: bool = False,
    audit: bool = False,
    audit_batches: bool = False,
    name: str | None = None,
) -> Warehouse:
    """Classify a table of deliveries, write their `outcomes` and add their marks to the ledger.

    Args:
        deliveries: Parquet table of deliveries.
        output: Root folder of the output tables.
        ledger: A shared ledger, or a table of initial marks. Defaults to `ledger` in the output.
        ttl_seconds: How long a processed id blocks further deliveries.
        save_marks: Add the new marks to the ledger, rather than only reading it.
        outcomes: Write every delivery with its payload and outcome to `outcomes`.
        store: Write the processed records to `store`.
        audit: Write the processing steps to `audit`.
        audit_batches: Write this run's counts and duration to `batch_audit`.
        name: The worker's name in its tables and in the ledger. Must be unique among concurrent workers.
    """
    warehouse = Warehouse(spark, output)
    sinks = Sinks(outcomes, save_marks, store, audit, audit_batches)
    worker = Worker(warehouse, warehouse.ledger(ledger), sinks, ttl_seconds, name=name)
    worker.consume(read_table(spark, deliveries, DELIVERIES))
    return warehouse


def score_deliveries(
    spark: SparkSession,
    deliveries: str,
    output: str,
    model: Model,
    *,
    ledger: str | None = None,
    ttl_seconds: int = TTL_SECONDS,
) -> Warehouse:
    """Run the worker with a model as its processing step, writing `scores`, marks and `outcomes`.

    If the model raises on a record, the record gets no score or mark and the error is written to `outcomes`.
    A later run retries it and, if the model succeeds, acknowledges it with an additional outcome row.

    Args:
        deliveries: Parquet table of deliveries.
        output: Root folder of the output tables.
        model: Maps a pandas DataFrame of records to their scores; on the command line, `module:function`.
        ledger: A shared ledger, or a table of initial marks. Defaults to `ledger` in the output.
        ttl_seconds: How long a processed id blocks further deliveries.
    """
    warehouse = Warehouse(spark, output)
    worker = Worker(
        warehouse, warehouse.ledger(ledger), Sinks(), ttl_seconds, scoring_step(model)
    )
    worker.consume(read_table(spark, deliveries, DELIVERIES))
    return warehouse


@staging_scope()
def score_by_table(
    spark: SparkSession,
    deliveries: str,
    thickness_model: str,
    output: str,
    *,
    ledger: str | None = None,
    ttl_seconds: int = TTL_SECONDS,
) -> Warehouse:
    """Run the worker and score each record's thickness against the stored model for its device.

    Args:
        deliveries: Parquet table of deliveries.
        thickness_model: Parquet table of `center_mm` and `spread_mm` by device and modality.
        output: Root folder of the output tables.
        ledger: A shared ledger, or a table of initial marks. Defaults to `ledger` in the output.
        ttl_seconds: How long a processed id blocks further deliveries.
    """
    warehouse = Warehouse(spark, output)
    step = stored_model_step(read_table(spark, thickness_model, THICKNESS_MODEL))
    worker = Worker(warehouse, warehouse.ledger(ledger), Sinks(), ttl_seconds, step)
    worker.consume(read_table(spark, deliveries, DELIVERIES))
    return warehouse


@staging_scope()
def drain_topic(
    spark: SparkSession,
    topic: str,
    output: str,
    *,
    ledger: str | None = None,
    max_attempts: int = retries.MAX_ATTEMPTS,
    delay_seconds: int = retries.RETRY_DELAY_SECONDS,
    ttl_seconds: int = TTL_SECONDS,
    store: bool = False,
    audit: bool = False,
) -> Warehouse:
    """Deliver every message until it is acknowledged or written to `dead_letters`.

    Args:
        topic: Parquet table of messages.
        output: Root folder of the output tables.
        ledger: A shared ledger, or a table of initial marks. Defaults to `ledger` in the output.
        max_attempts: Maximum number of delivery attempts per message.
        delay_seconds: Delay between attempts.
        ttl_seconds: How long a processed id blocks further deliveries.
        store: Also write the processed records to `store`.
        audit: Also write the processing steps to `audit`.
    """
    warehouse, sinks = Warehouse(spark, output), Sinks(store=store, audit=audit)
    worker = Worker(warehouse, warehouse.ledger(ledger), sinks, ttl_seconds)
    messages = read_table(spark, topic, MESSAGES)
    attempts = retries.build_candidate_attempts(
        messages, max_attempts, delay_seconds, sinks.columns(messages)
    )
    (staged, time_range), retried = stage_with_time_range(attempts), None

    def classify(
        marks: DataFrame | None, _conflicting_ids: DataFrame | None
    ) -> DataFrame:
        nonlocal retried
        resolved, retried = retries.classify_attempts(
            staged.deliveries, ttl_seconds, marks
        )
        return resolved.unionByName(retried)

    worker.commit(classify, time_range, staged=staged)
    warehouse.dead_letters.append(retries.get_unacknowledged_messages(retried))
    return warehouse


@staging_scope()
def triage_rejections(
    spark: SparkSession,
    deliveries: str,
    output: str,
    *,
    ledger: str | None = None,
    max_attempts: int | None = None,
    ttl_seconds: int = TTL_SECONDS,
) -> Warehouse:
    """Queue the next delivery of each unacknowledged message in `retries`, or dead-letter the message.

    Also saves a new `failing_messages` snapshot with how often and why each message has failed so far.

    Args:
        deliveries: Parquet table of all deliveries of these messages. Retries are scheduled as of the latest one.
        output: Root folder of the output tables.
        ledger: A ledger or a table of marks, used read-only. Defaults to `ledger` in the output.
        max_attempts: Messages that reached this attempt go to `dead_letters`; no limit if unset.
        ttl_seconds: How long a processed id blocks further deliveries.
    """
    warehouse = Warehouse(spark, output)
    deliveries_df = read_table(spark, deliveries, DELIVERIES)
    (first_us, last_us), dedup_ledger = get_time_range(
        deliveries_df, "delivered_at"
    ) or (0, 0), warehouse.ledger(ledger)
    with dedup_ledger.pinned() as versions:
        classified = classify_deliveries(
            deliveries_df,
            ttl_seconds,
            dedup_ledger.blocking((first_us, last_us), versions, deliveries_df),
            ["unfit_data"],
        )
    is_exhausted = (
        lit(False) if max_attempts is None else col("last_attempt") >= max_attempts
    )
    schedule_retries = partial(
        retries.pending_retries, as_of=timestamp_literal(last_us)
    )
    write_each(
        retries.get_unacknowledged_messages(
            classified.withColumnRenamed("unfit_data", "data")
        ),
        lambda failing: warehouse.retries.append(
            schedule_retries(failing.where(~is_exhausted))
        ),
        lambda failing: warehouse.dead_letters.append(failing.where(is_exhausted)),
        lambda failing: warehouse.save("failing_messages", failing.drop("data")),
    )
    return warehouse
