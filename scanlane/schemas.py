"""Schemas for the imaging record and for every table that the jobs read or write."""

from __future__ import annotations

from dataclasses import dataclass

# The record fields that a device sends, in wire order, and the modalities that intake accepts.
RECORD_COLUMNS = {
    "patient_id": "string",
    "modality": "string",
    "study_date": "string",
    "slice_thickness": "double",
    "device_id": "string",
}
RECORD_FIELDS = tuple(RECORD_COLUMNS)
MODALITIES = ("CT", "MRI", "US")

# Deduplication TTL: how long after an event id is processed its deliveries count as duplicates.
TTL_SECONDS = 86_400

# The possible outcomes of a delivery.
OUTCOME_NAMES = (
    "processed",
    "duplicate",
    "missing_field",
    "bad_id",
    "undecodable",
    "step_failed",
)

ERRORS_TYPE = "array<struct<field:string,code:string>>"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and partitioning.

    Attributes:
        columns: Column names and their Spark SQL types.
        key: The primary key columns.
        time: A timestamp column determined by the key. A rerun checks for rows it already
            wrote only within the time range that it is about to write.
        day: The partition column, which holds the UTC day of `time`. If unset, files are
            grouped by write date.
    """

    columns: dict[str, str]
    key: tuple[str, ...]
    time: str | None = None
    day: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


REQUESTS = TableSpec(
    {"request_id": "bigint", "received_at": "timestamp", "body": "string"},
    key=("request_id",),
    time="received_at",
)

QUARANTINE = TableSpec(
    {**REQUESTS.columns, "errors": ERRORS_TYPE}, key=("request_id",), time="received_at"
)

MESSAGES = TableSpec(
    {
        "message_id": "string",
        "request_id": "bigint",
        "published_at": "timestamp",
        "data": "binary",
    },
    key=("message_id",),
    time="published_at",
)

# The response history of each request. `published` supersedes `error`; see `receipts.get_current_receipts`.
RECEIPTS = TableSpec(
    {
        "request_id": "bigint",
        "received_at": "timestamp",
        "status": "string",
        "message_id": "string",
        "message": "string",
    },
    key=("request_id", "status"),
    time="received_at",
)

REPAIRS = TableSpec(
    {"request_id": "bigint", "received_at": "timestamp", "sent_modality": "string"},
    key=("request_id",),
    time="received_at",
)

DELIVERIES = TableSpec(
    {
        "message_id": "string",
        "attempt": "int",
        "delivered_at": "timestamp",
        "data": "binary",
    },
    key=("message_id", "attempt"),
)

WAITING_RETRIES = TableSpec(
    {
        **MESSAGES.columns,
        "position": "string",
        "attempt": "int",
        "first_failed_at": "timestamp",
        "due_at": "timestamp",
    },
    key=("position", "attempt"),
)

# `position` distinguishes duplicate rows in a live topic, `batch_id` is a streaming worker's micro-batch,
# and `batch_no` references the worker's row in `batch_audit`; each is null where it does not apply. A delivery
# has a second outcome only if the processing step failed on it and a later run produced a different outcome.
OUTCOMES = TableSpec(
    {
        **DELIVERIES.columns,
        "position": "string",
        "batch_id": "bigint",
        "request_id": "bigint",
        "event_id": "string",
        "id_generated": "boolean",
        "outcome": "string",
        "ack": "boolean",
        "step_error": "string",
        "worker": "string",
        "batch_no": "int",
    },
    key=("message_id", "attempt", "position", "outcome"),
    time="delivered_at",
    day="delivered_day",
)

BATCH_AUDIT = TableSpec(
    {
        "worker": "string",
        "batch_no": "int",
        "run_no": "int",
        **dict.fromkeys(("deliveries", *OUTCOME_NAMES), "bigint"),
        "started_at": "timestamp",
        "duration_ms": "bigint",
    },
    key=("worker", "batch_no"),
)

SCORES = TableSpec(
    {
        "message_id": "string",
        "attempt": "int",
        "event_id": "string",
        "processed_at": "timestamp",
        **RECORD_COLUMNS,
        "score": "double",
    },
    key=("event_id", "processed_at"),
    time="processed_at",
    day="processed_day",
)

THICKNESS_MODEL = TableSpec(
    {
        "device_id": "string",
        "modality": "string",
        "center_mm": "double",
        "spread_mm": "double",
    },
    key=("device_id", "modality"),
)

DEAD_LETTERS = TableSpec(
    {
        "message_id": "string",
        "last_attempt": "int",
        "reason": "string",
        "failures": "bigint",
        "first_failed_at": "timestamp",
        "last_failed_at": "timestamp",
        "wasted_bytes": "bigint",
        "data": "binary",
    },
    key=("message_id",),
)

LEDGER = TableSpec(
    {"event_id": "string", "processed_at": "timestamp", "expires_at": "timestamp"},
    key=("event_id", "processed_at"),
)

# Dedup markers as stored in the ledger. `holder` identifies the delivery that set one, if a scanlane worker set it.
MARKS = TableSpec(
    {**LEDGER.columns, "holder": "string"},
    key=LEDGER.key,
    time="expires_at",
    day="expires_day",
)

# Dedup marker history for a worker that writes neither outcomes nor a store to reconstruct it from.
PAST_MARKS = TableSpec(
    MARKS.columns, key=LEDGER.key, time="processed_at", day="processed_day"
)

RECORDS = TableSpec(
    {"event_id": "string", "processed_at": "timestamp", **RECORD_COLUMNS},
    key=("event_id", "processed_at"),
    time="processed_at",
    day="processed_day",
)

# The store as the worker writes it: the records plus their lineage columns.
STORE = TableSpec(
    {
        **RECORDS.columns,
        "id_generated": "boolean",
        "request_id": "bigint",
        "message_id": "string",
        "attempt": "int",
        "data": "binary",
    },
    key=RECORDS.key,
    time="processed_at",
    day="processed_day",
)

MERGED_STORE = TableSpec(
    {
        **RECORDS.columns,
        "id_generated": "boolean",
        "message_id": "string",
        "attempt": "int",
        "merge_action": "string",
    },
    key=("event_id",),
)

STORE_QUARANTINE = TableSpec(
    {**RECORDS.columns, "errors": ERRORS_TYPE}, key=RECORDS.key, time="processed_at"
)

# An audit event comes from a request, a delivery or a log line; the other source columns are null. Publishing
# a request can fail more than once, so for those events `position` identifies the batch.
AUDIT = TableSpec(
    {
        "ts": "timestamp",
        "level": "string",
        "action": "string",
        "event_id": "string",
        "id_generated": "boolean",
        "patient_id": "string",
        "modality": "string",
        "error": "string",
        "request_id": "bigint",
        "message_id": "string",
        "attempt": "int",
        "position": "string",
        "log_file": "string",
        "line_no": "bigint",
    },
    key=(
        "action",
        "request_id",
        "message_id",
        "attempt",
        "position",
        "log_file",
        "line_no",
    ),
    time="ts",
    day="audit_day",
)

LOG_LINES = TableSpec(
    {"log_file": "string", "line_no": "bigint", "line": "string"},
    key=("log_file", "line_no"),
)
