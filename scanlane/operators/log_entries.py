"""Parse intake and worker console logs: `YYYY-MM-DD HH:MM:SS,mmm LEVEL action key=value ...`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    overlay,
    regexp_extract,
    split,
    substring,
    when,
)

TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}"

# The actions that the two services log, and the keys that follow each one, in order.
ACTION_KEYS = {
    "received_event": ("patient_id", "modality"),
    "published_event": ("patient_id", "message_id"),
    "failed_to_publish_event": ("error",),
    "worker_started": (),
    "duplicate_event_skipped": ("event_id",),
    "processing_event": ("event_id", "patient_id", "modality"),
    "failed_to_process": ("error",),
}


def parse_line_headers(lines: DataFrame) -> DataFrame:
    """Add `ts`, `level`, `action` and `details` (the rest of the line).

    Unless the line starts with a valid UTC timestamp and a known level, `ts` is null and the other
    columns should be ignored.
    """
    line, words = col("line"), col("_words")
    utc_timestamp_str = concat(overlay(substring(line, 1, 23), lit("."), 20), lit("Z"))
    has_header = line.rlike(rf"\A(?!0000){TIMESTAMP_PATTERN} (INFO|WARNING|ERROR) ")
    columns = {
        "ts": when(has_header, utc_timestamp_str.try_cast("timestamp")),
        "level": get(words, 2),
        "action": get(words, 3),
        "details": get(words, 4),
    }
    return (
        lines.withColumn("_words", split(line, " ", 5))
        .withColumns(columns)
        .drop("_words")
    )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Add the header columns, one column per key, and `is_entry`: whether the whole line matches a known format."""
    details, is_entry = col("details"), lit(False)
    columns: dict[str, Column] = {}
    for action, keys in ACTION_KEYS.items():
        matches_action = col("action") == action
        pattern = _details_pattern(keys)
        is_entry |= matches_action & (
            details.rlike(pattern) if keys else details.isNull()
        )
        for group_idx, key in enumerate(keys, start=1):
            value = regexp_extract(details, pattern, group_idx)
            columns[key] = when(matches_action, value).otherwise(columns.get(key))
    columns["is_entry"] = col("ts").isNotNull() & is_entry.eqNullSafe(True)
    return parse_line_headers(lines).withColumns(columns).drop("details")


def _details_pattern(keys: tuple[str, ...]) -> str:
    """Build a regex with one capture group per key. Values are unquoted, so each ends where the next key first appears."""
    first_key_pattern = "".join(f"{key}=" for key in keys[:1])
    remaining_keys_pattern = "".join(f"(?>(.*?) {key}=)" for key in keys[1:])
    return rf"(?s)\A{first_key_pattern}{remaining_keys_pattern}(.*)"
