"""Console log reports on failures, worker restarts and reconciliation with the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    substring_index,
    try_element_at,
    when,
)

from scanlane.functions.times import DAY_US, timestamp_literal, get_time_range
from scanlane.operators.log_entries import TIMESTAMP_PATTERN, parse_line_headers
from scanlane.operators.records import deduplicate_records
from scanlane.operators.skew import Measure, with_running_aggregates
from scanlane.sources.scratch import stage

_RUN_COUNTS = {
    "processed": "processing_event",
    "duplicates": "duplicate_event_skipped",
    "failures": "failed_to_process",
}


def _running_aggregates_per_file(lines: DataFrame, **measures: Measure) -> DataFrame:
    return with_running_aggregates(stage(lines), ["log_file"], ["line_no"], **measures)


def extract_error_traces(lines: DataFrame) -> DataFrame:
    """Return each ERROR line's stack trace and the exception name from the last line of the trace."""
    line = col("line")
    classified_lines = lines.filter(line != "").select(
        "log_file",
        "line_no",
        line.rlike(rf"\A{TIMESTAMP_PATTERN} ERROR ").alias("fails"),
        when(~line.rlike(rf"\A{TIMESTAMP_PATTERN}"), line).alias("trace_line"),
    )
    is_trace_line = col("trace_line").isNotNull()
    annotated_lines = _running_aggregates_per_file(
        classified_lines.distinct(),
        last_stamped=(F.max, when(~is_trace_line, col("line_no"))),
        last_failure=(F.max, when(col("fails"), col("line_no"))),
    )
    sorted_trace_lines = sort_array(
        collect_list(when(is_trace_line, struct("line_no", "trace_line")))
    )
    traces = (
        annotated_lines.filter("last_stamped = last_failure")
        .groupBy("log_file", "last_failure")
        .agg(sorted_trace_lines["trace_line"].alias("lines"))
    )
    return traces.select(
        "log_file",
        col("last_failure").alias("line_no"),
        size("lines").cast("bigint").alias("trace_lines"),
        when(size("lines") > 0, array_join("lines", "\n")).alias("trace"),
        substring_index(try_element_at("lines", lit(-1)), ":", 1).alias(
            "exception_name"
        ),
    )


def summarize_worker_runs(lines: DataFrame) -> DataFrame:
    """Return the time range and the processed, duplicate and failure counts per log file and worker run.

    Lines before a file's first `worker_started` entry belong to run 0.
    """
    action = col("action")
    worker_entries = (
        parse_line_headers(lines)
        .filter(
            col("ts").isNotNull() & action.isin("worker_started", *_RUN_COUNTS.values())
        )
        .select("log_file", "line_no", "ts", "action")
        .distinct()
    )
    return (
        _running_aggregates_per_file(
            worker_entries, run_no=(F.sum, (action == "worker_started").cast("bigint"))
        )
        .groupBy("log_file", "run_no")
        .agg(
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
            *(
                count_if(action == action_name).alias(name)
                for name, action_name in _RUN_COUNTS.items()
            ),
        )
    )


def find_store_mismatches(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return event IDs whose logged and stored counts differ within the date range covered by the logs."""
    event_id_pattern = r"(?s)\Aevent_id=(.*?) patient_id="
    candidate_lines = lines.filter(col("line").contains(" INFO processing_event "))
    logged_events = stage(
        parse_line_headers(candidate_lines)
        .filter("ts is not null and level = 'INFO' and action = 'processing_event'")
        .filter(col("details").rlike(event_id_pattern))
        .select(
            "log_file",
            "line_no",
            "ts",
            regexp_extract("details", event_id_pattern, 1).alias("event_id"),
        )
        .distinct()
    )
    first_us, last_us = get_time_range(logged_events, "ts") or (0, -1)
    start = timestamp_literal(first_us // DAY_US * DAY_US)
    end = timestamp_literal((last_us // DAY_US + 1) * DAY_US)
    in_period = (col("processed_at") >= start) & (col("processed_at") < end)
    return (
        logged_events.unionByName(
            deduplicate_records(records.filter(in_period)), allowMissingColumns=True
        )
        .groupBy("event_id")
        .agg(count("ts").alias("logged"), count("processed_at").alias("stored"))
        .filter("logged != stored")
    )
