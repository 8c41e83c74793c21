"""Sessionization of device activity from partial sessions that can be merged in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from scanlane.functions.times import SECOND_US, period_index, add_seconds

SESSION_GAP_SECONDS = 1800


def merge_sessions(
    parts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge partial sessions (device_id, started_at, ended_at, records) that are at most `gap_seconds` apart.

    Partial sessions that start in the same gap-sized time bucket always belong to the same session. They
    are pre-aggregated, so even the busiest device contributes only one row per bucket to the window.
    """
    bucketed = _merge_partial_sessions(
        parts, period_index("started_at", gap_seconds * SECOND_US)
    )
    window = Window.partitionBy("device_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bucketed.withColumn(
        "opens", col("started_at") > add_seconds(max_previous_end, gap_seconds)
    )
    return _merge_partial_sessions(flagged, count_if("opens").over(window))


def _merge_partial_sessions(parts: DataFrame, session_id: Column) -> DataFrame:
    return (
        parts.withColumn("session", session_id)
        .groupBy("device_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("records").alias("records"),
        )
        .drop("session")
    )
