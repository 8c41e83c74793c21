"""Per-device reports on scan protocols, likely data errors and inactivity gaps.

Records are pre-aggregated by day, week or value before any per-device window is applied, so
high-volume devices do not skew the window partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from scanlane.functions.joins import null_safe_join
from scanlane.functions.rules import (
    has_value,
    is_known_modality,
    parse_study_date,
    is_valid_thickness,
)
from scanlane.functions.times import (
    SECOND_US,
    max_subquery,
    micros_between,
    period_index,
    utc_day,
    utc_week_start,
)
from scanlane.operators.percentiles import exact_percentiles
from scanlane.operators.records import deduplicate_records
from scanlane.operators.skew import join_groups, lookup_join
from scanlane.schemas import RECORDS

PROTOCOL_KEYS = ["device_id", "modality"]


def compute_thickness_statistics(records: DataFrame) -> DataFrame:
    """Compute the range, mean, stddev and percentiles of valid slice thickness per device and modality."""
    thickness_values = deduplicate_records(
        records, *PROTOCOL_KEYS, "slice_thickness"
    ).withColumn("mm", when(is_valid_thickness(), col("slice_thickness")))
    summary_stats = thickness_values.groupBy(*PROTOCOL_KEYS).agg(
        F.count("*").alias("records"),
        F.count("mm").alias("usable"),
        F.min("mm").alias("min_mm"),
        F.max("mm").alias("max_mm"),
        avg("mm").alias("mean_mm"),
        stddev_samp("mm").alias("stddev_mm"),
    )
    percentiles = exact_percentiles(
        thickness_values, PROTOCOL_KEYS, "mm", {"median_mm": 50, "p95_mm": 95}
    )
    return null_safe_join(
        summary_stats, percentiles.drop("observations"), PROTOCOL_KEYS, "left"
    )


def find_unit_errors(records: DataFrame, factor: float = 8.0) -> DataFrame:
    """Return records whose slice thickness is over `factor` times above or below their protocol's median."""
    thickness = col("slice_thickness")
    median = col("median_mm")
    valid_records = records.dropna(subset=PROTOCOL_KEYS).filter(is_valid_thickness())
    valid_records = valid_records.select(
        *RECORDS.key, *PROTOCOL_KEYS, "slice_thickness"
    )
    medians = exact_percentiles(
        valid_records.distinct(), PROTOCOL_KEYS, "slice_thickness", {"median_mm": 50}
    )
    direction = when(thickness > median * factor, "high").when(
        thickness < median / factor, "low"
    )
    return (
        join_groups(valid_records, medians, PROTOCOL_KEYS, "observations")
        .select(*valid_records.columns, "median_mm", direction.alias("direction"))
        .filter("direction is not null")
        .distinct()
    )


def find_modality_mismatches(records: DataFrame) -> DataFrame:
    """Return records whose modality differs from their device's majority modality (over 50% of records)."""
    valid_records = records.filter(has_value("device_id") & is_known_modality()).select(
        *RECORDS.key, *PROTOCOL_KEYS
    )
    majority_modalities = (
        valid_records.distinct()
        .groupBy(*PROTOCOL_KEYS)
        .count()
        .withColumn("total", F.sum("count").over(Window.partitionBy("device_id")))
        .filter("count * 2 > total and count < total")
        .selectExpr(
            "device_id", "modality as usual_modality", "count / total as usual_share"
        )
    )
    return (
        lookup_join(valid_records, majority_modalities, ["device_id"])
        .filter("modality != usual_modality")
        .select(*valid_records.columns, "usual_modality", "usual_share")
        .distinct()
    )


def compute_protocol_periods(records: DataFrame) -> DataFrame:
    """Group successive weeks with the same most frequent thickness into periods, per device and modality."""
    valid_records = records.filter(
        col("device_id").isNotNull() & is_known_modality() & is_valid_thickness()
    )
    thickness_mode = F.min(struct(-col("count"), "slice_thickness"))["slice_thickness"]
    weekly_modes = (
        deduplicate_records(valid_records, *PROTOCOL_KEYS, "slice_thickness")
        .groupBy(
            *PROTOCOL_KEYS,
            utc_week_start("processed_at").alias("week"),
            "slice_thickness",
        )
        .count()
        .groupBy(*PROTOCOL_KEYS, "week")
        .agg(thickness_mode.alias("usual_mm"), F.sum("count").alias("records"))
    )
    protocol_window = Window.partitionBy(*PROTOCOL_KEYS)
    week_window = protocol_window.orderBy("week")
    mode_changed = ~col("usual_mm").eqNullSafe(F.lag("usual_mm").over(week_window))
    return (
        weekly_modes.withColumn("changed_in", when(mode_changed, col("week")))
        .withColumn("valid_from", F.max("changed_in").over(week_window))
        .groupBy(*PROTOCOL_KEYS, "valid_from", "usual_mm")
        .agg(F.sum("records").alias("records"))
        .withColumn(
            "valid_to", lead("valid_from").over(protocol_window.orderBy("valid_from"))
        )
        .select(*PROTOCOL_KEYS, "valid_from", "valid_to", "usual_mm", "records")
    )


def find_inactivity_gaps(
    records: DataFrame, threshold_seconds: int = 172_800
) -> DataFrame:
    """Return each device's inactivity gaps over the threshold. Ongoing gaps have a null `resumed_at`.

    Records are grouped into time buckets as wide as the threshold. A longer gap cannot fit inside
    one bucket, so only each bucket's first and last timestamps are needed.
    """
    threshold_us = threshold_seconds * SECOND_US
    device_window = Window.partitionBy("device_id").orderBy("first_at")
    gap_end = coalesce("resumed_at", max_subquery(records, "processed_at"))
    return (
        records.filter(has_value("device_id"))
        .groupBy(
            "device_id", period_index("processed_at", threshold_us).alias("period")
        )
        .agg(
            F.min("processed_at").alias("first_at"),
            F.max("processed_at").alias("silent_from"),
        )
        .select(
            "device_id",
            "silent_from",
            lead("first_at").over(device_window).alias("resumed_at"),
        )
        .withColumn("silence_us", micros_between("silent_from", gap_end))
        .filter(col("silence_us") > threshold_us)
    )


def find_volume_anomalies(
    records: DataFrame, baseline_weeks: int = 4, sigmas: float = 3.0
) -> DataFrame:
    """Return days on which a device's record count deviates from its mean for that weekday in prior weeks.

    Counts are assumed to be Poisson distributed. Each daily count is exploded onto the later days
    whose baseline includes it, which also produces rows for days with no records.
    """
    daily_counts = (
        deduplicate_records(records.filter(has_value("device_id")), "device_id")
        .groupBy("device_id", utc_day("processed_at").alias("day"))
        .count()
        .withColumn("first_day", F.min("day").over(Window.partitionBy("device_id")))
        .withColumn("weeks_on", explode(sequence(lit(0), lit(baseline_weeks))))
        .withColumn("processed_day", date_add("day", col("weeks_on") * 7))
    )
    last_day = utc_day(max_subquery(records, "processed_at"))
    observed_count = F.sum(when(col("weeks_on") == 0, col("count")).otherwise(0))
    deviation = col("records") - col("baseline")
    return (
        daily_counts.filter(
            col("processed_day").between(
                date_add("first_day", 7 * baseline_weeks), last_day
            )
        )
        .groupBy("device_id", "processed_day")
        .agg(
            observed_count.alias("records"),
            ((F.sum("count") - observed_count) / baseline_weeks).alias("baseline"),
        )
        .filter(F.abs(deviation) > sigmas * sqrt(greatest("baseline", lit(1))))
        .withColumn("direction", when(deviation > 0, "spike").otherwise("drop"))
    )


def compute_arrival_lags(records: DataFrame) -> DataFrame:
    """Summarize the lag in days between study date and processing date for each device."""
    lag, count = col("lag"), col("count")
    device_window = Window.partitionBy("device_id")
    valid_lag_count = F.sum(when(lag >= 0, count))
    lag_counts = (
        deduplicate_records(records, "device_id", "study_date")
        .groupBy(
            "device_id",
            datediff(utc_day("processed_at"), parse_study_date()).alias("lag"),
        )
        .count()
        .withColumn(
            "past_half",
            valid_lag_count.over(device_window.orderBy("lag")) * 2
            >= valid_lag_count.over(device_window),
        )
    )
    lag_buckets = {
        "undated": lag.isNull(),
        "future_dated": lag < 0,
        "same_day": lag == 0,
        "within_week": lag.between(1, 7),
        "later": lag > 7,
    }
    return lag_counts.groupBy("device_id").agg(
        F.sum(count).alias("records"),
        *(
            F.sum(when(condition, count).otherwise(0)).alias(name)
            for name, condition in lag_buckets.items()
        ),
        F.min(when(col("past_half"), lag)).alias("median_lag_days"),
        F.max(when(lag >= 0, lag)).alias("max_lag_days"),
    )
