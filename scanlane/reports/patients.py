"""Reports on patient visits, repeat imaging, and ids that may belong to the same person.

Records are aggregated by study day before the per-patient windows run, so a placeholder id
shared by millions of records contributes only one row per day to a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    lag,
    row_number,
    when,
)

from scanlane.functions.rules import (
    has_value,
    is_known_modality,
    format_month,
    parse_study_date,
)
from scanlane.operators.components import group_by_shared_links
from scanlane.operators.records import deduplicate_records
from scanlane.schemas import MODALITIES


def _get_dated_studies(records: DataFrame) -> DataFrame:
    valid_records = records.filter(has_value("patient_id") & is_known_modality())
    return valid_records.withColumn("study_day", parse_study_date()).filter(
        "study_day is not null"
    )


def build_visits(records: DataFrame) -> DataFrame:
    """Return one row per patient and study day, with its modalities and details of the previous visit."""
    modality_cols = (
        when(F.max(col("modality") == name), name) for name in sorted(MODALITIES)
    )
    patient_window = Window.partitionBy("patient_id").orderBy("study_day")
    return (
        deduplicate_records(
            _get_dated_studies(records), "patient_id", "modality", "study_day"
        )
        .groupBy("patient_id", "study_day")
        .agg(
            count("*").alias("records"),
            concat_ws(",", *modality_cols).alias("modalities"),
        )
        .withColumns(
            {
                "visit_no": row_number().over(patient_window),
                "days_since_previous": datediff(
                    "study_day", lag("study_day").over(patient_window)
                ),
                "previous_modalities": lag("modalities").over(patient_window),
            }
        )
    )


def compute_repeat_rates(records: DataFrame, within_days: int = 30) -> DataFrame:
    """Count exams per month and modality, and those that repeat a patient's exam within `within_days`."""
    exam_window = Window.partitionBy("patient_id", "modality").orderBy("study_day")
    return (
        _get_dated_studies(records)
        .select("patient_id", "modality", "study_day")
        .distinct()
        .withColumn("gap", datediff("study_day", lag("study_day").over(exam_window)))
        .groupBy(format_month(col("study_day")).alias("study_month"), "modality")
        .agg(
            count("*").alias("exams"),
            count_if(col("gap") <= within_days).alias("repeats"),
        )
        .withColumn("repeat_rate", col("repeats") / col("exams"))
    )


def find_alias_groups(records: DataFrame) -> DataFrame:
    """Group patient ids into connected components, linked by shared event ids."""
    patient_records = records.filter(has_value("patient_id"))
    groups = group_by_shared_links(
        patient_records.selectExpr("patient_id as member", "event_id as link")
    )
    return groups.withColumnRenamed("member", "patient_id")
