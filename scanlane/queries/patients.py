"""Queries on patients' imaging histories, based on the stored records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlane.queries.dataset import load
from scanlane.reports import patients as reports


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's visits in order, with the modalities used and the days between visits."""
    return reports.build_visits(load(spark, data_dir, "imaging_records"))


def repeat_imaging_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of repeat imaging within 30 days, per month and modality."""
    return reports.compute_repeat_rates(load(spark, data_dir, "imaging_records"))


def patient_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient ids that may refer to the same person because they were stored under the same events."""
    return reports.find_alias_groups(load(spark, data_dir, "imaging_records"))
