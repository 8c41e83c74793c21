"""Queries on imaging device behaviour, based on the stored records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlane.queries.dataset import load
from scanlane.reports import devices as reports


def thickness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute slice thickness statistics per device and modality."""
    return reports.compute_thickness_statistics(
        load(spark, data_dir, "imaging_records")
    )


def thickness_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find thicknesses that are probably in the wrong unit. Intake has no upper bound, so they pass validation."""
    return reports.find_unit_errors(load(spark, data_dir, "imaging_records"))


def device_modality_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose modality does not match their device, which intake does not validate."""
    return reports.find_modality_mismatches(load(spark, data_dir, "imaging_records"))


def device_protocol_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's typical slice thickness as validity periods, showing when its protocol changed."""
    return reports.compute_protocol_periods(load(spark, data_dir, "imaging_records"))


def device_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two days in each device's activity, including ongoing gaps."""
    return reports.find_inactivity_gaps(load(spark, data_dir, "imaging_records"))


def device_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a device sent far more or fewer records than on the same weekday in earlier weeks."""
    return reports.find_volume_anomalies(load(spark, data_dir, "imaging_records"))


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in days between a study and its arrival in the store, per device."""
    return reports.compute_arrival_lags(load(spark, data_dir, "imaging_records"))
