"""Approximate queries based on sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlane.plans.analytics import save_id_filter, save_patient_sketches
from scanlane.queries.dataset import load, get_input_path, create_temp_output
from scanlane.reports import estimates as reports


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 30-day distinct patients per modality from saved daily sketches."""
    warehouse = save_patient_sketches(
        spark, get_input_path(data_dir, "imaging_records"), create_temp_output(spark)
    )
    return reports.estimate_active_patients(
        warehouse.versioned("patient_sketches").read()
    )


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the latency from publishing to first delivery."""
    return reports.estimate_delivery_latency(
        load(spark, data_dir, "messages"), load(spark, data_dir, "deliveries")
    )


def approx_hot_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids that account for a large share of deliveries, which indicates a stuck sender or a retry loop."""
    return reports.find_hot_event_ids(load(spark, data_dir, "deliveries"))


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the topic's ids against a saved membership filter of all stored ids. There are no false negatives."""
    warehouse = save_id_filter(
        spark, get_input_path(data_dir, "imaging_records"), create_temp_output(spark)
    )
    return reports.flag_possibly_stored_ids(
        load(spark, data_dir, "messages"), warehouse.versioned("id_filter").read()
    )
