"""Queries for model predictions and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlane.models.scoring import Model, fit_thickness_anomaly_model
from scanlane.plans.analytics import (
    forecast_traffic,
    group_devices,
    train_modality_model,
)
from scanlane.plans.worker import score_by_table, score_deliveries
from scanlane.queries.dataset import load, get_input_path, create_temp_output


def impute_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the modality of records that lack a known one, and of records from the last 14 days."""
    warehouse = train_modality_model(
        spark, get_input_path(data_dir, "imaging_records"), create_temp_output(spark)
    )
    return (
        warehouse.versioned("modality_predictions")
        .read()
        .select(
            "event_id",
            "processed_at",
            "record_role",
            "predicted_modality",
            "confidence",
        )
    )


def forecast_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last week's hourly request counts with a forecast based on the preceding weeks."""
    warehouse = forecast_traffic(
        spark, get_input_path(data_dir, "requests"), create_temp_output(spark)
    )
    return warehouse.versioned("traffic_forecast").read().drop("constant")


def cluster_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into four groups by modality mix and slice thickness."""
    warehouse = group_devices(
        spark, get_input_path(data_dir, "imaging_records"), create_temp_output(spark)
    )
    return warehouse.versioned("device_clusters").read()


def score_processed_records(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Return each processed record with its model score, computed before it was marked and acknowledged.

    The default model scores how anomalous the record's thickness is relative to the stored records.
    """
    model = model or fit_thickness_anomaly_model(
        load(spark, data_dir, "imaging_records")
    )
    return score_deliveries(
        spark, get_input_path(data_dir, "deliveries"), create_temp_output(spark), model
    ).scores.read()


def score_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each processed record by how far its thickness deviates from the stored model for its device."""
    input_paths = (
        get_input_path(data_dir, table) for table in ("deliveries", "thickness_model")
    )
    scores = score_by_table(
        spark, *input_paths, create_temp_output(spark)
    ).scores.read()
    return scores.select(
        "message_id", "attempt", "device_id", "modality", "slice_thickness", "score"
    )
