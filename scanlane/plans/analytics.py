"""Jobs that persist models and summaries, so that later runs can use them without reading the store."""

from __future__ import annotations

from pyspark.sql import SparkSession

from scanlane.models import modality, peers, traffic
from scanlane.operators.membership import build_bloom_filter
from scanlane.reports.estimates import build_patient_sketches
from scanlane.schemas import RECORDS, REQUESTS
from scanlane.sources.scratch import stage, staging_scope
from scanlane.sources.tables import read_table
from scanlane.sources.warehouse import Warehouse


def save_patient_sketches(spark: SparkSession, records: str, output: str) -> Warehouse:
    """Save `patient_sketches`, used to estimate the distinct patient count for any date range.

    `scanlane.reports.estimates.estimate_patients_between` computes the estimate without rereading the store.

    Args:
        records: Path to the Parquet record store.
        output: Root directory for the output tables.
    """
    warehouse = Warehouse(spark, output)
    warehouse.save(
        "patient_sketches", build_patient_sketches(read_table(spark, records, RECORDS))
    )
    return warehouse


def save_id_filter(spark: SparkSession, records: str, output: str) -> Warehouse:
    """Save `id_filter`, a Bloom filter of all stored event ids at two bytes per id.

    Args:
        records: Path to the Parquet record store.
        output: Root directory for the output tables.
    """
    warehouse = Warehouse(spark, output)
    warehouse.save(
        "id_filter", build_bloom_filter(read_table(spark, records, RECORDS), "event_id")
    )
    return warehouse


@staging_scope()
def train_modality_model(
    spark: SparkSession,
    records: str,
    output: str,
    *,
    holdout_days: int = modality.HOLDOUT_DAYS,
) -> Warehouse:
    """Train the modality model and save `modality_model`, `modality_predictions` and `modality_accuracy`.

    Predictions cover the holdout set and the records without a known modality.

    Args:
        records: Path to the Parquet record store.
        output: Root directory for the output tables.
        holdout_days: Number of most recent days in the store to exclude from training.
    """
    warehouse = Warehouse(spark, output)
    train_df, scoring_df = modality.split_by_time(
        read_table(spark, records, RECORDS), holdout_days
    )
    model = warehouse.save("modality_model", modality.fit(train_df))
    predictions = warehouse.save(
        "modality_predictions", modality.predict(scoring_df, model)
    )
    warehouse.save("modality_accuracy", modality.holdout_accuracy(predictions))
    return warehouse


def forecast_traffic(
    spark: SparkSession,
    requests: str,
    output: str,
    *,
    holdout_hours: int = traffic.HOURS_PER_WEEK,
    hours_ahead: int = 0,
) -> Warehouse:
    """Save an hourly `traffic_forecast` and its `traffic_error` on the held-out hours.

    Args:
        requests: Path to the Parquet table of raw requests.
        output: Root directory for the output tables.
        holdout_hours: Number of most recent observed hours to exclude from training and forecast instead.
        hours_ahead: Number of additional hours to forecast after the last observed day.
    """
    warehouse = Warehouse(spark, output)
    forecast = traffic.forecast_hours(
        read_table(spark, requests, REQUESTS), holdout_hours, hours_ahead
    )
    warehouse.save(
        "traffic_error",
        traffic.holdout_error(warehouse.save("traffic_forecast", forecast)),
    )
    return warehouse


@staging_scope()
def group_devices(
    spark: SparkSession,
    records: str,
    output: str,
    *,
    clusters: int = peers.NUM_CLUSTERS,
) -> Warehouse:
    """Cluster devices, saving the centroids to `device_centres` and the assignments to `device_clusters`.

    Args:
        records: Path to the Parquet record store.
        output: Root directory for the output tables.
        clusters: Number of clusters to fit.
    """
    warehouse = Warehouse(spark, output)
    features = stage(peers.device_features(read_table(spark, records, RECORDS)))
    centroids = warehouse.save("device_centres", peers.fit_centres(features, clusters))
    warehouse.save("device_clusters", peers.assign_clusters(features, centroids))
    return warehouse
