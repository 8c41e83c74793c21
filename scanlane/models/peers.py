"""Cluster devices into peer groups by modality mix and typical slice thickness."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    collect_list,
    exp,
    lit,
    ln,
    struct,
    transform,
    zip_with,
)

from scanlane.functions.rules import has_value, is_known_modality, is_valid_thickness
from scanlane.operators.records import deduplicate_records
from scanlane.schemas import MODALITIES
from scanlane.session import run_concurrently

NUM_CLUSTERS = 4

_SHARE_COLUMNS = {f"{name.lower()}_share": name for name in MODALITIES}
_CENTRES_SCHEMA = "cluster_no int, centre array<double>"


def device_features(records: DataFrame) -> DataFrame:
    """Compute each device's modality shares and `typical_mm`, its geometric mean thickness."""
    valid_records = records.filter(
        has_value("device_id") & is_known_modality() & is_valid_thickness()
    )
    shares = (
        avg((col("modality") == name).cast("int")).alias(column)
        for column, name in _SHARE_COLUMNS.items()
    )
    return (
        deduplicate_records(valid_records, "device_id", "modality", "slice_thickness")
        .groupBy("device_id")
        .agg(*shares, exp(avg(ln("slice_thickness"))).alias("typical_mm"))
    )


def _feature_vector() -> Column:
    return array(*_SHARE_COLUMNS, ln("typical_mm"))


def fit_centres(
    features: DataFrame, num_clusters: int = NUM_CLUSTERS, num_runs: int = 3
) -> DataFrame:
    """Return the centres of the lowest-cost k-means run, since a single run can hit a poor local optimum."""
    spark = features.sparkSession
    points = features.select(array_to_vector(_feature_vector()).alias("features"))
    if points.isEmpty():
        return spark.createDataFrame([], _CENTRES_SCHEMA)
    estimators = (
        KMeans(k=num_clusters, seed=seed, initSteps=4, maxIter=200)
        for seed in range(num_runs)
    )
    models = run_concurrently(
        spark, *(partial(estimator.fit, points) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres = sorted(centre.tolist() for centre in best_model.clusterCenters())
    return spark.createDataFrame(list(enumerate(centres)), _CENTRES_SCHEMA)


def assign_clusters(features: DataFrame, centres: DataFrame) -> DataFrame:
    """Add `cluster_no`, the index of the nearest centre. Also works for devices not seen in training."""

    def distance_and_index(cluster: Column) -> Column:
        squared_diffs = zip_with(
            _feature_vector(), cluster["centre"], lambda a, b: (a - b) ** 2
        )
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(squared_distance, cluster["cluster_no"].alias("cluster_no"))

    all_centres = centres.agg(collect_list(struct("cluster_no", "centre"))).scalar()
    nearest = array_min(transform("centres", distance_and_index))["cluster_no"]
    return features.withColumn("centres", all_centres).select(
        *features.columns, nearest.alias("cluster_no")
    )
