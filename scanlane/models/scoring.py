"""Run a user-supplied model as the worker's processing step, before a delivery is marked and acknowledged."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnan, ln, stddev_pop, when

from scanlane.functions.rules import is_known_modality, is_valid_thickness
from scanlane.operators.skew import lookup_join
from scanlane.operators.steps import RecordStep, Step
from scanlane.schemas import RECORD_FIELDS, THICKNESS_MODEL

# Takes a pandas DataFrame of record fields and returns one score per row, or NaN if it cannot score the row.
Model = Callable[[pd.DataFrame], "pd.Series | np.ndarray"]

# Maximum number of chunks a failed batch is split into when isolating the failing records.
_BATCH_SPLITS = 16


def scoring_step(model: Model) -> Step:
    """Build a processing step that adds the model's `score`.

    The model is called on Arrow-sized batches of records. If it raises or returns the wrong number of scores,
    the batch is split recursively to isolate the failing records; only those get a `step_error` and are
    rejected. The model should be free of side effects, since a record may be scored more than once.
    """

    def score_batch(batch: pd.DataFrame) -> pd.DataFrame:
        try:
            scores, error = (
                np.asarray(model(batch), dtype="float64").reshape(len(batch)),
                None,
            )
        except Exception as exc:
            if len(batch) > 1:
                chunk_size = 1
                while chunk_size * _BATCH_SPLITS < len(batch):
                    chunk_size *= _BATCH_SPLITS
                return pd.concat(
                    score_batch(batch.iloc[i : i + chunk_size])
                    for i in range(0, len(batch), chunk_size)
                )
            scores, error = np.nan, f"{type(exc).__name__}: {exc}"
        return pd.DataFrame({"score": scores, "step_error": error}, index=batch.index)

    return RecordStep(score_batch, RECORD_FIELDS, "score double, step_error string")


def stored_model_step(model: DataFrame) -> Step:
    """Build a processing step that scores thickness as `abs(slice_thickness - center_mm) / spread_mm`.

    The model table grows with the number of devices, so it is joined rather than collected. The score is null
    if the model has no valid parameters for a record's device and modality; the step never fails.
    """
    centre = col("center_mm")
    spread = col("spread_mm")
    valid_params = model.where(
        ~isnan(centre) & ~isnan(spread) & (spread > 0)
    ).distinct()

    def add_score(df: DataFrame) -> DataFrame:
        score = when(
            is_valid_thickness(), F.abs(col("slice_thickness") - centre) / spread
        )
        joined = lookup_join(df, valid_params, THICKNESS_MODEL.key, "left")
        return joined.select(*df.columns, score.alias("score"))

    return add_score


def fit_thickness_anomaly_model(records: DataFrame) -> Model:
    """Fit an anomaly model that returns the absolute z-score of log thickness within each modality."""
    log_mm = ln("slice_thickness")
    modality_stats = (
        records.where(is_known_modality() & is_valid_thickness())
        .groupBy("modality")
        .agg(avg(log_mm).alias("mean"), stddev_pop(log_mm).alias("spread"))
        .where("spread > 0")
        .collect()
    )
    means = {row.modality: row.mean for row in modality_stats}
    stddevs = {row.modality: row.spread for row in modality_stats}

    def score_batch(batch: pd.DataFrame) -> pd.Series:
        thickness = batch["slice_thickness"]
        modality = batch["modality"]
        valid_thickness = thickness.where(np.isfinite(thickness) & (thickness > 0))
        return (np.log(valid_thickness) - modality.map(means)).abs() / modality.map(
            stddevs
        )

    return score_batch
