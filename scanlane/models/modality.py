"""Predict the modality of a record from its device and slice thickness.

The model is a table of counts per device and thickness bin. Prediction uses hierarchical smoothing:
the bin's modality distribution across all devices is updated with the device's overall counts, and
then with the device's counts in that bin. An unseen bin or device backs off to the previous level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    struct,
    when,
)

from scanlane.functions.rules import is_known_modality, is_valid_thickness
from scanlane.functions.times import max_subquery, add_seconds
from scanlane.operators.records import deduplicate_records
from scanlane.operators.skew import lookup_join
from scanlane.schemas import MODALITIES

HOLDOUT_DAYS = 14

_BINS_PER_DOUBLING = 4
_MAX_BIN = 64
# Pseudo-count given to the previous level's distribution when smoothing.
_PRIOR_WEIGHT = 4.0


def _thickness_bin() -> Column:
    """Map slice thickness to one of 129 logarithmic bins, or to an extra bin if it is invalid."""
    bin_index = floor(log2("slice_thickness") * _BINS_PER_DOUBLING)
    clamped = greatest(least(bin_index, lit(_MAX_BIN)), lit(-_MAX_BIN))
    return when(is_valid_thickness(), clamped).otherwise(_MAX_BIN + 1)


def split_by_time(
    records: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split into labelled training records before the holdout period and the rest, tagged with `record_role`."""
    cutoff = add_seconds(max_subquery(records, "processed_at"), -holdout_days * 86_400)
    is_labelled = is_known_modality().eqNullSafe(True)
    is_training = is_labelled & (col("processed_at") < cutoff)
    deduplicated = deduplicate_records(
        records, "device_id", "slice_thickness", "modality"
    )
    role = when(is_labelled, "holdout").otherwise("unlabelled")
    return deduplicated.filter(is_training), deduplicated.filter(
        ~is_training
    ).withColumn("record_role", role)


def fit(training: DataFrame) -> DataFrame:
    """Fit the model: one row per `device_id` and `bin`, with a count column for each modality."""
    counts = (count_if(col("modality") == name).alias(name) for name in MODALITIES)
    return training.groupBy("device_id", _thickness_bin().alias("bin")).agg(*counts)


def predict(records: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_modality`, its `confidence`, and `baseline`, the device's most frequent modality."""
    sums = [F.sum(name).alias(name) for name in MODALITIES]
    counts_by_bin = map_from_entries(collect_list(struct("bin", struct(*MODALITIES))))
    profile = struct(struct(*sums).alias("counts"), counts_by_bin.alias("bins"))
    fleet_profile = model.groupBy("bin").agg(*sums).agg(profile).scalar()
    device_profiles = model.groupBy("device_id").agg(profile.alias("device"))
    df = lookup_join(records, device_profiles, ["device_id"], "left").withColumns(
        {
            "fleet": fleet_profile,
            "bin": _thickness_bin(),
            **dict.fromkeys(MODALITIES, lit(1 / 3)),
        }
    )
    for level in (
        "fleet.counts",
        "fleet.bins[bin]",
        "device.counts",
        "device.bins[bin]",
    ):
        df = df.withColumn("evidence", expr(level)).withColumns(_smoothed_shares())
    probabilities = {name: col(name) for name in MODALITIES}
    baseline_counts = coalesce("device.counts", "fleet.counts")
    return df.select(
        *records.columns,
        _argmax_label(probabilities).alias("predicted_modality"),
        greatest(*MODALITIES).alias("confidence"),
        _argmax_label({name: baseline_counts[name] for name in MODALITIES}).alias(
            "baseline"
        ),
    )


def _smoothed_shares() -> dict[str, Column]:
    counts = {name: coalesce(col("evidence")[name], lit(0)) for name in MODALITIES}
    total = sum(counts.values()) + _PRIOR_WEIGHT
    return {
        name: (counts[name] + _PRIOR_WEIGHT * col(name)) / total for name in MODALITIES
    }


def _argmax_label(weights: dict[str, Column]) -> Column:
    """Return the label with the highest weight, breaking ties alphabetically."""
    ranked = (
        struct((-weights[name]).alias("rank"), lit(name).alias("name"))
        for name in weights
    )
    return least(*ranked)["name"]


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the holdout size and the model and baseline accuracy on it."""
    return predictions.filter("record_role = 'holdout'").selectExpr(
        "count(*) as holdout_records",
        "avg(int(predicted_modality = modality)) as model_accuracy",
        "avg(int(baseline = modality)) as baseline_accuracy",
    )
