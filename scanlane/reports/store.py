"""Reports on the record store: column profiles, volumes and samples for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_distinct,
    explode,
    grouping_id,
    least,
    length,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from scanlane.functions.joins import null_safe_join
from scanlane.functions.rules import has_value, format_month, parse_study_date
from scanlane.operators.records import deduplicate_records, drop_exact_duplicates
from scanlane.schemas import RECORDS
from scanlane.sources.scratch import stage

TEXT_COLUMNS = [name for name, dtype in RECORDS.columns.items() if dtype == "string"]


def profile_text_columns(records: DataFrame) -> DataFrame:
    """Return each text column's null, empty and distinct counts, maximum length and most frequent value."""
    value, count = col("value"), col("count")
    value_counts = (
        records.unpivot([], TEXT_COLUMNS, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    all_columns_df = records.sparkSession.range(1).select(
        explode(lit(TEXT_COLUMNS)).alias("column_name")
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("minus_count"), value))
    )
    return (
        value_counts.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("null_count"),
            F.sum(when(value == "", count)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["minus_count"]).alias("top_count"),
        )
        .fillna(0, ["row_count", "null_count", "empty_count"])
    )


def compute_volume_rollup(records: DataFrame) -> DataFrame:
    """Count records and distinct patients by study month, modality and device, with rollup subtotals.

    `depth` is the number of those columns that a row is grouped by.
    """
    rollup_cols = ["study_month", "modality", "device_id"]
    studies = deduplicate_records(
        records, "patient_id", "modality", "study_date", "device_id"
    ).select(
        format_month(parse_study_date()).alias("study_month"),
        "modality",
        "device_id",
        when(has_value("patient_id"), col("patient_id")).alias("patient_id"),
    )
    return (
        studies.rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            F.count("*").alias("records"),
            count_distinct("patient_id").alias("patients"),
        )
        .select("depth", *rollup_cols, "records", "patients")
    )


def draw_stratified_sample(
    records: DataFrame, per_group: int = 5, seed: int = 0
) -> DataFrame:
    """Sample records uniformly at random from each device and modality, with their sampling weights.

    Records are ranked by a hash of their key and the seed, so the sample does not depend on row
    order. Spark keeps only each task's top-ranked rows for the window, and the remaining columns
    are joined back only for the sampled records.
    """
    strata_cols = ["device_id", "modality"]
    candidates = deduplicate_records(records, *strata_cols)
    hash_window = Window.partitionBy(*strata_cols).orderBy(
        xxhash64(lit(seed), *RECORDS.key), *RECORDS.key
    )
    ranked_df = candidates.withColumn("draw_no", row_number().over(hash_window))
    row_count = F.count("*")
    group_sizes = candidates.groupBy(*strata_cols).agg(
        row_count.alias("group_size"),
        (row_count / least(row_count, lit(per_group))).alias("weight"),
    )
    sampled_keys = null_safe_join(
        ranked_df.filter(col("draw_no") <= per_group), group_sizes, strata_cols
    )
    sampled_records = records.select(*RECORDS.columns).join(
        stage(sampled_keys.drop(*strata_cols)), list(RECORDS.key)
    )
    return drop_exact_duplicates(sampled_records)
