"""Erase patients from every table that stores their ids in plaintext."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, get, lit, regexp_extract_all

from scanlane import schemas
from scanlane.functions.json_fields import (
    as_string,
    parse_fields,
    token_column,
    decode_utf8,
)
from scanlane.operators.skew import estimate_hot_keys, salted_join
from scanlane.schemas import TableSpec
from scanlane.session import run_concurrently, run_with_metrics
from scanlane.sources.folders import Folder
from scanlane.sources.scratch import stage, staging_scope
from scanlane.sources.warehouse import Warehouse

_LOG_PATIENT_ID_PATTERN = r"(?s) patient_id=(.*?)(?: modality=| message_id=|\z)"

# Adds the columns `_patient` (the row's patient id, if any) and `_unreadable`.
PatientExtractor = Callable[[DataFrame], DataFrame]


def _extract_patient_from_json(text: Column, rows: DataFrame) -> DataFrame:
    parsed_df = parse_fields(rows, decode_utf8(text), ["patient_id"])
    is_unreadable = text.isNotNull() & ~col("is_object")
    patient_id = as_string(token_column("patient_id"))
    return parsed_df.select(
        *rows.columns, patient_id.alias("_patient"), is_unreadable.alias("_unreadable")
    )


def _extract_patient_from_column(patient: Column, rows: DataFrame) -> DataFrame:
    return rows.withColumns({"_patient": patient, "_unreadable": lit(False)})


def _get_table_specs() -> dict[str, tuple[TableSpec, PatientExtractor]]:
    from_body, from_payload = (
        partial(_extract_patient_from_json, col(name)) for name in ("body", "data")
    )
    log_patient_id = get(regexp_extract_all("line", lit(_LOG_PATIENT_ID_PATTERN), 1), 0)
    return {
        "requests": (schemas.REQUESTS, from_body),
        "request_history": (schemas.REQUESTS, from_body),
        "messages": (schemas.MESSAGES, from_payload),
        "deliveries": (schemas.DELIVERIES, from_payload),
        "imaging_records": (
            schemas.RECORDS,
            partial(_extract_patient_from_column, col("patient_id")),
        ),
        "log_lines": (
            schemas.LOG_LINES,
            partial(_extract_patient_from_column, log_patient_id),
        ),
    }


@staging_scope()
def erase_patients(
    spark: SparkSession, tables: str, patients: str, output: str
) -> Warehouse:
    """Copy the six tables that contain patient ids, dropping rows whose id exactly matches a listed patient.

    The copies are committed atomically as `<table>.parquet` in a new snapshot of `erased`, which can replace
    the source folder. The snapshot also contains `report`, with row counts per table, and `review`, with
    the keys of rows whose JSON cannot be parsed. Those rows are retained and may refer to any patient.
    The source tables are not modified; delete them once the copies are in use.

    Args:
        tables: Folder containing the source tables as `<table>.parquet`.
        patients: Parquet table of any size with the `patient_id` values to erase.
        output: Root folder of the output table.
    """
    warehouse = Warehouse(spark, output)
    patient_ids_df = spark.read.parquet(patients).selectExpr(
        "patient_id as _patient", "true as _listed"
    )
    listed_df = stage(patient_ids_df.dropna().distinct())
    with warehouse.versioned("erased").drafted() as draft:
        tasks = (
            partial(_erase_from_table, Folder(spark, tables), draft, name, listed_df)
            for name in _get_table_specs()
        )
        table_counts = run_concurrently(spark, *tasks)
        report_df = reduce(
            DataFrame.unionByName,
            (spark.range(1).select(*columns) for columns in table_counts),
        )
        report_df.coalesce(1).write.parquet((draft / "report").path)
    return warehouse


def read_erasure_report(warehouse: Warehouse) -> DataFrame:
    """Return the counts from the latest erasure, one row per table."""
    [snapshot_path] = warehouse.versioned("erased").paths()
    return warehouse.spark.read.parquet(f"{snapshot_path}/report")


@staging_scope()
def _erase_from_table(
    source: Folder, target: Folder, name: str, listed: DataFrame
) -> list[Column]:
    """Write a filtered copy of one table, re-read it to list unparseable rows, and return counts as literal columns.

    Row counts are collected as metrics during the two writes. Only the distinct patient count needs an extra pass.
    """
    spark, (spec, extract_patient), file_name = (
        source.spark,
        _get_table_specs()[name],
        f"{name}.parquet",
    )
    source_df = spark.read.parquet((source / file_name).path)
    # Records already have a patient id column, so staging them would not save any parsing.
    extracted_df = (
        extract_patient(source_df)
        if spec is schemas.RECORDS
        else stage(extract_patient(source_df))
    )
    flagged_df = salted_join(
        extracted_df,
        listed,
        ["_patient"],
        estimate_hot_keys(extracted_df, ["_patient"]),
        "left",
    )

    def write_copy(df: DataFrame) -> None:
        df.filter("_listed is null").select(*source_df.columns).write.parquet(
            (target / file_name).path
        )

    def write_review(df: DataFrame) -> None:
        df.filter("_unreadable").select(*spec.key).write.parquet(
            (target / "review" / name).path
        )

    counts = run_with_metrics(
        flagged_df, ["count(*) as rows_before", "count(_listed) as erased"], write_copy
    )
    [counts["erased_patients"]] = (
        flagged_df.filter("_listed").agg(count_distinct("_patient")).first()
    )
    copy_df = extract_patient(
        spark.read.schema(source_df.schema).parquet((target / file_name).path)
    )
    counts |= run_with_metrics(
        copy_df,
        ["count(*) as rows_after", "count_if(_unreadable) as unreadable"],
        write_review,
    )
    count_columns = (
        lit(count).cast("bigint").alias(column) for column, count in counts.items()
    )
    return [lit(name).alias("table_name"), *count_columns]
