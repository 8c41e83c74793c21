"""Intake validation. All steps are column expressions, so they work in both batch and streaming queries.

No step drops rows. Each field has a `<field>_fault` column holding the error code of its first
failed check, and `validate_requests` collects these into `errors`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, translate, trim, when

from scanlane.functions.json_fields import (
    as_json,
    as_numeric,
    as_string,
    parse_fields,
    token_column,
)
from scanlane.functions.rules import (
    build_error_array,
    is_known_modality,
    parse_study_date,
)
from scanlane.schemas import RECORD_FIELDS

_FAULT_COLUMNS = {field: f"{field}_fault" for field in ("body", *RECORD_FIELDS)}


def request_value(field: str) -> Column:
    """Convert a parsed field to its intake type: text fields must be strings, and thickness is coerced to a number."""
    value = token_column(field)
    if field != "slice_thickness":
        return as_string(value)
    return (
        when(value == "true", 1.0)
        .when(value == "false", 0.0)
        .otherwise(as_numeric(value))
    )


def parse_events(requests: DataFrame) -> DataFrame:
    """Parse `body` into the record fields and `caller_id`, the unvalidated `event_id` as JSON text.

    A body that is not exactly one JSON object is flagged `malformed` and gets no other error. A field
    is flagged `missing` if its key is absent and `wrong_type` if it cannot be converted. The type of
    the modality is validated by `check_modality`.
    """
    keys = [*RECORD_FIELDS, "event_id"]
    is_malformed = ~col("is_object")
    values = {field: request_value(field) for field in RECORD_FIELDS}
    values["caller_id"] = as_json(token_column("event_id"))
    error_cols = [when(is_malformed, "malformed").alias(_FAULT_COLUMNS["body"])]
    for field in RECORD_FIELDS:
        error_code = when(is_malformed, None).when(
            token_column(field).isNull(), "missing"
        )
        if field != "modality":
            error_code = error_code.when(col(field).isNull(), "wrong_type")
        error_cols.append(error_code.alias(_FAULT_COLUMNS[field]))
    parsed = parse_fields(requests, col("body"), keys).withColumns(values)
    return parsed.select(*requests.columns, *values, *error_cols)


def check_modality(events: DataFrame) -> DataFrame:
    """Flag any modality other than exactly CT, MRI or US as `not_allowed`."""
    return _check(
        events, "modality", "not_allowed", ~is_known_modality().eqNullSafe(True)
    )


def check_thickness(events: DataFrame) -> DataFrame:
    """Flag a zero or negative thickness as `not_positive`. NaN and positive infinity pass."""
    return _check(
        events, "slice_thickness", "not_positive", col("slice_thickness") <= 0
    )


def check_study_date(events: DataFrame) -> DataFrame:
    """Add `study_day`, and flag anything that is not a valid YYYY-MM-DD date as `bad_date`."""
    parsed = events.withColumn("study_day", parse_study_date())
    return _check(parsed, "study_date", "bad_date", col("study_day").isNull())


def _check(
    events: DataFrame, field: str, error_code: str, is_invalid: Column
) -> DataFrame:
    new_error = when(col(_FAULT_COLUMNS["body"]).isNull() & is_invalid, error_code)
    return events.withColumn(
        _FAULT_COLUMNS[field], coalesce(_FAULT_COLUMNS[field], new_error)
    )


def collect_errors(events: DataFrame) -> DataFrame:
    """Replace the `<field>_fault` columns with an `errors` array, in field order, and a `valid` flag."""
    error_codes = {field: col(col_name) for field, col_name in _FAULT_COLUMNS.items()}
    result_cols = {
        "errors": build_error_array(error_codes),
        "valid": coalesce(*error_codes.values()).isNull(),
    }
    return events.withColumns(result_cols).drop(*_FAULT_COLUMNS.values())


def apply_checks(events: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Run the value checks on parsed events. The date rule applies only with `strict_dates`."""
    checked = check_thickness(check_modality(events))
    return collect_errors(check_study_date(checked) if strict_dates else checked)


def validate_requests(requests: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Parse and validate each request's `body`, adding the record fields, `caller_id`, `errors` and `valid`."""
    return apply_checks(parse_events(requests), strict_dates)


def validate_records(records: DataFrame) -> DataFrame:
    """Validate typed records against all rules, adding `errors` and `valid`. Null fields are flagged `missing`."""
    error_cols = {
        _FAULT_COLUMNS[field]: when(col(field).isNull(), "missing")
        for field in RECORD_FIELDS
    }
    error_cols[_FAULT_COLUMNS["body"]] = lit(None).cast("string")
    return apply_checks(records.withColumns(error_cols), strict_dates=True)


def validate_with_repaired_modality(
    requests: DataFrame, strict_dates: bool = False
) -> DataFrame:
    """Validate after trimming spaces from the modality and upper-casing its ASCII letters.

    The original is kept as `sent_modality`. Unicode upper-casing is avoided on purpose: it would
    turn look-alikes, such as the dotless i, into valid letters.
    """
    ascii_lowercase = "abcdefghijklmnopqrstuvwxyz"
    modality_cols = {
        "sent_modality": col("modality"),
        "modality": translate(
            trim("modality"), ascii_lowercase, ascii_lowercase.upper()
        ),
    }
    return apply_checks(parse_events(requests).withColumns(modality_cols), strict_dates)


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into accepted records and rejected requests, which keep their body and errors."""
    accepted = validated.filter("valid").drop("body", "errors", "valid")
    rejected = validated.filter("not valid").drop(*RECORD_FIELDS, "caller_id", "valid")
    return accepted, rejected
