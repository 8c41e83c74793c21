"""Field validation rules for imaging records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    struct,
    substring,
    transform,
    when,
)

from scanlane.schemas import ERRORS_TYPE, MODALITIES


def is_known_modality() -> Column:
    """Check whether `modality` exactly matches one of `MODALITIES`. Null input yields null."""
    return col("modality").isin(*MODALITIES)


def has_value(column: str) -> Column:
    """Check that a string column is neither null nor empty."""
    return col(column).isNotNull() & (col(column) != "")


def is_valid_thickness() -> Column:
    """Check that `slice_thickness` is finite and positive. NaN fails because Spark orders it above infinity."""
    thickness = col("slice_thickness")
    return (thickness > 0) & (thickness < float("inf"))


def parse_study_date() -> Column:
    """Parse `study_date` strictly as YYYY-MM-DD, returning null unless it is a valid date in year 1 or later."""
    date_str = col("study_date")
    return when(
        date_str.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        date_str.try_cast("date"),
    )


def format_month(date_col: Column) -> Column:
    """Format a date as YYYY-MM."""
    return substring(date_col.cast("string"), 1, 7)


def build_error_array(error_codes: Mapping[str, Column]) -> Column:
    """Build an array of (field, code) structs for the non-null error codes, in input order."""
    empty_array = array().cast(ERRORS_TYPE)
    entries = [
        when(
            code.isNotNull(),
            array(struct(lit(field).alias("field"), code.alias("code"))),
        ).otherwise(empty_array)
        for field, code in error_codes.items()
    ]
    return concat(*entries)


def format_errors() -> Column:
    """Format `errors` as comma-separated `field:code` pairs."""
    pairs = transform(
        "errors", lambda error: concat_ws(":", error["field"], error["code"])
    )
    return array_join(pairs, ",")
