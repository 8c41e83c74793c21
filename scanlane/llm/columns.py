"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    from_json,
    get,
    lit,
    regexp_extract_all,
    sequence,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_CHARS = " \t\n\v\f\r"


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark would otherwise re-evaluate it for each reference, and for each element inside a lambda.
    """
    return F.transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to `count` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal that is a single node in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def bisect_right(bounds: Sequence[int], value: Column) -> Column:
    """Count the sorted bounds that are at most `value`, using binary search. Returns 0 for null."""
    bounds_array = long_array_literal(bounds)
    steps = lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])

    def search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(bounds_array, index + step - 1) <= target, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    return bind_once(value, search)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that may filter rows or modify `text`, and return exactly the columns of `docs`.

    Columns other than `doc_id` and `text` are temporarily renamed so that the transform cannot overwrite them.
    """
    temp_names = [
        name if name in ("doc_id", "text") else f"_kept_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)
