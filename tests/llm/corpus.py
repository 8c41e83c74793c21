"""Small corpora with the cases that break text operators. All text here is made up for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  two",
    "\n\nlead and trail\n\n",
    "no break space\x1cand\x85more",
    "ÉCOLE école ΟΔΟΣ İstanbul 漢字 😀😀 é",
    "nul\x00byte 123 #$% <b>",
    "la " * 300,
]

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "_spans",
    "_repeats",
    "_kept",
    "_computed",
    "row",
    "count",
    "hash",
    "bucket",
    "position",
    "digest",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, count: int, vocabulary: int = 50_000
) -> list[str]:
    """Generate random words that contain only letters."""
    digits_to_letters = str.maketrans("0123456789", "aeioutnrsl")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(count)
    ]


def make_near_duplicate(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `original` with `num_edits` words replaced at random."""
    words = list(original)
    for index in rng.sample(range(len(words)), num_edits):
        [words[index]] = generate_words(rng, 1)
    return words


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with three partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def build_rows_with_edge_cases(texts: Iterable[str]) -> list[tuple]:
    """Build (doc_id, text) rows from `texts` and two copies of the edge-case texts.

    The result includes negative and positive IDs, duplicate rows and a row with a null ID.
    """
    rows = [
        (index - 5, text)
        for index, text in enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    ]
    return [*rows, rows[0], rows[-1], (None, rows[0][1])]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(table: pa.Table) -> None:
    assert all(
        set(table[name].to_pylist()) == {f"my {name}"} for name in CONFLICTING_COLUMNS
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`."""
    return sorted(
        rows, key=lambda row: [(type(value).__name__, value) for value in row]
    )
