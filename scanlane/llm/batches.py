"""Vectorized helpers for Arrow text batches on executors: word splitting, window hashing and bucket packing."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scanlane.llm.columns import unique_column_name

Batches = Iterator[pa.RecordBatch]

# Bytes of text a task processes at a time. Intermediate arrays use about 20x as much memory.
SLICE_BYTES = 4 * 2**20

_MAX_BUCKET_TASKS = 2**17

# Odd 64-bit constants: the golden ratio, and a multiplier from the SplitMix64 finalizer.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, casting `doc_id` to the bigint type that the UDFs expect."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), col("text").alias("text")
    )


def estimate_bucket_count(df: DataFrame, total_size: int, bucket_size: int) -> int:
    """Return enough buckets to hold at most about `bucket_size` each.

    The count is at least `spark.sql.shuffle.partitions`, so that all executors get work.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, -(-total_size // bucket_size))


def group_by_bucket(packed_df: DataFrame, n_buckets: int) -> GroupedData:
    """Group packed rows with one partition per bucket, so more data means more tasks rather than larger ones."""
    bucketed_df = packed_df.withColumn("bucket", col("bucket").cast("int"))
    return bucketed_df.repartitionById(
        min(n_buckets, _MAX_BUCKET_TASKS), "bucket"
    ).groupBy("bucket")


def with_arrow_columns(
    docs: DataFrame,
    compute: Callable[[Batches], Iterable[dict]],
    output_ddl: str,
    **inputs: Column,
) -> DataFrame:
    """Add the columns declared in `output_ddl` using an Arrow UDF.

    `compute` receives batches of `inputs` and yields a dict of output columns per batch, preserving row order.
    Only the input columns are sent to Python, and only once, regardless of downstream filters.
    """
    spark_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(map(pa.RecordBatch.from_struct_array, structs)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema).to_struct_array()
        release_memory()

    udf_input = struct(*(column.alias(name) for name, column in inputs.items()))
    temp_col = unique_column_name(docs, "_computed")
    computed = docs.withColumn(
        temp_col,
        arrow_udf(compute_batches, spark_schema).asNondeterministic()(udf_input),
    )
    return computed.withColumns(
        {name: col(temp_col)[name] for name in spark_schema.names}
    ).drop(temp_col)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices of about `limit` bytes or list elements of `column`. Rows are never split."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(run_bounds(sizes_to_offsets(sizes)[:-1] // limit)):
            yield batch.slice(start, end - start)
        release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. Spark keeps idle Python workers, which would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls become empty bytes."""
    return texts.cast(pa.binary()).fill_null(b"").to_pylist()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
    return (
        word_lists.values.filter(non_empty),
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(encoded.dictionary)), np.uint64
    )
    return hashes[encoded.indices.to_numpy()]


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values in log(width) passes by combining overlapping halves."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer that distributes 64-bit integers evenly over the uint64 range."""
    mixed = values.view(np.uint64) * _MIX_MULTIPLIER
    mixed ^= mixed >> 32
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` hashes."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix_hash64(left * _GOLDEN_RATIO_64 + right)
    )


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start position within that row for each `width`-word window of a single text."""
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    row_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(window_counts)[row_indices],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the given ranges and the index of the range each value belongs to."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
        range_indices,
    )


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total length."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def pack_buckets(
    buckets: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Pack values into one row of list columns per `bucket`, which shuffles much faster than one row per value."""
    order = np.argsort(buckets, kind="stable")
    offsets = run_bounds(buckets[order])
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values.take(order))
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int64), **list_columns}
    )


def unpack_buckets(
    packed_rows: pa.Table | pa.RecordBatch, *columns: str
) -> list[np.ndarray]:
    """Flatten the given list columns of packed rows into one NumPy array each."""
    return [
        pc.list_flatten(packed_rows[name]).to_numpy(zero_copy_only=False)
        for name in columns
    ]
