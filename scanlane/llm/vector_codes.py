"""Product quantisation of integer vectors, trained with cover-tree-accelerated k-means (Lloyd's algorithm).

Each vector is split into contiguous subvectors (parts), and each part is encoded in one byte as the index
of the nearest centroid (entry) in its codebook. Every task builds one cover tree per part for each block of
its rows; see `cover_tree`. The trees are built once and staged. Each k-means iteration reads them back,
assigns whole subtrees to centroids, and shuffles one count and sum per centroid and task. Vectors are never
shuffled, and since all arithmetic is on integers, the result is independent of the input partitioning.

A row is dropped if its vector is null or empty, contains a null, does not have the most common length, or
has an element large enough that a squared distance could overflow 64 bits. Rows are not deduplicated. Use
`vectors.to_fixed_point` to convert floating-point vectors to integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, posexplode

from scanlane.llm.batches import Batches, with_arrow_columns
from scanlane.llm.cover_tree import CoverTree, build_tree
from scanlane.llm.vectors import (
    as_lists,
    as_matrix,
    filter_valid_vectors,
    most_common_length,
    write_model,
)
from scanlane.sources.scratch import stage, staging_scope

BLOCK_ROWS = 8192
_MAX_CODEBOOK_ENTRIES = 256
_TREES_SCHEMA = "part bigint, " + ", ".join(
    f"{name} array<{'double' if name == 'radii' else 'bigint'}>"
    for name in CoverTree._fields
)


@dataclass(frozen=True)
class Codebooks:
    """One matrix per part, with one row per centroid. The total size is at most that of 256 vectors."""

    parts: tuple[np.ndarray, ...]

    @property
    def length(self) -> int:
        """The dimension of the vectors these codebooks encode."""
        return sum(centroids.shape[1] for centroids in self.parts)

    def sha256(self) -> str:
        """Return a fingerprint of the codebooks: the SHA-256 digest of all values, comma-separated in order."""
        return sha256(
            ",".join(
                str(value) for centroids in self.parts for value in centroids.flat
            ).encode()
        ).hexdigest()


@staging_scope()
def train_codebooks(
    rows: DataFrame,
    column: str = "embedding",
    *,
    parts: int = 4,
    entries: int = _MAX_CODEBOOK_ENTRIES,
    rounds: int = 4,
) -> Codebooks:
    """Train the codebooks on all valid vectors.

    Centroids are initialised from the vectors with the lowest `vec_id`, with ties broken by vector and null
    ids last. Fewer rows than `entries` yield fewer centroids, and an empty table yields no codebooks. Each
    iteration sets a centroid to the floored mean of its assigned subvectors; centroids of empty clusters are
    unchanged. If `parts` does not divide the vector length, the leading parts get one extra element.
    """
    if parts < 1 or rounds < 0 or not 1 <= entries <= _MAX_CODEBOOK_ENTRIES:
        raise ValueError(
            f"parts must be positive, rounds not negative, and entries from 1 to {_MAX_CODEBOOK_ENTRIES}"
        )
    dim = most_common_length(rows, column)
    vectors_df = _filter_encodable(rows, column, dim).select(
        "vec_id", col(column).cast("array<bigint>").alias("vector")
    )
    seeds = (
        _take_lowest_ids(vectors_df, entries)
        .orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(entries)
        .collect()
    )
    if not seeds:
        return Codebooks(())
    codebooks = Codebooks(
        tuple(
            np.array_split(
                np.array([seed.vector for seed in seeds]), min(parts, dim), axis=1
            )
        )
    )
    trees_df = stage(
        _build_cover_trees(vectors_df.select("vector"), dim, len(codebooks.parts))
    )
    for _ in range(rounds):
        codebooks = _run_lloyd_iteration(trees_df, codebooks)
    return codebooks


def encode_vectors(
    rows: DataFrame, codebooks: Codebooks, column: str = "embedding"
) -> DataFrame:
    """Return the valid rows with `code` (one byte per part) and `error` (the squared reconstruction error).

    Ties between equidistant centroids are broken by the lowest index.
    """

    def encode(batches: Batches) -> Iterator[dict]:
        for block in _iter_blocks(batches, codebooks.length, len(codebooks.parts)):
            codes = np.zeros((len(block[0]), len(block)), np.uint8)
            errors = 0
            for part, (points, centroids) in enumerate(zip(block, codebooks.parts)):
                tree, order = build_tree(points)
                codes[order, part] = tree.labels(centroids)
                errors += ((points - centroids[codes[:, part]]) ** 2).sum(axis=1)
            yield {"code": list(map(bytes, codes)), "error": errors}

    vector = col(column).cast("array<bigint>")
    return with_arrow_columns(
        _filter_encodable(rows, column, codebooks.length),
        encode,
        "code binary, error bigint",
        vector=vector,
    )


def decode_vectors(rows: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add `decoded`, the vector reconstructed from `code`; null if `code` is null or invalid for these codebooks."""
    sizes = list(map(len, codebooks.parts))

    def reconstruct_vector(code: bytes | None) -> np.ndarray | None:
        if (
            not code
            or len(code) != len(sizes)
            or any(index >= size for index, size in zip(code, sizes))
        ):
            return None
        return np.concatenate(
            [centroids[index] for centroids, index in zip(codebooks.parts, code)]
        )

    def decode(batches: Batches) -> Iterator[dict]:
        return (
            {"decoded": list(map(reconstruct_vector, batch["code"].to_pylist()))}
            for batch in batches
        )

    return with_arrow_columns(rows, decode, "decoded array<bigint>", code=col("code"))


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write the codebooks to a new (part, entry, centre) table so later jobs can encode vectors or decode codes."""
    schema = pa.schema(
        {"part": pa.int32(), "entry": pa.int32(), "centre": pa.list_(pa.int64())}
    )
    rows = [
        {"part": part, "entry": entry, "centre": centroid}
        for part, centroids in enumerate(codebooks.parts)
        for entry, centroid in enumerate(centroids.tolist())
    ]
    write_model(spark, pa.Table.from_pylist(rows, schema), path)


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load codebooks written by `save_codebooks`."""
    centroid_rows = spark.read.parquet(path).select("part", "entry", "centre").collect()
    rows_by_part = groupby(sorted(centroid_rows), lambda row: row.part)
    return Codebooks(
        tuple(np.array([row.centre for row in rows]) for _, rows in rows_by_part)
    )


def _filter_encodable(rows: DataFrame, column: str, dim: int) -> DataFrame:
    return filter_valid_vectors(rows, column, dim, limit=isqrt(2**61 // max(dim, 1)))


def _take_lowest_ids(vectors_df: DataFrame, k: int) -> DataFrame:
    """Return the rows with the `k` lowest ids, including ties, or all rows if fewer than `k` have an id.

    A direct top-k sends k rows from every task to the driver, which adds up to a fixed fraction of the table.
    Computing the id cutoff on the executors first leaves most tasks with no vectors to send.
    """
    lowest_ids_df = vectors_df.select("vec_id").dropna().orderBy("vec_id").limit(k)
    num_ids, max_id = lowest_ids_df.agg(F.count("*"), F.max("vec_id")).first()
    return vectors_df.filter(col("vec_id") <= max_id) if num_ids == k else vectors_df


def _iter_blocks(batches: Batches, dim: int, parts: int) -> Iterator[list[np.ndarray]]:
    """Yield a partition's vectors in blocks, each split into one matrix per part."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            yield np.array_split(
                as_matrix(batch["vector"].slice(start, BLOCK_ROWS), dim), parts, axis=1
            )


def _build_cover_trees(vectors_df: DataFrame, dim: int, parts: int) -> DataFrame:
    """Build a cover tree for each block and `part`, serialised as one row of arrays."""

    def build_partition_trees(batches: Batches) -> Batches:
        for block in _iter_blocks(batches, dim, parts):
            trees = [build_tree(points)[0] for points in block]
            arrays = {
                name: [getattr(tree, name).ravel() for tree in trees]
                for name in CoverTree._fields
            }
            yield pa.record_batch({"part": list(range(parts)), **arrays})

    return vectors_df.mapInArrow(build_partition_trees, _TREES_SCHEMA)


def _run_lloyd_iteration(trees_df: DataFrame, codebooks: Codebooks) -> Codebooks:
    def compute_partial_sums(batches: Batches) -> Batches:
        counts = [np.zeros(len(centroids), np.int64) for centroids in codebooks.parts]
        sums = [np.zeros_like(centroids) for centroids in codebooks.parts]
        for batch in batches:
            for row_idx, part in enumerate(batch["part"].to_pylist()):
                points, *node_arrays = (
                    batch[name][row_idx].values.to_numpy() for name in CoverTree._fields
                )
                centroids = codebooks.parts[part]
                count, total = CoverTree(
                    points.reshape(-1, centroids.shape[1]), *node_arrays
                ).totals(centroids)
                counts[part] += count
                sums[part] += total
        for part, (count, total) in enumerate(zip(counts, sums)):
            nonempty = np.flatnonzero(count)
            columns = {
                "part": np.full(len(nonempty), part),
                "entry": nonempty,
                "n": count[nonempty],
                "sums": as_lists(total[nonempty]),
            }
            yield pa.record_batch(columns)

    partial_sums_df = trees_df.mapInArrow(
        compute_partial_sums, "part bigint, entry bigint, n bigint, sums array<bigint>"
    )
    totals_df = (
        partial_sums_df.select(
            "part", "entry", "n", posexplode("sums").alias("place", "total")
        )
        .groupBy("part", "entry", "place")
        .agg(F.sum(col("total").cast("decimal(38, 0)")), F.sum("n"))
    )
    new_centroids = [centroids.copy() for centroids in codebooks.parts]
    for part, entry, position, total, count in zip(
        *totals_df.toArrow().to_pydict().values()
    ):
        new_centroids[part][entry, position] = int(total) // count
    return Codebooks(tuple(new_centroids))
