"""Word-shingle sets of documents, and counts of the shingles unique to each document.

Each shingle is represented by a 64-bit hash, and each set by a 128-bit fingerprint of those hashes.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from scanlane.llm.batches import (
    Batches,
    estimate_bucket_count,
    group_by_bucket,
    hash_words,
    sizes_to_offsets,
    pack_buckets,
    run_bounds,
    mix_hash64,
    slice_batches,
    split_words,
    unpack_buckets,
    window_hashes,
)

_BUCKET_SHINGLES = 2**20


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

    A text with fewer than `width` words produces a single shingle, and a text with no words produces none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words)
    shingle_hashes = window_hashes(word_hashes, width).view(np.int64)
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start < width:
            # Window hashes only distinguish windows of equal length, so mix in the length.
            sets.append(
                window_hashes(word_hashes[start:end], end - start).view(np.int64)
                ^ (end - start)
            )
        else:
            doc_shingles = np.sort(shingle_hashes[start : end - width + 1])
            sets.append(
                doc_shingles[
                    np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
                ]
            )
    return sets


def compute_set_profiles(docs: DataFrame, width: int) -> DataFrame:
    """Return `doc_id`, `n_shingles` and the shingle set's `fingerprint` for each (doc_id, text) row."""

    def profile_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], width)
            sizes = pa.array(map(len, sets), pa.int64())
            fingerprints = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": fingerprints,
                }
            )

    return docs.mapInArrow(
        profile_batches, "doc_id bigint, n_shingles bigint, fingerprint binary"
    )


def compute_shingle_arrays(docs: DataFrame, width: int) -> DataFrame:
    """Return `doc_id` and the sorted `shingles` array for each (doc_id, text) row."""

    def extract_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], width)
            shingle_lists = pa.ListArray.from_arrays(
                sizes_to_offsets([len(s) for s in sets]), np.concatenate(sets)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": shingle_lists}
            )

    return docs.mapInArrow(extract_shingles, "doc_id bigint, shingles array<bigint>")


def count_singleton_shingles(
    docs: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return `doc_id` and `n_lone`, a lower bound on its shingles found in no other row. Zero counts are omitted.

    Shingles are shuffled in packed form, as a bucket plus a 32-bit key, so a rare hash collision can only
    lower a count. Map-side deduplication emits each shingle once per batch slice, however many documents contain it.
    """
    num_buckets = estimate_bucket_count(docs, total_shingles, _BUCKET_SHINGLES)

    def bucket_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], width)
            shingles = np.concatenate(sets).view(np.uint64)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), [len(s) for s in sets])
            doc_freqs = _count_once_per_value(shingles)
            distinct_idx = np.flatnonzero(doc_freqs)
            keys = shingles[distinct_idx]
            short_keys = keys.astype(np.int32)
            yield pack_buckets(
                (keys >> 32) % num_buckets,
                keys=short_keys,
                owners=doc_ids[distinct_idx],
                lone=doc_freqs[distinct_idx] == 1,
            )

    def count_bucket_singletons(table: pa.Table) -> pa.Table:
        keys, doc_ids, is_local_singleton = unpack_buckets(
            table, "keys", "owners", "lone"
        )
        doc_ids, counts = np.unique(
            doc_ids[is_local_singleton & (_count_once_per_value(keys) == 1)],
            return_counts=True,
        )
        return pa.table(
            pack_buckets(
                mix_hash64(doc_ids) % num_buckets,
                owners=doc_ids,
                counts=counts.astype(np.int32),
            )
        )

    def sum_partial_counts(table: pa.Table) -> pa.Table:
        doc_ids, counts = unpack_buckets(table, "owners", "counts")
        doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_lone": np.bincount(doc_indices, counts).astype(np.int64),
            }
        )

    bucketed_df = docs.filter("doc_id is not null").mapInArrow(
        bucket_shingles,
        "bucket bigint, keys array<int>, owners array<bigint>, lone array<boolean>",
    )
    partial_counts_df = group_by_bucket(bucketed_df, num_buckets).applyInArrow(
        count_bucket_singletons,
        "bucket bigint, owners array<bigint>, counts array<int>",
    )
    return partial_counts_df.groupBy("bucket").applyInArrow(
        sum_partial_counts, "doc_id bigint, n_lone bigint"
    )


def _count_once_per_value(values: np.ndarray) -> np.ndarray:
    """Return an array with each value's frequency at one of its occurrences and zero at the others."""
    order = np.argsort(values)
    bounds = run_bounds(values[order])
    counts = np.zeros(len(values), np.int32)
    counts[order[bounds[:-1]]] = np.diff(bounds)
    return counts
