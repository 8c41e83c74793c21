"""Exact substring deduplication using super-k-mer partitioning.

Word windows are bucketed by minimiser, then sorted within each bucket to find duplicates. Adjacent
windows are shuffled as a single string, so the text is replicated about three times rather than once
per word in a window. The shuffled text is also compressed.

To keep buckets small under skew, super-k-mers are deduplicated both before and after the shuffle, and
windows with a hot minimiser are partitioned by their own hash instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

from scanlane.llm.batches import (
    Batches,
    as_bytes,
    estimate_bucket_count,
    group_by_bucket,
    select_id_and_text,
    pack_buckets,
    mix_hash64,
    slice_batches,
    unpack_buckets,
    with_arrow_columns,
)
from scanlane.llm.columns import unique_column_name
from scanlane.llm.super_kmers import (
    Spans,
    cut,
    deduplicate_super_kmers,
    find_repeated_windows,
)
from scanlane.sources.scratch import stage, staged_result

BUCKET_BYTES = 8 * 2**20

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_PACKED_SCHEMA = "bucket bigint, doc_id array<bigint>, start array<bigint>, end array<bigint>, words binary"
# Maximum number of minimisers treated as hot keys. Caps the broadcast list at 8 MB.
_MAX_HOT_MINIMISERS = 2**20
# A batch reports a minimiser as a hot key candidate if it occurs in at least this many distinct super-k-mers.
_MIN_HOT_RUNS = 3
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 20,
    minimiser_words: int = 4,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove from `text` every word covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by position in the document. Duplicates are detected on
    the original input, so the first occurrence of a passage is kept. Each word is removed together with
    its trailing whitespace, and the rest of the text is preserved.

    Adds `n_words` (before removal), `n_removed` and `removed_spans`, the disjoint ranges of removed
    word indices. Null texts, texts shorter than a window and rows with a null `doc_id` are unchanged.
    """
    spans_df = repeated_spans(
        docs, window=window, minimiser_words=minimiser_words, bucket_bytes=bucket_bytes
    )
    spans_col = unique_column_name(docs, "_spans")
    joined_df = docs.join(
        spans_df.withColumnRenamed("spans", spans_col), "doc_id", "left"
    )
    schema = (
        f"text string, n_words bigint, n_removed bigint, removed_spans {_SPANS_TYPE}"
    )
    return with_arrow_columns(
        joined_df,
        _remove_spans_from_batches,
        schema,
        text=col("text"),
        spans=col(spans_col),
    ).drop(spans_col)


@staged_result
def repeated_spans(
    docs: DataFrame,
    *,
    window: int = 20,
    minimiser_words: int = 4,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return `doc_id` and the sorted, possibly overlapping word `spans` that duplicate earlier windows.

    `doc_id` is read as a 64-bit integer. Even a very long text is loaded in full, using roughly twenty
    times its size in memory.

    Args:
        window: Number of words per window.
        minimiser_words: Number of words per minimiser. Lower values reduce shuffle size but increase bucket skew.
        bucket_bytes: Approximate size of the packed text that a task sorts at a time.
    """
    if window < 1 or minimiser_words < 1:
        raise ValueError("window and minimiser_words must be positive")
    window_sizes = window, min(minimiser_words, window)
    texts_df = select_id_and_text(docs).filter("doc_id is not null")
    num_buckets, hot_minimisers = _plan_buckets(texts_df, window_sizes, bucket_bytes)
    hot_broadcast = docs.sparkSession.sparkContext.broadcast(hot_minimisers)

    def pack_super_kmers(batches: Batches) -> Batches:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in slice_batches(batches):
            keys, spans, strings = cut(batch, *window_sizes, hot_broadcast.value)
            first_idx, duplicate_spans = deduplicate_super_kmers(spans, strings)
            packed = pack_buckets(
                keys[first_idx] % num_buckets,
                **spans.take(first_idx)._asdict(),
                words=strings.take(first_idx),
            )
            compressed = [
                compress(lines)
                for lines in as_bytes(pc.binary_join(packed["words"], "\n"))
            ]
            yield packed.drop_columns("words").append_column(
                "words", pa.array(compressed, pa.binary())
            )
            # Known duplicates only pass through a bucket, so shuffle their spans without the text.
            packed = pack_buckets(
                mix_hash64(duplicate_spans.doc_id) % num_buckets,
                **duplicate_spans._asdict(),
            )
            yield packed.append_column("words", pa.nulls(len(packed), pa.binary()))

    def find_duplicate_spans(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deduplicated_batches = []
        for batch in packed_batches:
            yield _rows(
                Spans(
                    *unpack_buckets(
                        batch.filter(batch["words"].is_null()), *Spans._fields
                    )
                )
            )
            spans, strings = _to_spans_and_words(
                _unpack_super_kmers(batch.filter(batch["words"].is_valid()))
            )
            first_idx, duplicate_spans = deduplicate_super_kmers(spans, strings)
            deduplicated_batches.append(
                _rows(spans.take(first_idx)).append_column(
                    "words", strings.take(first_idx)
                )
            )
            yield _rows(duplicate_spans)
        yield _rows(
            find_repeated_windows(
                *_to_spans_and_words(pa.concat_batches(deduplicated_batches)), window
            )
        )

    packed_df = texts_df.mapInArrow(pack_super_kmers, _PACKED_SCHEMA)
    spans_df = group_by_bucket(packed_df, num_buckets).applyInArrow(
        find_duplicate_spans, "doc_id bigint, start bigint, end bigint"
    )
    return spans_df.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _plan_buckets(
    texts_df: DataFrame, window_sizes: tuple[int, int], bucket_bytes: int
) -> tuple[int, np.ndarray]:
    """Return the bucket count and the sorted hot minimisers, each of which would fill over half a bucket."""

    def compute_minimiser_sizes(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            keys, spans, strings = cut(batch, *window_sizes, np.empty(0, np.uint64))
            first_idx, _ = deduplicate_super_kmers(spans, strings)
            keys, key_idx, counts = np.unique(
                keys[first_idx], return_inverse=True, return_counts=True
            )
            sizes = np.bincount(
                key_idx, pc.binary_length(strings).to_numpy()[first_idx]
            ).astype(np.int64)
            is_frequent = counts >= _MIN_HOT_RUNS
            # Aggregate the remaining minimisers under a null key.
            minimisers = pa.array([*keys[is_frequent].view(np.int64), None], pa.int64())
            yield pa.record_batch(
                {
                    "minimiser": minimisers,
                    "size": [*sizes[is_frequent], sizes[~is_frequent].sum()],
                }
            )

    sizes_df = texts_df.mapInArrow(
        compute_minimiser_sizes, "minimiser bigint, size bigint"
    )
    sizes_df = stage(sizes_df.groupBy("minimiser").agg(F.sum("size").alias("size")))
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
    num_buckets = estimate_bucket_count(texts_df, total_bytes, bucket_bytes)
    hot_df = sizes_df.filter(
        col("minimiser").isNotNull() & (col("size") > total_bytes / num_buckets / 2)
    )
    hot_minimisers = (
        hot_df.orderBy(desc("size"))
        .limit(min(2 * num_buckets, _MAX_HOT_MINIMISERS))
        .toArrow()["minimiser"]
    )
    return num_buckets, np.sort(hot_minimisers.to_numpy().view(np.uint64))


def _rows(spans: Spans) -> pa.RecordBatch:
    return pa.record_batch(spans._asdict())


def _unpack_super_kmers(packed: pa.RecordBatch) -> pa.RecordBatch:
    """Decompress a packed batch and explode it into one row per super-k-mer."""
    lines = pa.array(
        map(zstandard.ZstdDecompressor().decompress, as_bytes(packed["words"])),
        pa.binary(),
    )
    strings = pc.split_pattern(lines, "\n").flatten().view(pa.string())
    return _rows(Spans(*unpack_buckets(packed, *Spans._fields))).append_column(
        "words", strings
    )


def _to_spans_and_words(batch: pa.RecordBatch) -> tuple[Spans, pa.Array]:
    batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    return Spans(*(batch[name].to_numpy() for name in Spans._fields)), batch["words"]


def _remove_spans_from_batches(batches: Batches) -> Iterator[dict]:
    for batch in slice_batches(batches):
        texts = as_bytes(batch["text"])
        merged_spans = [
            _merge_overlapping_spans(spans or [])
            for spans in batch["spans"].to_pylist()
        ]
        cleaned_texts = [
            _remove_spans(text, spans) if spans else text
            for text, spans in zip(texts, merged_spans)
        ]
        null_mask = batch["text"].is_null().to_numpy(zero_copy_only=False)
        yield {
            "text": pa.array(cleaned_texts, pa.binary(), mask=null_mask).view(
                pa.string()
            ),
            "n_words": [len(text.split()) for text in texts],
            "n_removed": [
                sum(span["end"] - span["start"] for span in spans)
                for spans in merged_spans
            ],
            "removed_spans": merged_spans,
        }


def _merge_overlapping_spans(spans: list[dict]) -> list[dict]:
    merged: list[dict] = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    tokens = _WORD_AND_SPACE_PATTERN.findall(text)
    output_tokens = [text[: len(text) - len(text.lstrip())]]
    prev_end = 0
    for span in spans:
        output_tokens += tokens[prev_end : span["start"]]
        prev_end = span["end"]
    return b"".join(output_tokens + tokens[prev_end:])
