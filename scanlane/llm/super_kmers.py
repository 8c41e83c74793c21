"""Split texts into word-level super-k-mers and find duplicate windows within a bucket.

A window's minimiser is the minimum hash of its short word n-grams. Identical windows share a minimiser,
as do most adjacent windows. A run of consecutive windows with the same minimiser, a super-k-mer, can
therefore be shuffled as a single string (Deorowicz et al., "KMC 2", Bioinformatics 2015).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scanlane.llm.batches import (
    hash_words,
    run_bounds,
    sliding_reduce,
    split_words,
    window_hashes,
    window_starts,
)


class Spans(NamedTuple):
    """Half-open word ranges [`start`, `end`) within documents, sorted by `doc_id` and `start`."""

    doc_id: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, indexer: np.ndarray) -> Spans:
        return Spans(*(column[indexer] for column in self))

    def elsewhere(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Return a mask of span pairs at different positions, so a duplicate input row does not match itself."""
        return (self.doc_id[left_idx] != self.doc_id[right_idx]) | (
            self.start[left_idx] != self.start[right_idx]
        )

    def merged(self) -> Spans:
        """Merge overlapping and adjacent spans within each document."""
        is_boundary = np.ones(len(self.start) + 1, bool)
        is_boundary[1:-1] = (self.doc_id[1:] != self.doc_id[:-1]) | (
            self.start[1:] > self.end[:-1]
        )
        return Spans(
            self.doc_id[is_boundary[:-1]],
            self.start[is_boundary[:-1]],
            self.end[is_boundary[1:]],
        )


def cut(
    batch: pa.RecordBatch, window: int, minimiser_words: int, hot: np.ndarray
) -> tuple[np.ndarray, Spans, pa.Array]:
    """Split (doc_id, text) rows into super-k-mers and return the partition key, span and text of each.

    To mitigate skew, a window whose minimiser is in `hot` is keyed by its own hash instead. This
    distributes the many distinct windows containing a common phrase across all buckets.
    """
    batch = batch.sort_by("doc_id")
    words, bounds = split_words(batch["text"])
    hashes = hash_words(words)
    row_idx, starts = window_starts(bounds, window)
    positions = bounds[row_idx] + starts
    keys = sliding_reduce(
        window_hashes(hashes, minimiser_words), window - minimiser_words + 1, np.minimum
    )[positions]
    if len(hot):
        is_hot = hot[np.searchsorted(hot, keys) % len(hot)] == keys
        keys[is_hot] = window_hashes(hashes, window)[positions[is_hot]]

    run_offsets = run_bounds(row_idx, keys)
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    spans = Spans(
        batch["doc_id"].to_numpy()[row_idx[first]], starts[first], starts[last] + window
    )
    return (
        keys[first],
        spans,
        _join_word_ranges(words, positions[first], positions[last] + window),
    )


def _join_word_ranges(
    words: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Concatenate each word range into one string, with a space after every word."""
    padded_words = pc.binary_join_element_wise(words, "", " ")
    offsets = np.frombuffer(padded_words.buffers()[1], np.int32)
    data = padded_words.buffers()[2].to_pybytes()
    byte_ranges = zip(offsets[starts].tolist(), offsets[ends].tolist())
    return pa.array([data[start:end] for start, end in byte_ranges], pa.binary()).view(
        pa.string()
    )


def deduplicate_super_kmers(
    spans: Spans, strings: pa.Array
) -> tuple[np.ndarray, Spans]:
    """Return the index of each distinct super-k-mer's first occurrence, and the merged spans of the duplicates."""
    codes = strings.dictionary_encode().indices.to_numpy()
    first_idx = np.unique(codes, return_index=True)[1]
    return (
        first_idx,
        spans.take(spans.elsewhere(np.arange(len(codes)), first_idx[codes])).merged(),
    )


def find_repeated_windows(spans: Spans, strings: pa.Array, window: int) -> Spans:
    """Return the merged spans of all windows in these super-k-mers that also occur at an earlier position.

    Windows are sorted by hash, then compared word by word with the earliest window that has the same hash.
    Mismatches are regrouped and compared with each other, so hash collisions cannot affect the result.
    """
    words, bounds = split_words(strings)
    codes = words.dictionary_encode().indices.to_numpy()
    row_idx, offsets = window_starts(bounds, window)
    positions = bounds[row_idx] + offsets
    starts = spans.start[row_idx] + offsets
    windows = Spans(spans.doc_id[row_idx], starts, starts + window)
    hashes = window_hashes(codes.astype(np.uint64), window)[positions]

    is_duplicate = np.zeros(len(positions), bool)
    pending = np.argsort(hashes)
    while len(pending):
        run_offsets = run_bounds(hashes[pending])
        first_idx = np.repeat(
            np.minimum.reduceat(pending, run_offsets[:-1]), np.diff(run_offsets)
        )
        pending, first_idx = (
            pending[pending != first_idx],
            first_idx[pending != first_idx],
        )
        pending_pos, first_pos = positions[pending], positions[first_idx]
        is_match = np.all(
            [codes[pending_pos + i] == codes[first_pos + i] for i in range(window)],
            axis=0,
        )
        is_duplicate[pending[is_match & windows.elsewhere(pending, first_idx)]] = True
        pending = pending[~is_match]
    return windows.take(is_duplicate).merged()
