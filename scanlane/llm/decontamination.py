"""Detect benchmark passages in documents using a single Aho-Corasick automaton.

Text is normalised into words: A to Z are lowercased, and any non-alphanumeric ASCII character is
treated as a separator. The automaton contains every word n-gram (window) of every test question and
answer, encoded as word ids (see `automaton`). Each document is scanned once within its partition,
with no shuffle or staging. A very long text is loaded in full, using about twenty times its size in memory.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, octet_length

from scanlane.llm.automaton import NONE, STATE_BYTES, Automaton, build_automaton
from scanlane.llm.batches import (
    Batches,
    as_bytes,
    sizes_to_offsets,
    expand_ranges,
    run_bounds,
    slice_batches,
    split_words,
    with_arrow_columns,
)
from scanlane.llm.columns import apply_preserving_columns

# Enough for about 1.5 million words of test items with a window of ten words.
AUTOMATON_BYTES = 256 * 2**20

_CONTAMINATION_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "hit_spans array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>"
)
_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Flag the words in each `text` that are part of an n-gram match with a benchmark item.

    Adds `n_words`, `n_hit`, `contaminated`, the sorted `item_ids` of the matched items as strings, and
    `hit_spans`: each run of matched words with its character offsets in the original text (end
    exclusive). Null text has no words. An item with a null `item_id` still matches but is not listed.

    Args:
        benchmark: Rows with `item_id` and the `fields`, such as a question and its answer. Each field
            is split into n-grams separately; a field that is null or has no words produces none.
        window: The n-gram size in words. A shorter field forms a single n-gram.
        automaton_bytes: Memory limit for the automaton, on the driver and in each Python worker.
            A benchmark that needs more is rejected, as is one whose raw text exceeds a sixteenth of the limit.
    """
    if window < 1:
        raise ValueError("window must be positive")
    passages = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    passages = passages.filter("text is not null")
    benchmark_bytes = (
        passages.agg(
            F.sum(octet_length(concat_ws(" ", "item_id", "text")) + 1)
        ).first()[0]
        or 0
    )
    if benchmark_bytes * STATE_BYTES > automaton_bytes:
        raise ValueError(
            f"with {benchmark_bytes} bytes of test items, the automaton needs more than {automaton_bytes} bytes"
        )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _build_benchmark_index(passages.toArrow(), window, automaton_bytes)
    )

    def search(batches: Batches) -> Iterator[dict]:
        vocabulary, arrays, items_by_pattern = broadcast_index.value
        return (
            _find_matches(
                batch["text"], vocabulary, Automaton(*arrays), items_by_pattern
            )
            for batch in slice_batches(batches)
        )

    return with_arrow_columns(
        docs, search, _CONTAMINATION_SCHEMA, text=col("text")
    ).withColumn("contaminated", col("n_hit") > 0)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    return apply_preserving_columns(
        docs,
        lambda df: find_contamination(df, benchmark, **options).filter(
            "not contaminated"
        ),
    )


def _words(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    normalised = pa.array(
        [text.translate(_NORMALISATION_TABLE) for text in as_bytes(texts)], pa.binary()
    )
    return split_words(normalised.view(pa.string()))


def _build_benchmark_index(
    passages: pa.Table, window: int, max_bytes: int
) -> tuple[pa.Array, tuple, pa.ListArray]:
    """Return the benchmark's vocabulary, its automaton arrays, and the ids of the items containing each pattern."""
    words, offsets = _words(passages["text"])
    words = words.dictionary_encode()
    lengths = np.diff(offsets)
    widths = np.minimum(lengths, window)
    starts, rows = expand_ranges(
        offsets[:-1], np.where(lengths, lengths - widths + 1, 0)
    )
    automaton, patterns = build_automaton(
        words.indices.to_numpy(), starts, widths[rows], max_bytes
    )
    item_ids = (
        passages["item_id"]
        .combine_chunks()
        .dictionary_encode()
        .take(rows[np.argsort(patterns)])
    )
    return (
        words.dictionary,
        tuple(automaton),
        pa.ListArray.from_arrays(sizes_to_offsets(np.bincount(patterns)), item_ids),
    )


def _find_matches(
    texts: pa.Array,
    vocabulary: pa.Array,
    automaton: Automaton,
    items_by_pattern: pa.ListArray,
) -> dict:
    words, offsets = _words(texts)
    # Insert an out-of-vocabulary sentinel before each text so that matches cannot cross document boundaries.
    word_ids = np.insert(
        pc.index_in(words, vocabulary).fill_null(NONE).to_numpy(), offsets[:-1], NONE
    )
    sentinel_positions = offsets[:-1] + np.arange(len(texts))
    positions, patterns = automaton.search(word_ids)
    order = np.argsort(positions)
    positions = positions[order]
    patterns = patterns[order]
    rows = np.searchsorted(sentinel_positions, positions) - 1

    results = [(0, [], [])] * len(texts)
    for start, end in pairwise(run_bounds(rows)):
        row = rows[start]
        row_patterns = patterns[start:end]
        match_ends = positions[start:end] - sentinel_positions[row]
        spans = _spans(
            as_bytes(texts[row : row + 1])[0],
            match_ends - automaton.widths[row_patterns],
            match_ends,
        )
        # A boilerplate phrase may occur in most items, so deduplicate the patterns before looking up their items.
        item_ids = (
            items_by_pattern.take(np.unique(row_patterns))
            .flatten()
            .dictionary_decode()
            .unique()
            .drop_null()
        )
        results[row] = (
            sum(span[-1] for span in spans),
            sorted(item_ids.to_pylist()),
            spans,
        )
    return {
        "n_words": np.diff(offsets),
        **dict(zip(("n_hit", "item_ids", "hit_spans"), zip(*results))),
    }


def _spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges into spans, with their character offsets in the original text."""
    size = ends.max() + 1
    is_hit = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        > 0
    )
    word_spans = [
        word.span() for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
    ]
    runs = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).tolist()
    return [
        (word_spans[start][0], word_spans[end - 1][1], start, end - start)
        for start, end in runs
    ]
