"""Deduplication of repeated blocks of lines, using content-defined chunks and adjacent line pairs.

A rolling hash is computed over a text's line hashes, and a chunk starts at each local minimum.
Boundaries therefore depend only on nearby lines: a long shared block is split the same way
regardless of its position or what is inserted above it. Chunks average three lines and never
have fewer than two, so a short line that repeats on its own, such as a heading, is kept.
Blank lines are grouped with the preceding line, so spaced paragraphs are chunked like dense ones.

Duplicate chunks are removed first. Short blocks, and the edges of long ones, share their chunks with the
surrounding lines, so adjacent line pairs are compared next, except those inside a removed chunk.

Only blocks with a duplicate hash are compared. Documents that contain one are shuffled once, into buckets
that both comparisons and the final removal join without reshuffling; other documents bypass the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_append,
    array_except,
    array_join,
    array_size,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    forall,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    replace,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from scanlane.llm.columns import (
    WORD_PATTERN,
    index_range,
    bind_once,
    unique_column_name,
)
from scanlane.operators.skew import join_groups
from scanlane.sources.scratch import stage, stage_bucketed, staged_result

# A block is compared on lines [`start`, `end`). Removing it also removes the trailing blank lines up to `stop`.
_SPAN_COLUMNS = ("start", "end", "stop")
# Caps the Bloom filter of candidate documents at 8 MB. Saturation only increases false positives.
_MAX_BLOOM_FILTER_WORDS = 2**20


def remove_repeated_chunks(docs: DataFrame, *, hash_window: int = 2) -> DataFrame:
    """Remove from `text` each block of lines that is byte-identical to an earlier block in the corpus.

    Earlier means in a document with a lower `doc_id`, or entirely above it in the same document. Only blocks
    with at least two non-blank lines are removed, along with their trailing blank lines. Lines are split on
    line feeds, and the remaining lines are unchanged; if none remain, the text is empty.

    Adds `n_lines` (before removal; 0 for a null text), `n_removed_lines`, and `n_chunk_lines` (the number of
    lines removed as whole chunks). Null texts and rows without `doc_id` are unchanged. A very long text is
    held in memory in full, at a few times its size.

    Args:
        hash_window: Number of lines covered by the rolling hash, from 1 to 64.
    """
    if not 1 <= hash_window <= 64:
        raise ValueError("hash_window must be from 1 to 64")
    candidates = _find_duplicate_candidates(docs, hash_window)
    is_candidate = _bloom_filter_predicate(candidates)
    candidate_docs = stage_bucketed(docs.filter(is_candidate), "doc_id")
    repeats_col = unique_column_name(docs, "_repeats")
    kept_col = unique_column_name(docs, "_kept")
    repeats = _find_repeated_lines(candidates, candidate_docs).select(
        "doc_id", struct("line_nos", "in_chunks").alias(repeats_col)
    )
    rows = candidate_docs.join(repeats, "doc_id", "left").unionByName(
        docs.filter(~is_candidate), allowMissingColumns=True
    )
    text = col("text")
    removed = when(text.isNotNull(), col(repeats_col))

    def drop_repeated_lines(lines: Column) -> Column:
        return transform(
            array_except(index_range(size(lines)), removed["line_nos"]),
            lambda i: lines[i],
        )

    kept_lines = when(
        removed.isNotNull(), bind_once(split(text, "\n"), drop_repeated_lines)
    )
    return (
        rows.withColumns({kept_col: kept_lines, "n_lines": _line_count(text)})
        .withColumns(
            {
                "text": coalesce(array_join(kept_col, "\n"), text),
                "n_removed_lines": coalesce(
                    col("n_lines") - array_size(kept_col), lit(0)
                ),
                "n_chunk_lines": coalesce(removed["in_chunks"], lit(0)),
            }
        )
        .drop(repeats_col, kept_col)
    )


def split_into_chunks(text: Column, hash_window: int = 2) -> Column:
    """Split a text into content-defined chunks. Joining them with line feeds restores the text."""

    def build_chunks(lines: Column) -> Column:
        return _join_line_groups(lines, _chunk_starts(lines, hash_window))

    return when(
        text.isNotNull(),
        bind_once(bind_once(split(text, "\n"), _attach_blank_lines), build_chunks),
    )


def _chunk_starts(lines: Column, hash_window: int) -> Column:
    """Return the line group indices that start a chunk. Each chunk has 2+ non-blank lines, unless it is the only one."""

    def compute_rolling_hashes(hashes: Column) -> Column:
        def rotate_hash(line: Column, lag: int) -> Column:
            value = coalesce(get(hashes, line - lag), lit(0))
            return shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, 64 - lag))

        def window_hash(line_hash: Column, line: Column) -> Column:
            return reduce(
                lambda a, b: a.bitwiseXOR(b),
                (rotate_hash(line, lag) for lag in range(1, hash_window)),
                line_hash,
            )

        return transform(hashes, window_hash)

    def has_two_lines_above(line: Column) -> Column:
        # Only the first line group can be blank, as it has no preceding line to attach to.
        return (line > 2) | ((line == 2) & _has_word(lines[0]))

    def find_starts(rolling_hashes: Column) -> Column:
        def is_chunk_start(line: Column) -> Column:
            prev_hash, current_hash, next_hash = (
                get(rolling_hashes, line + offset) for offset in (-1, 0, 1)
            )
            return (line == 0) | (
                (current_hash < prev_hash)
                & (current_hash <= next_hash)
                & has_two_lines_above(line)
            )

        return F.filter(index_range(size(rolling_hashes)), is_chunk_start)

    return bind_once(
        bind_once(
            transform(lines, lambda line: xxhash64(line)), compute_rolling_hashes
        ),
        find_starts,
    )


def _spans(lines: Column, hash_window: int) -> Column:
    """Return the spans of all chunks with at least two non-blank lines, and of all adjacent non-blank line pairs.

    `inside` is the start of the chunk containing a pair, -1 for a pair across a chunk boundary, and null for a chunk.
    """

    def make_span(*line_nos: Column) -> Column:
        return struct(
            *(
                line_no.cast("int").alias(name)
                for line_no, name in zip(line_nos, (*_SPAN_COLUMNS, "inside"))
            )
        )

    def build_spans(group_starts: Column) -> Column:
        def build_chunk_spans(first: Column, end: Column) -> Column:
            def make_pair_span(i: Column) -> Column:
                inside = when(i + 1 < end, group_starts[first]).otherwise(-1)
                return make_span(
                    group_starts[i],
                    group_starts[i + 1] + 1,
                    group_starts[i + 2],
                    inside,
                )

            def is_pair_start(i: Column) -> Column:
                return (i < size(group_starts) - 2) & ((i > 0) | _has_word(lines[0]))

            pairs = transform(
                F.filter(sequence(first, end - 1), is_pair_start), make_pair_span
            )
            chunk = make_span(
                group_starts[first], group_starts[end], group_starts[end], lit(None)
            )
            return bind_once(
                pairs,
                lambda pair_spans: when(
                    size(pair_spans) > 0, array_append(pair_spans, chunk)
                ).otherwise(pair_spans),
            )

        def flatten_chunk_spans(bounds: Column) -> Column:
            return flatten(
                transform(
                    index_range(size(bounds) - 1),
                    lambda i: build_chunk_spans(bounds[i], bounds[i + 1]),
                )
            )

        starts = bind_once(
            _attach_blank_lines(lines),
            lambda line_groups: _chunk_starts(line_groups, hash_window),
        )
        return bind_once(
            array_append(starts, size(group_starts) - 1), flatten_chunk_spans
        )

    return bind_once(array_append(_line_group_starts(lines), size(lines)), build_spans)


def _attach_blank_lines(lines: Column) -> Column:
    """Group the first line and each non-blank line with the blank lines that follow it."""
    return when(forall(lines, _has_word), lines).otherwise(
        _join_line_groups(lines, _line_group_starts(lines))
    )


def _line_group_starts(lines: Column) -> Column:
    return F.filter(
        index_range(size(lines)), lambda line: (line == 0) | _has_word(lines[line])
    )


def _join_line_groups(lines: Column, starts: Column) -> Column:
    """Join the lines from each start index up to the next into one string."""

    def join_ranges(bounds: Column) -> Column:
        return transform(
            index_range(size(bounds) - 1),
            lambda i: _join_line_range(lines, bounds[i], bounds[i + 1]),
        )

    return bind_once(array_append(starts, size(lines)), join_ranges)


def _join_line_range(lines: Column, start: Column, end: Column) -> Column:
    return array_join(
        transform(sequence(start, end - 1), lambda line: get(lines, line)), "\n"
    )


def _has_word(line: Column) -> Column:
    """Check for a word. Whitespace sorts before "!", so most lines short-circuit on their first byte and skip the regex."""
    return (line >= "!") | line.rlike(WORD_PATTERN)


def _line_count(text: Column) -> Column:
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    return coalesce(n_newlines + 1, lit(0)).cast("bigint")


@staged_result
def _find_duplicate_candidates(docs: DataFrame, hash_window: int) -> DataFrame:
    """Return the chunks and line pairs that share their `hash` with another block of the same type."""
    texts = docs.select("doc_id", "text").filter(
        "doc_id is not null and text is not null"
    )
    blocks = _explode_blocks(texts, lambda lines: _spans(lines, hash_window))
    return _filter_duplicate_hashes(
        blocks.select(
            "doc_id",
            *_SPAN_COLUMNS,
            "inside",
            xxhash64("chunk", isnull("inside")).alias("hash"),
        )
    )


def _filter_duplicate_hashes(hashed: DataFrame) -> DataFrame:
    hashed = stage(hashed)
    return join_groups(
        hashed, hashed.groupBy("hash").count().filter("count > 1"), ["hash"], "count"
    ).drop("count")


def _bloom_filter_predicate(suspects: DataFrame) -> Column:
    """Test `doc_id` against a bounded, single-hash Bloom filter of the ids in `suspects`. Allows false positives."""
    n_words = min(
        suspects.agg(approx_count_distinct("doc_id")).first()[0] // 2 + 1,
        _MAX_BLOOM_FILTER_WORDS,
    )
    word_index = expr(f"int(pmod(shiftright(xxhash64(doc_id), 6), {n_words}))")
    bit_mask = expr("shiftleft(1L, int(xxhash64(doc_id) & 63))")
    zero_words = suspects.sparkSession.range(n_words, numPartitions=1).selectExpr(
        "int(id) as word", "0L as bits"
    )
    words = (
        zero_words.union(suspects.select(word_index, bit_mask))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bloom_filter = stage(
        words.agg(
            sort_array(collect_list(struct("word", "bits")))["bits"].alias("bits")
        )
    )
    return isnotnull("doc_id") & (
        get(bloom_filter.scalar(), word_index).bitwiseAND(bit_mask) != 0
    )


@staged_result
def _find_repeated_lines(suspects: DataFrame, touched: DataFrame) -> DataFrame:
    """Return `doc_id`, the `line_nos` of its duplicate blocks, and how many of those lines are in chunks (`in_chunks`)."""
    texts = touched.select("doc_id", "text").filter("text is not null")
    duplicate_chunks = _later_copies(suspects.filter("inside is null"), texts)
    # A pair inside a duplicate chunk is removed anyway, and is never the first occurrence of that pair.
    removed_chunk_keys = duplicate_chunks.selectExpr("doc_id", "start as inside")
    remaining_pairs = suspects.filter("inside is not null").join(
        removed_chunk_keys, ["doc_id", "inside"], "left_anti"
    )
    duplicate_pairs = _later_copies(_filter_duplicate_hashes(remaining_pairs), texts)
    duplicates = duplicate_chunks.withColumn("whole", lit(True)).unionByName(
        duplicate_pairs, allowMissingColumns=True
    )
    removed_lines = duplicates.select(
        "doc_id", "whole", explode(sequence("start", col("stop") - 1)).alias("line_no")
    )
    n_chunk_lines = size(collect_set(when(col("whole"), col("line_no")))).cast("bigint")
    return removed_lines.groupBy("doc_id").agg(
        collect_set("line_no").alias("line_nos"), n_chunk_lines.alias("in_chunks")
    )


@staged_result
def _later_copies(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the blocks that are byte-identical to an earlier block."""
    spans_by_doc = blocks.groupBy("doc_id").agg(
        collect_set(struct(*_SPAN_COLUMNS)).alias("spans")
    )
    block_texts = _explode_blocks(
        texts.join(spans_by_doc, "doc_id"), lambda _: col("spans")
    )
    block_texts = stage(block_texts.withColumn("digest", unhex(sha2("chunk", 256))))
    first_occurrences = (
        block_texts.groupBy("chunk")
        .agg(F.min(struct("doc_id", "end", "digest")).alias("first"))
        .select("first")
    )
    # Keep the first occurrence and any copy that overlaps it. Joining on the digest avoids shuffling the text.
    overlaps_first = expr(
        "doc_id = first.doc_id and digest = first.digest and start < first.end"
    )
    return block_texts.join(first_occurrences, overlaps_first, "left_anti").select(
        "doc_id", *_SPAN_COLUMNS
    )


def _explode_blocks(texts: DataFrame, spans: Callable[[Column], Column]) -> DataFrame:
    """Return one row per span that `spans` selects from a text's lines, with the span's text as `chunk`."""

    def extract_blocks(lines: Column) -> Column:
        return transform(
            spans(lines),
            lambda span: span.withField(
                "chunk", _join_line_range(lines, span.start, span.end)
            ),
        )

    return texts.select(
        "doc_id", inline(bind_once(split("text", "\n"), extract_blocks))
    )
