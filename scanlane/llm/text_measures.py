"""Document-level text statistics as Spark SQL expressions. Characters are counted as Unicode code points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from scanlane.llm.columns import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    index_range,
    bind_once,
    extract_words,
)

_START_BITS = 31


def word_count(text: Column) -> Column:
    return size(extract_words(text))


def word_characters(text: Column) -> Column:
    """Count the non-whitespace characters."""
    for char in WHITESPACE_CHARS:
        text = replace(text, lit(char))
    return length(text)


def symbol_count(text: Column) -> Column:
    return regexp_count(text, lit("[#*$%&|<>]"))


def capital_count(text: Column) -> Column:
    return regexp_count(text, lit(r"\p{Lu}"))


def non_letter_count(text: Column) -> Column:
    """Count the non-whitespace characters that are neither letters nor combining marks."""
    return regexp_count(text, lit(r"[^\p{L}\x20\x09-\x0D\p{M}]"))


def line_count(text: Column) -> Column:
    """Count the non-blank lines, splitting on line feeds."""
    return size(_non_blank_lines(text))


def duplicate_line_count(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return bind_once(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def repeated_word_count(text: Column, width: int = 3) -> Column:
    """Count the words covered by any n-gram of `width` words that occurs more than once in the text.

    Duplicates are found by sorting, which takes O(n log n) time. Each n-gram is first packed into an
    integer, with its hash in the high bits and its start index in the low bits. Only n-grams with a
    duplicate hash are then compared as strings.
    """

    def count_covered_words(words: Column) -> Column:
        def get_ngram(start: Column) -> list[Column]:
            return [
                words[start],
                *(words[start + offset] for offset in range(1, width)),
            ]

        def pack_key(start: Column) -> Column:
            return shiftleft(xxhash64(*get_ngram(start)), _START_BITS).bitwiseOR(start)

        def resolve_ngram(key: Column) -> Column:
            start = key.bitwiseAND(2**_START_BITS - 1).cast("int")
            return struct(
                concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
            )

        packed_keys = transform(index_range(size(words) - (width - 1)), pack_key)
        candidates = _filter_duplicates(
            packed_keys, lambda key: shiftright(key, _START_BITS)
        )
        starts = _filter_duplicates(
            transform(candidates, resolve_ngram), lambda ngram: ngram["phrase"]
        )["start"]
        positions = transform(
            starts, lambda start: array(*(start + offset for offset in range(width)))
        )
        return size(array_distinct(flatten(positions)))

    return bind_once(extract_words(text), count_covered_words)


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key occurs more than once. Items must sort by their key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind_once(sort_array(items), keep_duplicates)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


MEASURES = {
    "n_words": word_count,
    "word_chars": word_characters,
    "n_symbols": symbol_count,
    "n_capitals": capital_count,
    "n_non_letters": non_letter_count,
    "n_lines": line_count,
    "n_dup_lines": duplicate_line_count,
    "n_repeat_words": repeated_word_count,
}
