"""Toxicity scoring for the abuse quality rule: a sparse linear bag-of-words model trained on labels.

Weights are integers, up to 1,000 for a word found only in toxic texts, so scores are not affected by rounding.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    lit,
    lower,
    md5,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
)

from scanlane.llm.columns import index_range, bind_once
from scanlane.sources.scratch import stage, staging_scope

# Common English insults, in lowercase. Each has a prior weight of 500, even without labelled examples.
_INSULTS = (
    "bastard",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)
PRIOR_WEIGHTS = dict.fromkeys(_INSULTS, 500)

MAX_LABELLED_ROWS = 10_000

_SKETCH_SIZE = 32


def abuse_score(text: Column, weights: Mapping[str, int] = PRIOR_WEIGHTS) -> Column:
    """Sum the weights of a text's words (runs of letters), ignoring case. Words without a weight score 0."""
    weights = {word.lower(): weight for word, weight in weights.items() if word}
    if not weights:
        return lit(0).cast("bigint")
    # Few words have a weight, so extract those with a single regex before the map lookup. Matching the
    # preceding character is far cheaper than a lookbehind at every position.
    matches = regexp_extract_all(
        concat(lit(" "), text),
        lit(rf"\P{{L}}({_build_trie_regex(weights)})(?!\p{{L}})"),
        1,
    )
    weight_map = from_json(lit(json.dumps(weights)), "map<string, bigint>")
    word_scores = transform(
        matches, lambda word: coalesce(weight_map[lower(word)], lit(0))
    )
    return aggregate(word_scores, lit(0).cast("bigint"), lambda acc, x: acc + x)


@staging_scope()
def learn_word_weights(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = MAX_LABELLED_ROWS,
    min_votes: int = 5,
    min_odds: int = 3,
) -> dict[str, int]:
    """Learn a weight for each lowercased word, in any language, that indicates a toxic document.

    A word in t toxic and c non-toxic texts has weight 1000 * ((t - min_odds * c) / (t + c + 2)) ** 2, so a word
    with weak or mixed evidence only matters in combination with others. Exact duplicates count once, as do
    near-duplicates with the same label, so many copies of one toxic document cannot inflate its words' weights.
    The result is empty if there are no toxic texts.

    Args:
        labels: Rows of `doc_id` and `toxic`. Nulls are ignored; if labels conflict, toxic takes precedence.
        sample_rows: Maximum number of labelled documents to train on, sampled by a hash of their id.
        min_votes: Minimum number of toxic texts that must contain a word.
        min_odds: Number of toxic texts offset by each non-toxic text that contains the word.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    sampled_labels = doc_labels.orderBy(md5(col("doc_id").cast("string"))).limit(
        sample_rows
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = sample.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    words = regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)
    features = bind_once(
        words,
        lambda tokens: struct(
            array_distinct(tokens).alias("words"),
            _minhash_sketch(tokens).alias("sketch"),
        ),
    )
    texts = stage(
        texts.filter("text is not null").select(
            "doc_id", "toxic", inline(array(features))
        )
    )

    with_originals = texts.join(
        broadcast(_map_duplicates_to_originals(texts)), "doc_id", "left"
    )
    occurrences = with_originals.select(
        coalesce("original_id", "doc_id"), "toxic", explode("words").alias("word")
    ).distinct()
    counts = occurrences.groupBy("word").agg(
        expr("count_if(toxic) as n_toxic"), expr("count_if(not toxic) as n_other")
    )
    margin = f"(n_toxic - {min_odds} * n_other)"
    smoothed_total = "(n_toxic + n_other + 2)"
    toxic_words = counts.filter(f"n_toxic >= {min_votes} and {margin} > 0")
    word_weights = toxic_words.selectExpr(
        "word",
        f"1000 * {margin} * {margin} div ({smoothed_total} * {smoothed_total}) as weight",
    )
    return dict(sorted(word_weights.filter("weight > 0").collect()))


def _minhash_sketch(words: Column) -> Column:
    """Return the smallest hashes of the 3-word shingles. Sketch overlap approximates full shingle overlap."""

    def hash_shingle(start: Column) -> Column:
        return md5(concat_ws(" ", *(get(words, start + offset) for offset in range(3))))

    hashes = transform(index_range(greatest(size(words) - 2, lit(1))), hash_shingle)
    return F.slice(sort_array(array_distinct(hashes)), 1, _SKETCH_SIZE)


def _map_duplicates_to_originals(texts: DataFrame) -> DataFrame:
    """Map the `doc_id` of each near-duplicate to its `original_id`, resolving chains of duplicates transitively.

    For each hash in its sketch, a text is compared with the lowest-id text that has the same hash and label, so
    the cost per text does not grow with cluster size. Near-duplicates share more than half of their sketches.
    """
    min_doc_id = F.min("doc_id").over(Window.partitionBy("toxic", "hash"))
    doc_hashes = texts.select("doc_id", "toxic", explode("sketch").alias("hash"))
    pairs = (
        doc_hashes.select("doc_id", min_doc_id.alias("original_id"))
        .filter("original_id < doc_id")
        .distinct()
    )
    original_sketches = texts.select(
        col("doc_id").alias("original_id"), col("sketch").alias("other")
    )
    pairs = texts.join(broadcast(pairs), "doc_id").join(
        broadcast(original_sketches), "original_id"
    )
    similar_pairs = pairs.filter(
        "2 * size(array_intersect(sketch, other)) > greatest(size(sketch), size(other))"
    )
    # There is at most one edge per sampled text, and each points to a lower id.
    edges = (
        similar_pairs.groupBy("doc_id")
        .agg(F.min("original_id").alias("original_id"))
        .toArrow()
    )
    originals = {}
    for doc_id, parent_id in sorted(zip(*edges.to_pydict().values())):
        originals[doc_id] = originals.get(parent_id, parent_id)
    return texts.sparkSession.createDataFrame(
        pa.table([[*originals], [*originals.values()]], schema=edges.schema)
    )


def _build_trie_regex(terms: Iterable[str]) -> str:
    """Build a regex that factors out common prefixes, so a long term list matches about as fast as a short one."""
    branches = []
    for first_char, group in groupby(sorted(set(terms)), lambda term: term[:1]):
        group = list(group)
        prefix = commonprefix(group)
        suffix_pattern = (
            _build_trie_regex(term[len(prefix) :] for term in group)
            if first_char
            else ""
        )
        branches.append(
            "".join(map(_case_insensitive_pattern, prefix)) + suffix_pattern
        )
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _case_insensitive_pattern(letter: str) -> str:
    cases = "".join(
        rf"\x{{{ord(case):x}}}"
        for case in sorted({letter, letter.upper()})
        if len(case) == 1
    )
    return f"[{cases}]"
