"""Test repeated passage removal against a single-pass sliding window reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from scanlane.llm import super_kmers
from scanlane.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_near_duplicate,
    sort_rows,
    generate_words,
    add_conflicting_columns,
    build_rows_with_edge_cases,
    split_words,
)
from tests.support import collect_sorted_rows

NO_HOT_HASHES = np.empty(0, np.uint64)


def find_removed_positions(rows, window):
    """Return the positions of the words to remove, keyed by document ID."""
    seen, removed = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        words, removed[doc_id] = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(ngram)
    return removed


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    base = generate_words(rng, 150)
    passage = generate_words(rng, 55)
    phrase = generate_words(rng, 8)
    long_text = generate_words(rng, 40_000)
    texts = (
        [base] * 10
        + [make_near_duplicate(rng, base, 4) for _ in range(20)]
        + [long_text + long_text[500:900]]
    )
    texts += [
        generate_words(rng, rng.randrange(30))
        + passage
        + generate_words(rng, rng.randrange(30))
        for _ in range(40)
    ]
    texts += [
        generate_words(rng, 25) + phrase + generate_words(rng, 25) for _ in range(200)
    ]
    texts += [generate_words(rng, 400, vocabulary=2) for _ in range(10)] + [
        passage[:19],
        passage[:20],
        passage * 3,
    ]
    rng.shuffle(texts)
    return build_rows_with_edge_cases(
        "".join(word + rng.choice(" \n\t") for word in text) for text in texts
    )


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(20, 2**23), (20, 2**13), (3, 2**16), (1, 2**23)]
)
def test_removes_exactly_the_words_in_duplicate_windows(
    spark, rows, window, bucket_bytes
):
    removed_by_doc = find_removed_positions(rows, window)
    expected = []
    for doc_id, text in rows:
        removed = removed_by_doc.get(doc_id, set())
        remaining_words = tuple(
            word
            for position, word in enumerate(split_words(text))
            if position not in removed
        )
        expected.append(
            (
                doc_id,
                len(split_words(text)),
                len(removed),
                tuple(sorted(removed)),
                remaining_words,
            )
        )
    docs_df = add_conflicting_columns(documents(spark, rows))
    result = remove_repeated_passages(
        docs_df, window=window, bucket_bytes=bucket_bytes
    ).toArrow()
    actual = [
        (
            *id_and_counts,
            tuple(position for span in spans for position in range(*span)),
            tuple(split_words(text)),
        )
        for *id_and_counts, spans, text in collect_sorted_rows(
            result, "doc_id", "n_words", "n_removed", "removed_spans", "text"
        )
    ]
    assert actual == sort_rows(expected)
    assert_conflicting_columns_preserved(result)


def test_preserves_remaining_whitespace_and_null_text(spark):
    rows = [(1, "a b c"), (2, "\tx\n\na  b c\ty\n"), (3, None), (4, "")]
    result = remove_repeated_passages(documents(spark, rows), window=3)
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (1, "a b c"),
        (2, "\tx\n\ny\n"),
        (3, None),
        (4, ""),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_corpus_without_full_windows_is_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            remove_repeated_passages(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def create_record_batch(texts):
    return pa.record_batch(
        {"doc_id": range(len(texts)), "text": [" ".join(text) for text in texts]}
    )


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    texts = [
        generate_words(random.Random(seed % 5), 60, vocabulary=3) for seed in range(8)
    ]
    _, spans, strings = super_kmers.cut(create_record_batch(texts), 6, 2, NO_HOT_HASHES)
    monkeypatch.setattr(super_kmers, "window_hashes", lambda codes, width: codes % 2)
    repeated_spans = super_kmers.find_repeated_windows(spans, strings, 6)
    expected = find_removed_positions(enumerate(map(" ".join, texts)), 6)
    actual = {
        (doc_id, position)
        for doc_id, start, end in zip(*repeated_spans)
        for position in range(start, end)
    }
    assert actual == {
        (doc_id, position)
        for doc_id, removed in expected.items()
        for position in removed
    }


def test_adjacent_windows_share_a_shuffle_key_unless_minimiser_is_hot():
    rng = random.Random(3)
    phrase = generate_words(rng, 20)
    batch = create_record_batch(
        [
            generate_words(rng, 200) + phrase + generate_words(rng, 200)
            for _ in range(100)
        ]
    )
    keys, spans, strings = super_kmers.cut(batch, 20, 4, NO_HOT_HASHES)
    assert strings.nbytes < 3.5 * batch["text"].nbytes
    unique_keys, counts = np.unique(keys, return_counts=True)
    assert counts.max() == 100
    keys, spans, strings = super_kmers.cut(batch, 20, 4, unique_keys[counts > 3])
    retained, _ = super_kmers.deduplicate_super_kmers(spans, strings)
    assert np.unique(keys[retained], return_counts=True)[1].max() <= 3
