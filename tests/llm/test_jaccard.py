"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scanlane.llm import jaccard
from scanlane.llm.jaccard import find_similar_pairs, similarity_components
from scanlane.llm.signature_tree import (
    build_balanced_tree,
    build_leaves,
    find_component_roots,
    find_similar_members,
)
from scanlane.operators.skew import HOT_KEY_SETTING
from tests import brute_force
from tests.llm.corpus import (
    documents,
    make_near_duplicate,
    sort_rows,
    generate_words,
    add_conflicting_columns,
    build_rows_with_edge_cases,
    split_words,
)
from tests.support import collect_sorted_rows

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, width):
    words = split_words((text or "").translate(_ASCII_LOWERCASE_MAP))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def links(sets, threshold):
    """Return (smaller id, larger id, intersection size) for each pair that meets the Jaccard threshold."""
    pairs = combinations(sorted(sets.items()), 2)
    return [
        (a, b, len(x & y))
        for (a, x), (b, y) in pairs
        if x and len(x & y) >= threshold * len(x | y)
    ]


@pytest.fixture(scope="module")
def rows():
    """Build duplicate groups above and below the thresholds, a near-duplicate chain and texts sharing a passage."""
    rng = random.Random(1)
    base, passage, chain_words = (
        generate_words(rng, 120),
        generate_words(rng, 70),
        generate_words(rng, 200),
    )
    texts = [base] * 30 + [
        make_near_duplicate(rng, base, rng.randrange(1, 6)) for _ in range(150)
    ]
    texts += [passage + generate_words(rng, rng.randrange(1, 25)) for _ in range(60)]
    texts += [
        chain_words := make_near_duplicate(rng, chain_words, 2) for _ in range(25)
    ]
    texts += [
        generate_words(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(60)
    ]
    texts += [generate_words(rng, 80) for _ in range(30)]
    long_text = generate_words(rng, 30_000)
    texts += [
        long_text,
        make_near_duplicate(rng, long_text, 300),
        [word.upper() for word in base],
    ]
    rng.shuffle(texts)
    return build_rows_with_edge_cases(map(" ".join, texts))


@pytest.mark.parametrize(
    ("width", "threshold", "tile_shingles"), [(3, "0.9", 2**17), (5, "0.8", 2**13)]
)
def test_connected_components_match_brute_force(
    spark, setting, rows, width, threshold, tile_shingles
):
    setting(HOT_KEY_SETTING, 25)
    shingle_sets = {
        doc_id: get_shingles(text, width) for doc_id, text in rows if doc_id is not None
    }
    node_edges = [
        (doc_id, edge[:2])
        for edge in links(shingle_sets, Fraction(threshold))
        for doc_id in edge[:2]
    ]
    component_ids = {member: root for member, root, _ in brute_force.groups(node_edges)}
    expected = [
        (doc_id, len(get_shingles(text, width)), component_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    result = similarity_components(
        docs, width=width, threshold=float(threshold), tile_shingles=tile_shingles
    )
    assert collect_sorted_rows(
        result, "doc_id", "n_shingles", "component_id"
    ) == sort_rows(expected)


def test_similar_pairs_and_membership_match_brute_force(spark, rows):
    shingle_sets = {
        doc_id: get_shingles(text, 5) for doc_id, text in rows if doc_id is not None
    }
    min_id_by_set = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    pairs, membership = find_similar_pairs(documents(spark, rows), tile_shingles=2**13)
    expected = links(
        {doc_id: shingles for shingles, doc_id in min_id_by_set.items()}, Fraction(4, 5)
    )
    assert collect_sorted_rows(pairs, "left_id", "right_id", "n_common") == expected
    assert collect_sorted_rows(membership) == sort_rows(
        (doc_id, min_id_by_set.get(shingle_sets.get(doc_id), doc_id))
        for doc_id, _ in rows
    )


def test_similarity_threshold_is_inclusive(spark):
    letters = string.ascii_lowercase
    rows = [
        (1, " ".join(letters[:12])),
        (2, " ".join(letters[:11])),
        (3, " ".join(letters[:10])),
    ]
    result = similarity_components(documents(spark, rows), width=3, threshold=0.9)
    assert collect_sorted_rows(result, "doc_id", "n_shingles", "component_id") == [
        (1, 10, 1),
        (2, 9, 1),
        (3, 8, 3),
    ]


def test_shuffled_set_count_scales_linearly_with_templated_pages(spark, monkeypatch):
    rng = random.Random(25)
    shuffled_counts = []
    original_load_tiles = jaccard._load_tiles

    def load_tiles_spy(assignments, sets):
        shuffled_counts[-1] += assignments.count()
        return original_load_tiles(assignments, sets)

    monkeypatch.setattr(jaccard, "_load_tiles", load_tiles_spy)
    template = generate_words(rng, 460)
    for n_pages in (300, 600):
        shuffled_counts.append(0)
        texts = [template + generate_words(rng, 40) for _ in range(n_pages)] + [
            template + generate_words(rng, 20) for _ in range(2)
        ]
        texts += [text + generate_words(rng, 2) for text in texts[: n_pages // 3]]
        docs = documents(spark, enumerate(map(" ".join, texts)))
        result = similarity_components(
            docs, width=3, threshold=0.9, tile_shingles=20_000
        )
        expected = [*range(n_pages + 1), n_pages, *range(n_pages // 3)]
        assert collect_sorted_rows(result, "doc_id", "component_id") == list(
            enumerate(expected)
        )
    assert shuffled_counts[1] < 2.1 * shuffled_counts[0]


def test_empty_input_returns_no_components(spark):
    assert similarity_components(documents(spark, [])).isEmpty()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 14), min_size=1), min_size=1, max_size=20),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_tree_traversal_never_prunes_similar_pairs(sets, threshold):
    tree = build_balanced_tree(
        build_leaves([np.array(sorted(shingles)) for shingles in sets])
    )
    expected = links(dict(enumerate(sets)), threshold)
    assert (
        sorted(
            (*sorted(pair), n)
            for *pair, n in find_similar_members(tree, tree, threshold)
        )
        == expected
    )
    node_edges = [(member, edge[:2]) for edge in expected for member in edge[:2]]
    component_ids = {member: root for member, root, _ in brute_force.groups(node_edges)}
    assert find_component_roots(tree, tree, len(sets), threshold) == [
        component_ids.get(n, n) for n in range(len(sets))
    ]


def test_sets_sharing_only_a_passage_are_pruned_early():
    sets = [
        np.concatenate([np.arange(50), np.arange(50) + 100 * i]) for i in range(1, 513)
    ]
    tree = build_balanced_tree(build_leaves(sets))
    visited = []
    assert not list(
        find_similar_members(
            tree, tree, Fraction(4, 5), lambda *pair: visited.append(pair)
        )
    )
    assert not visited
