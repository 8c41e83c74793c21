"""Test cover-tree k-means (Lloyd's algorithm) against brute-force nearest-centroid search."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scanlane.llm import cover_tree, sql, vector_codes
from scanlane.llm.cover_tree import SCALE_RATIO, build_tree
from scanlane.llm.queries import embedding_codes
from scanlane.llm.vector_codes import (
    encode_vectors,
    load_codebooks,
    save_codebooks,
    train_codebooks,
)
from tests.llm.embeddings import (
    create_embeddings_df,
    write_embeddings_dir,
    make_invalid_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows


def find_nearest_centroids(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def run_lloyd_kmeans(points, n_centroids, n_iterations):
    centroids = points[:n_centroids].copy()
    for _ in range(n_iterations):
        labels = find_nearest_centroids(points, centroids)
        for label in set(labels):
            centroids[label] = (
                points[labels == label].sum(axis=0) // (labels == label).sum()
            )
    return centroids


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(0),
    st.integers(1, 120),
    st.integers(1, 9),
    st.integers(1, 5),
    st.sampled_from([1, 4, 900, 2**29]),
)
def test_tree_assignment_matches_brute_force_including_ties(
    seed, n_points, n_centroids, n_dims, bound
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-bound, bound, (size, n_dims)) for size in (n_points, n_centroids)
    )
    (tree, order), expected = build_tree(points), find_nearest_centroids(
        points, centroids
    )
    assert (
        sorted(order) == list(range(n_points))
        and tree.labels(centroids).tolist() == expected[order].tolist()
    )
    counts, sums = tree.totals(centroids)
    assert counts.tolist() == np.bincount(expected, minlength=n_centroids).tolist()
    assert sums.tolist() == [
        points[expected == label].sum(axis=0).tolist() for label in range(n_centroids)
    ]


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree, _ = build_tree(np.random.default_rng(3).integers(-20, 20, (400, 3)))
    first_child = 1
    for start, end, radius, n_children in zip(*tree[1:]):
        assert np.linalg.norm(
            tree.points[start:end] - tree.points[start], axis=1
        ).max() == pytest.approx(radius)
        children = slice(first_child, first_child := first_child + n_children)
        if radius:
            assert [*tree.starts[children], end] == [
                start,
                *tree.ends[children],
            ] and n_children > 1
            routing_points = tree.points[tree.starts[children]]
            pairwise_distances = np.linalg.norm(
                routing_points[:, None] - routing_points, axis=2
            )[np.triu_indices(n_children, 1)]
            assert pairwise_distances.min() > max(
                tree.radii[children].max(), 0.999 * radius / SCALE_RATIO
            )


def test_equidistant_points_build_in_linear_time_and_are_assigned_exactly(monkeypatch):
    distance_counts = []
    original_lengths = cover_tree._lengths
    monkeypatch.setattr(
        cover_tree,
        "_lengths",
        lambda vectors: distance_counts.append(len(vectors))
        or original_lengths(vectors),
    )
    simplex_vertices = 100 * np.eye(600, dtype=np.int64)
    points = np.concatenate([simplex_vertices, simplex_vertices[::7]])
    centroids = np.random.default_rng(5).integers(0, 3, (9, 600))
    (tree, order), expected = build_tree(points), find_nearest_centroids(
        points, centroids
    )
    assert sum(distance_counts) <= (cover_tree.MAX_NEW_CENTRES + 1) * len(points)
    assert (
        sorted(order) == list(range(len(points)))
        and tree.labels(centroids).tolist() == expected[order].tolist()
    )
    assert tree.totals(centroids)[1].tolist() == [
        points[expected == label].sum(axis=0).tolist() for label in range(9)
    ]


def test_only_ambiguous_nodes_are_compared(monkeypatch):
    rng = np.random.default_rng(4)
    compared_points = []
    original_nearest = cover_tree._nearest
    monkeypatch.setattr(
        cover_tree,
        "_nearest",
        lambda batch, centroids: compared_points.extend(batch)
        or original_nearest(batch, centroids),
    )
    centroids = rng.integers(-10_000, 10_000, (20, 16))
    points = np.repeat(centroids, 250, axis=0) + rng.integers(-50, 50, (5_000, 16))
    counts, _ = build_tree(rng.permutation(points))[0].totals(centroids)
    assert counts.tolist() == [250] * 20 and len(compared_points) < 100


@pytest.mark.parametrize("count", [0, 3, 700])
def test_embedding_codes_match_reference_sql_with_null_labels_and_small_inputs(
    spark, tmp_path, count
):
    points = np.random.default_rng(6).normal(size=(count, 8)).astype(np.float32) / 100
    rows = [(1_000 - n, point, n % 3 or None) for n, point in enumerate(points)]
    invalid_rows = [
        row for row in make_invalid_rows(8) if row[1] is None or len(row[1]) == 8
    ]
    data_dir = write_embeddings_dir(tmp_path, rows + invalid_rows)
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(sql.EMBEDDING_CODES).to_arrow_table()
    assert expected.num_rows == count
    assert_same_rows(embedding_codes(spark, data_dir), expected)


def test_seed_candidates_are_lowest_ids_with_ties_across_partitions(spark):
    ids_df = spark.range(0, 2_000, numPartitions=20).selectExpr(
        "if(id < 1999, id div 3, null) as vec_id"
    )
    assert [
        vector_codes._take_lowest_ids(ids_df, count).count()
        for count in (16, 1_999, 2_000)
    ] == [18, 1_999, 2_000]


@pytest.mark.parametrize("count", [0, 60])
def test_saved_codebooks_round_trip_and_cannot_be_overwritten(spark, output, count):
    embeddings_df = create_embeddings_df(
        spark,
        enumerate(np.random.default_rng(7).integers(-99, 99, (count, 7))),
        pa.int64(),
    )
    save_codebooks(
        spark,
        codebooks := train_codebooks(embeddings_df, parts=3, entries=12, rounds=1),
        output,
    )
    loaded = load_codebooks(spark, output)
    assert [centroids.tolist() for centroids in loaded.parts] == [
        centroids.tolist() for centroids in codebooks.parts
    ]
    assert collect_sorted_rows(
        encode_vectors(embeddings_df, loaded)
    ) == collect_sorted_rows(encode_vectors(embeddings_df, codebooks))
    with pytest.raises(FileExistsError):
        save_codebooks(spark, codebooks, output)
