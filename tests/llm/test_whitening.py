"""Test whitening and its eigensolver against NumPy's dense eigendecomposition."""

import numpy as np
import pyarrow as pa
import pytest

from scanlane.llm.eigen import leading_eigenpairs, sturm_counts, tridiagonalise
from scanlane.llm.queries import whitened_embeddings
from scanlane.llm.whitening import (
    MAX_DIMENSIONS,
    compute_centred_moments,
    fit_whitening,
    load_whitening,
    save_whitening,
    whiten,
)
from tests.llm.embeddings import (
    create_embeddings_df,
    write_embeddings_dir,
    make_invalid_rows,
)
from tests.support import collect_sorted_rows


def make_matrix_with_eigenvalues(eigenvalues, seed=0):
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    matrix = basis @ np.diag(eigenvalues) @ basis.T
    return (matrix + matrix.T) / 2


MATRICES = {
    "spread": make_matrix_with_eigenvalues(np.linspace(1, 50, 64)),
    "graded": make_matrix_with_eigenvalues(10.0 ** -np.arange(14)),
    "repeated": make_matrix_with_eigenvalues([5] * 6 + [2] * 6),
    "clustered": make_matrix_with_eigenvalues(
        [1 + 1e-13 * n for n in range(10)] + [0.5] * 10
    ),
    "low rank": make_matrix_with_eigenvalues([3, 1] + [0] * 10),
    "huge": make_matrix_with_eigenvalues(np.arange(1, 13) * 1e200),
    "close pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "equal blocks": np.kron(np.eye(3), make_matrix_with_eigenvalues([4, 3, 2, 1])),
    "identity": np.eye(10),
    "diagonal": np.diag([1.0, 7, 3, 7, 0]),
    "zero": np.zeros((3, 3)),
    "one by one": np.array([[2.0]]),
    "two by two": np.array([[2.0, 1], [1, 2]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name):
    matrix = MATRICES[name]
    (eigenvalues, eigenvectors), scale = (
        leading_eigenpairs(matrix, 8),
        np.abs(matrix).max() or 1,
    )
    assert (
        np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1][:8]).max() < 1e-13 * scale
    )
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        < 1e-12 * scale
    )
    assert (
        np.abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvalues))).max() < 1e-12
    )


def test_sturm_counts_equal_number_of_eigenvalues_below_each_shift():
    diagonal, off_diagonal, _ = tridiagonalise(
        make_matrix_with_eigenvalues(np.arange(-4.0, 8))
    )
    assert sturm_counts(diagonal, off_diagonal, np.arange(-4.5, 8)).tolist() == list(
        range(13)
    )


@pytest.mark.parametrize(
    ("vectors", "rank"),
    [
        ([[1.0, 2.0]] * 3, 0),
        ([[n, 2.0 * n, 7.0] for n in range(5)], 1),
        ([[1, 0], [-1, 0], [0, 1], [0, -1]], 2),
    ],
)
def test_keeps_only_nonzero_variance_components_including_ties(spark, vectors, rank):
    embeddings_df = create_embeddings_df(spark, enumerate(vectors))
    whitened = np.array(
        [
            vector
            for (vector,) in collect_sorted_rows(
                whiten(embeddings_df, fit_whitening(embeddings_df, 8)), "whitened"
            )
        ]
    )
    assert whitened.shape == (len(vectors), rank) and np.allclose(
        whitened.T @ whitened / len(vectors), np.eye(rank)
    )


def test_moments_sum_exactly_in_two_passes_and_use_larger_dimension_on_tie(spark):
    vectors = (
        [[2**62 + 1, -(2**62) - 3]] * 9
        + [[1]] * 9
        + [[1, None, 3]] * 10
        + [[0] * (MAX_DIMENSIONS + 1)]
    )
    embeddings_df = create_embeddings_df(spark, enumerate(vectors), pa.int64())
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = embeddings_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        embeddings_df.schema,
    )
    moments = compute_centred_moments(instrumented_df, "embedding")
    assert (moments.count, moments.sums) == (
        9,
        [9 * value for value in vectors[0]],
    ) and rows_read.value == 2 * len(vectors)
    with pytest.raises(ValueError, match="longer than"):
        compute_centred_moments(
            embeddings_df.filter("size(embedding) > 2"), "embedding"
        )


def test_whitened_embeddings_match_numpy_reference(spark, tmp_path):
    points = (
        np.random.default_rng(2).normal(size=(120, 12)) * np.linspace(0.1, 1, 12)
    ).astype(np.float32)
    result = whitened_embeddings(
        spark,
        write_embeddings_dir(tmp_path, [*enumerate(points), *make_invalid_rows(12)]),
    )
    x = np.floor(1024 * points.astype(float)).astype(np.int64) + 100_000
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ eigenvectors / eigenvalues**0.5)[:, ::-1][:, :8]
    squared_deviations = ((120 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    rows = collect_sorted_rows(result)
    assert [row[:4] for row in rows] == [
        (n, k, 120, squared_deviations[n]) for n in range(120) for k in range(1, 9)
    ]
    whitened, explained_variance_ratio, errors = np.array(
        [row[4:] for row in rows]
    ).T.reshape(3, 120, 8)
    assert np.allclose(
        whitened, expected * np.sign(whitened[0] * expected[0]), rtol=0, atol=1e-9
    )
    assert (
        np.allclose(
            explained_variance_ratio,
            eigenvalues[::-1][:8] / eigenvalues.sum(),
            rtol=1e-12,
        )
        and errors.max() < 1e-12
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert whitened_embeddings(spark, write_embeddings_dir(tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    ("vectors", "kind"),
    [
        (np.random.default_rng(8).normal(size=(40, 5)), pa.float64()),
        (np.random.default_rng(9).integers(2**61, 2**62, (40, 5)), pa.int64()),
        ([[1.0, 2.0]] * 3, pa.float64()),
        ([], pa.float64()),
    ],
)
def test_saved_model_round_trips_exactly(spark, output, vectors, kind):
    embeddings_df = create_embeddings_df(spark, enumerate(vectors), kind)
    save_whitening(spark, model := fit_whitening(embeddings_df, 3), output)
    loaded = load_whitening(spark, output)
    assert (loaded.moments.count, loaded.moments.sums) == (
        model.moments.count,
        model.moments.sums,
    )
    assert np.array_equal(loaded.moments.covariance, model.moments.covariance)
    assert np.array_equal(loaded.components, model.components) and np.array_equal(
        loaded.variances, model.variances
    )
    assert collect_sorted_rows(whiten(embeddings_df, loaded)) == collect_sorted_rows(
        whiten(embeddings_df, model)
    )
