import numpy as np
import pytest

from chaintally.llm import queries, spectral, whitening
from chaintally.llm.whitening import fit_whitening, identity_error, whiten
from tests.chain import make_df
from tests.llm.corpus import clashes_survive, with_conflicting_columns

SPECTRA = {
    "even": np.arange(1.0, 65),
    "graded": np.logspace(0, -14, 30),
    "tied": np.repeat([3.0, 2.0, 1.0], 7),
    "close": 1 + 1e-9 * np.arange(12),
    "singular": np.array([5.0, 1, 0, 0, 0, 0, 0]),
    "signed": np.arange(-3.0, 4),
    "tiny": 1e-200 * np.arange(1.0, 6),
    "flat": np.ones(9),
    "zero": np.zeros(3),
    "single": np.array([2.0]),
}


def matrix_with_spectrum(eigenvalues, seed=0):
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    )
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def vectors(spark, rows, element_type="double"):
    return make_df(
        spark, f"vec_id long, embedding array<{element_type}>", list(enumerate(rows))
    ).repartition(3)


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(0).standard_normal((20, 20)) * np.logspace(0, -6, 20)
    u, _, vt = np.linalg.svd(matrix)
    assert spectral.polar_factor(matrix) == pytest.approx(u @ vt, abs=1e-9)


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(name):
    expected = np.sort(SPECTRA[name])[::-1]
    scale = np.abs(SPECTRA[name]).max()
    for seed, n_pairs in enumerate([len(expected)] * 5 + [1, 3]):
        matrix = matrix_with_spectrum(expected, seed)
        eigenvalues, eigenvectors = spectral.leading_eigenpairs(matrix, n_pairs)
        assert np.abs(eigenvalues - expected[:n_pairs]).max() <= 1e-12 * scale
        assert (
            np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
            <= 1e-12 * scale
        )
        assert (
            np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max()
            <= 1e-13
        )


def test_shift_equal_to_eigenvalue_is_replaced():
    eigenvalues, _ = spectral.leading_eigenpairs(
        np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]]), 3
    )
    assert eigenvalues == pytest.approx([2 + 2**0.5, 2, 2 - 2**0.5], abs=1e-14)


@pytest.mark.parametrize("offset", [0, 10**6, 10**12])
def test_integer_vectors_with_large_offset_match_numpy(scattered, offset):
    rng = np.random.default_rng(1)
    points = np.rint(
        rng.standard_normal((300, 40)) @ rng.standard_normal((40, 40))
    ).astype(np.int64)
    points = np.vstack([points, points[:1].repeat(150, axis=0)])
    result_df = queries.compute_whitened_components(
        vectors(scattered, (points + offset).tolist(), "long")
    )
    result_pdf = result_df.toPandas().sort_values(["vec_id", "component"])

    def get_column(name):
        return result_pdf[name].to_numpy().reshape(len(points), 32)

    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(points.T, bias=True))
    )
    expected = ((points - points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :32
    ]
    assert (
        np.abs(
            get_column("whitened") * np.sign(get_column("whitened")[0] * expected[0])
            - expected
        ).max()
        < 1e-10
    )
    assert np.allclose(
        get_column("explained"),
        eigenvalues[:32] / eigenvalues.sum(),
        rtol=1e-12,
        atol=0,
    )
    assert (
        get_column("deviation").T
        == ((len(points) * points - points.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (get_column("component") == np.arange(1, 33)).all() and (
        get_column("n") == len(points)
    ).all()
    assert (
        result_pdf["identity_error"].nunique() == 1
        and 0 < result_pdf["identity_error"].max() < 1e-12
    )


def test_invalid_vectors_are_excluded_from_fit_and_return_null(scattered):
    valid_vectors = [[3.0, 0.0], [-1.0, 0.0], [1.0, 1.0], [1.0, -1.0]]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 0.0],
        [0.0, -np.inf],
        [1.0],
        [1.0, 2.0, 3.0],
    ]
    input_df = with_conflicting_columns(
        vectors(scattered, invalid_vectors + valid_vectors)
    ).selectExpr("*", "1 AS whitened", "2 AS vector")
    model = fit_whitening(input_df)
    rows = sorted(whiten(input_df, model).collect())
    assert (model.moments.count, model.explained.tolist()) == (4, [0.8, 0.2])
    assert [row.whitened for row in rows[: len(invalid_vectors)]] == [None] * len(
        invalid_vectors
    )
    expected = 2**0.5 * np.array([[1, 0], [-1, 0], [0, 1], [0, -1]])
    assert np.allclose([row.whitened for row in rows[len(invalid_vectors) :]], expected)
    assert all(map(clashes_survive, rows))


def test_identity_error_detects_model_fitted_on_different_data(spark):
    model = fit_whitening(vectors(spark, [[1.0], [-1.0]]))
    assert identity_error(
        whiten(vectors(spark, [[7.0], [3.0]]), model)
    ) == pytest.approx(3)


@pytest.mark.parametrize(
    "rows, components",
    [
        ([], 0),
        ([None], 0),
        ([[1, 2]], 0),
        ([[1, 2]] * 9, 0),
        ([[0, 0, 0], [1, 2, 3], [2, 4, 6]], 1),
    ],
)
def test_drops_zero_variance_components(spark, rows, components):
    assert queries.compute_whitened_components(
        vectors(spark, rows, "long")
    ).count() == components * len(rows)


def test_identical_float_vectors_have_zero_variance(spark):
    assert (
        len(fit_whitening(vectors(spark, [[0.1, 1 / 3, 7e-3]] * 777)).eigenvalues) == 0
    )


def test_rejects_covariance_too_large_to_collect(spark):
    with pytest.raises(ValueError, match="too long"):
        fit_whitening(vectors(spark, [[0.0] * (whitening.MAX_DIMENSION + 1)]))


def test_aggregates_high_dimensional_covariance_with_empty_partitions(scattered):
    matrix = 1000 + np.random.default_rng(5).standard_normal((9, 700))
    moments = whitening.compute_moments(
        vectors(scattered, matrix.tolist()).repartition(12)
    )
    assert np.abs(moments.covariance - np.cov(matrix.T, bias=True)).max() < 1e-12
    assert (moments.covariance == moments.covariance.T).all()
