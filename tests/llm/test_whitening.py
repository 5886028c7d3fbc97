import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from spindlewatch.llm import queries, whitening
from spindlewatch.llm.subspace import leading_eigenpairs
from spindlewatch.llm.whitening import fit_whitening, with_whitened
from tests.llm import made_up
from tests.llm.made_up import table

SPECTRA = {
    "flat": np.linspace(66, 58, 64),
    "flat with two spikes": np.r_[106, 104, np.linspace(68, 58, 62)],
    "power law": 1 / np.arange(1.0, 301),
    "steep": 0.3 ** np.arange(100),
    "one giant": np.r_[1e9, np.linspace(2, 1, 99)],
    "low rank": np.r_[5.0, 4, 3, np.zeros(61)],
    "rank within the basis": np.r_[np.linspace(9, 1, 20), np.zeros(44)],
    "all tied": np.ones(64),
    "tied across the edge": np.r_[
        np.linspace(9, 3, 10), np.full(40, 2.0), np.linspace(1, 0, 30)
    ],
    "crowded across the edge": np.r_[
        np.linspace(9, 3, 10), np.linspace(2.00001, 2, 40), np.linspace(1, 0, 70)
    ],
    "few dimensions": np.array([3.0, 2, 1]),
    "zero": np.zeros(40),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_converge_across_spectra(name):
    spectrum, passes = SPECTRA[name], []
    for seed in range(5):
        orthonormal_basis = np.linalg.qr(
            np.random.default_rng(seed + 10).normal(size=(len(spectrum),) * 2)
        ).Q
        matrix = np.sqrt(spectrum)[:, None] * orthonormal_basis

        def apply_gram_matrix(columns):
            passes.append(seed)
            return matrix.T @ (matrix @ columns)

        eigvals, eigvecs, _ = leading_eigenpairs(
            apply_gram_matrix, len(spectrum), 16, seed
        )
        np.testing.assert_allclose(eigvals, spectrum[spectrum > 0][:16], rtol=1e-6)
        np.testing.assert_allclose(
            eigvecs.T @ eigvecs, np.eye(len(eigvals)), atol=1e-13
        )
        np.testing.assert_allclose(
            matrix.T @ (matrix @ eigvecs), eigvecs * eigvals, atol=2e-13 * spectrum[0]
        )
    assert len(passes) / 5 < (200 if "crowded" in name else 50)


def make_vectors_df(spark, vectors):
    return table(spark, enumerate(vectors), "vec_id long, embedding array<double>")


def test_whitened_covariance_is_identity_with_large_mean_and_multiple_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "ENTRIES_PER_TASK", (5000, 10_000))
    monkeypatch.setattr(whitening, "ENTRIES_PER_BLOCK", 1000)
    vectors = 1e9 + np.random.default_rng(0).normal(size=(400, 50)) * 0.7 ** np.arange(
        50
    )
    df = make_vectors_df(spark, vectors.tolist()).repartition(6)
    model = fit_whitening(df, components=5)
    variances = np.linalg.eigvalsh(np.cov((vectors - 1e9).T, bias=True))[::-1]
    np.testing.assert_allclose(
        model.explained, variances[:5] / variances.sum(), rtol=1e-9
    )
    whitened = np.array([row.whitened for row in with_whitened(df, model).collect()])
    np.testing.assert_allclose(whitened.T @ whitened / 400, np.eye(5), atol=1e-9)
    assert model.identity_error < 1e-9 and model.residuals.max() < 1e-12


def test_invalid_vectors_are_excluded_from_fit_and_return_null(spark):
    invalid = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    df = make_vectors_df(spark, [[1.0, 5.0], [3.0, 5.0], *invalid]).selectExpr(
        "*", "'x' AS whitened", "1 AS block"
    )
    model = fit_whitening(df)
    assert (model.count, list(model.explained)) == (2, [pytest.approx(1)])
    whitened = [row.whitened for row in sorted(with_whitened(df, model).collect())]
    assert whitened == [[pytest.approx(-1)], [pytest.approx(1)], *[None] * len(invalid)]


def test_zero_variance_yields_no_components(spark):
    df = make_vectors_df(spark, [[0.1, 0.7]] * 3)
    assert [row.whitened for row in with_whitened(df, fit_whitening(df)).collect()] == [
        []
    ] * 3
    assert [
        row.whitened for row in with_whitened(df, fit_whitening(df.limit(0))).collect()
    ] == [None] * 3


def test_whitened_embeddings_match_dense_eigendecomposition(
    spark, small_data, tmp_path
):
    vectors = pq.read_table(f"{small_data}/embeddings.parquet")["embedding"].to_pylist()
    vectors += [vectors[0]] * 200
    invalid = [None, [None] * 64, [math.nan] * 64, [1e30] * 64]
    data_dir = made_up.write_corpus(
        {"embeddings": list(enumerate(vectors + invalid))}, tmp_path
    )
    actual = (
        queries.whitened_embeddings(spark, data_dir)
        .toPandas()
        .pivot(index="vec_id", columns="component")
    )

    quantized = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    distinct = np.unique(quantized, axis=0)
    scaled_deviations = len(distinct) * quantized - distinct.sum(axis=0)
    variances, eigvecs = np.linalg.eigh(np.cov(distinct.T - 1_000_000, bias=True))
    expected = (
        scaled_deviations
        / len(distinct)
        @ eigvecs[:, :-17:-1]
        / np.sqrt(variances[:-17:-1])
    )

    assert list(actual.index) == list(range(len(vectors))) and list(
        actual.whitened
    ) == list(range(1, 17))
    signs = np.sign(expected[0] * actual.whitened.to_numpy()[0])
    np.testing.assert_allclose(actual.whitened, expected * signs, atol=1e-8)
    np.testing.assert_allclose(
        actual.explained.iloc[0], variances[:-17:-1] / variances.sum(), rtol=1e-12
    )
    assert (
        actual.deviation.to_numpy()
        == np.square(scaled_deviations).sum(axis=1, keepdims=True)
    ).all()
    assert (actual.n == len(distinct)).all(axis=None) and (
        actual.identity_error < 1e-12
    ).all(axis=None)


def test_preserves_duplicate_and_null_ids_and_returns_null_deviation_on_int64_overflow(
    spark, tmp_path
):
    rows = [(1, [0.0]), (1, [0.0]), (None, [1e12])]
    actual = queries.whitened_embeddings(
        spark, made_up.write_corpus({"embeddings": rows}, tmp_path)
    ).collect()
    assert sorted(
        (round(row.whitened), row.vec_id, row.n, row.deviation) for row in actual
    ) == [
        (-1, 1, 2, None),
        (-1, 1, 2, None),
        (1, None, 2, None),
    ]


@pytest.mark.parametrize("count", [0, 1, 40])
def test_persisted_model_round_trips_exactly(spark, folder, count):
    vectors = [
        (vector.tolist(),)
        for vector in np.random.default_rng(0).normal(size=(count, 3))
    ]
    model = fit_whitening(
        table(spark, vectors, "embedding array<double>"), components=2
    )
    stored_df = folder.write("whitening", whitening.whitening_table(spark, model))
    np.testing.assert_equal(
        vars(whitening.whitening_from_table(stored_df)), vars(model)
    )
    with pytest.raises(ValueError, match="exactly one row"):
        whitening.whitening_from_table(stored_df.limit(0))
