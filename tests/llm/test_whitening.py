"""Test spectrum slicing against a dense eigensolver, and whitening on edge-case vectors."""

import numpy as np
import pytest

from factorloom.llm.spectrum import Inertia, leading_eigenpairs
from factorloom.llm.whitening import Whitening, identity_error, whiten, whitening_report
from tests.llm import brute_force
from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_same_rows

SPECTRA = {
    "distinct": np.linspace(80, 50, 64),
    "all equal": np.ones(20),
    "repeated": np.repeat([9.0, 4.0, 1.0, 0.0], 4),
    "nearly equal": 1 + np.array([1e-3, 1e-6, 1e-9, 1e-12, 1e-14, 1e-15, 0]),
    "graded": 10.0 ** -np.arange(11),
    "single": np.array([3.0]),
    "none": np.zeros(3),
}


def table(spark, rows, element_type="double"):
    embeddings_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2),
        f"vec_id long, embedding array<{element_type}>",
    )
    return with_conflicting_columns(embeddings_df.cache())


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_slicing_finds_leading_eigenpairs_in_order(spectrum):
    rng = np.random.default_rng(0)
    size = len(spectrum)
    for basis in [
        np.eye(size)[::-1],
        *(np.linalg.qr(rng.normal(size=(size, size))).Q for _ in range(10)),
    ]:
        matrix = basis * spectrum @ basis.T
        values, vectors = leading_eigenpairs(matrix, 16)
        np.testing.assert_allclose(
            values, spectrum[spectrum > 0][:16], rtol=0, atol=1e-13 * spectrum[0]
        )
        np.testing.assert_allclose(
            vectors @ vectors.T, np.eye(len(values)), rtol=0, atol=1e-13
        )
        np.testing.assert_allclose(
            vectors @ matrix,
            values[:, None] * vectors,
            rtol=0,
            atol=2e-13 * spectrum[0],
        )


def test_inertia_counts_eigenvalues_above_any_shift():
    noise = np.random.default_rng(1).normal(size=(30, 30)) / 100
    for matrix in (noise + noise.T, np.array([[0, 0.5], [0.5, 0]])):
        shifts, inertia = np.linspace(-0.6, 0.6, 101), Inertia(matrix)
        expected = (np.linalg.eigvalsh(matrix) > shifts[:, None]).sum(axis=1)
        assert [inertia.above(shift) for shift in shifts] == expected.tolist()


def test_whitening_report_matches_dense_solution_with_large_mean(spark):
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(200, 6)) @ rng.normal(0, 9, (6, 6))).astype(int) + 10**12
    rows = [*enumerate(points.tolist()), *[(7, points[7].tolist())] * 100]
    invalid_rows = [(300, None), (301, []), (302, [1, None, 3, 4, 5, 6]), (303, [1, 2])]
    assert_same_rows(
        whitening_report(table(spark, rows + invalid_rows, "long"), 4),
        brute_force.compute_whitening_report(rows, 4),
    )


@pytest.mark.parametrize("size", [1e300, 1e-300])
def test_whitening_returns_null_for_invalid_vectors_and_drops_zero_variance_components(
    spark, size
):
    collinear_rows = [(None, [size, size, 0.0]), (None, [-size, -size, 0.0])] * 2
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 1.0],
        *([1.0, float(text), 1.0] for text in ("nan", "inf", "-inf")),
    ]
    embeddings_df = table(spark, [*collinear_rows, *enumerate(invalid_vectors)])
    model = Whitening.fit(embeddings_df)
    whitened_df = whiten(
        embeddings_df.withColumn("whitened", embeddings_df.score), model
    )
    assert whitened_df.columns == [
        *embeddings_df.columns,
        "whitened",
    ] and model.explained == pytest.approx([1])
    assert [row.whitened for row in whitened_df.collect()] == [
        pytest.approx([1]),
        pytest.approx([-1]),
    ] * 2 + [None] * 7
    assert identity_error(embeddings_df.where("embedding is null"), model) == 0
    assert identity_error(
        embeddings_df.where("get(embedding, 0) < 0"), model
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, [3, 4]), (2, [3, 4])]],
    ids=["empty", "null", "constant"],
)
def test_zero_variance_input_returns_no_rows(spark, rows):
    assert whitening_report(table(spark, rows, "long")).collect() == []


def test_deviation_is_null_on_int64_overflow(spark):
    rows = whitening_report(
        table(spark, [(1, [2**40]), (2, [-(2**40)]), (3, [0])], "long")
    ).collect()
    assert {row.vec_id: row.deviation for row in rows} == {1: None, 2: None, 3: 0}
