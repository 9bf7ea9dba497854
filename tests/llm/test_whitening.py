import numpy as np
import pytest

from larchmere.llm.whitening import _corrections, leading_pairs, whiten_embeddings


@pytest.mark.parametrize("size, spread", [(1, 1), (5, 0), (30, 2), (300, 3)])
def test_leading_pairs_equal_a_dense_solver(size, spread):
    data = np.random.default_rng(size).standard_normal((400, size)) * np.linspace(1, 1 + spread, size)
    matrix = data.T @ data / 400
    values, vectors = leading_pairs(lambda block: matrix @ block, size, 4, np.trace(matrix))
    expected = np.linalg.eigvalsh(matrix)[::-1][:4]
    assert np.allclose(values, expected, rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * expected[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-14)


def test_equal_and_missing_variances():
    for diagonal, found in (([5.0] * 6 + [1] * 8, 4), ([3.0, 0, 0, 0, 0], 1)):
        values, _ = leading_pairs(lambda block, d=diagonal: np.array(d)[:, None] * block, len(diagonal), 4, sum(diagonal))
        assert len(values) == found and np.allclose(values, diagonal[0])


def test_corrections_solve_the_projected_equation(monkeypatch):
    monkeypatch.setattr("larchmere.llm.whitening._INNER_STEPS", 60)
    rng = np.random.default_rng(2)
    matrix = np.diag(np.arange(1.0, 21))
    ritz = np.linalg.qr(rng.standard_normal((20, 1)))[0]
    value = (ritz * (matrix @ ritz)).sum(0)
    residual = matrix @ ritz - ritz * value
    t = _corrections(lambda v: matrix @ v, np.zeros((20, 0)), ritz, value, residual)
    left = matrix @ t - t * value
    left -= ritz * (ritz * left).sum(0)
    assert np.allclose(left, -residual, atol=1e-8) and abs((ritz * t).sum()) < 1e-10


def expected_rows(rows):
    usable = [(i, np.floor(np.array(v, float) * 256).astype(int)) for i, v in rows
              if v and all(c is not None and np.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x.tolist()) for _, x in usable}))
    centred = fit - fit.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    share = values / np.square(centred).sum() * len(fit)
    return {
        (i, k + 1): (len(fit), int(np.square(len(fit) * x - fit.sum(0)).sum()), abs((x - fit.mean(0)) @ vectors[:, k]) / values[k] ** 0.5, share[k])
        for i, x in usable for k in range(4)
    }


def test_whitened_rows_equal_brute_force(spark):
    # Made-up vectors with copies, nulls and entries that are no numbers.
    rng = np.random.default_rng(5)
    vectors = [(v * np.arange(1, 9) / 4).tolist() for v in rng.standard_normal((60, 8))]
    vectors += vectors[:20] + [vectors[0]] * 30 + [None, [], [None] * 8, [float("nan")] * 8, [float("-inf")] * 8]
    rows = list(enumerate(vectors))
    table = spark.createDataFrame([(i, v, "clash", 1) for i, v in rows], "vec_id long, embedding array<double>, x string, n int")
    got = {(r[0], r[1]): r for r in whiten_embeddings(spark, table.repartition(4)).collect()}
    expected = expected_rows(rows)
    assert got.keys() == expected.keys()
    for place, (n, deviation, whitened, share) in expected.items():
        r = got[place]
        assert (r["n"], r["deviation"]) == (n, deviation)
        assert np.allclose((abs(r["whitened"]), r["explained"]), (whitened, share), rtol=1e-9, atol=1e-9)
        assert r["identity_error"] < 1e-10


def test_tables_without_variance_and_large_deviations(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten_embeddings(spark, spark.createDataFrame([], schema)).count() == 0
    assert whiten_embeddings(spark, spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
    far = whiten_embeddings(spark, spark.createDataFrame([(1, [2.0**30]), (2, [0.0])], schema)).collect()
    assert [int(r["deviation"]) for r in far] == [2**76, 2**76]
    with pytest.raises(ValueError, match="between 1 and 2 entries"):
        whiten_embeddings(spark, spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], schema))
