import math

import numpy as np

from larchmere.operators import regression
from larchmere.plans import housing
from larchmere.sources.tables import read_table
from tests.conftest import assert_same_rows


def _brute_force_steps(xs, ys, steps, lr=1e-7, clip=5.0):
    w = b = 0.0
    out = []
    for s in range(1, steps + 1):
        gw = sum(2 * (w * x + b - y) * x for x, y in zip(xs, ys))
        gb = sum(2 * (w * x + b - y) for x, y in zip(xs, ys))
        norm = math.sqrt(gw * gw + gb * gb)
        k = lr * clip / max(norm, clip)
        w, b = w - k * gw, b - k * gb
        out.append((s, norm, w, b))
    return out


def test_one_step_example(spark):
    pairs = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0)], "x double, y double")
    (step, norm, w, b), = regression.step_trace(spark, pairs, 1).collect()
    assert math.isclose(norm, 23.3238, rel_tol=1e-5)
    assert math.isclose(w, 4.287465e-7, rel_tol=1e-6) and math.isclose(b, 2.572479e-7, rel_tol=1e-6)


def test_label_divisor_example(spark):
    df = spark.createDataFrame([(1.0, 2000.0), (2.0, 4000.0), (None, 1.0), (3.0, float("nan"))],
                               "total_rooms double, median_house_value double")
    fit = regression.fit_linear_clipped(spark, regression.usable_pairs(df, label_divisor=1000), 1).first()
    assert fit.rows_used == 2
    assert math.isclose(fit.weight, 4.287465e-7, rel_tol=1e-6)


def test_steps_match_per_row_gradients(spark, sf):
    pdf = read_table(spark, sf, "housing").toPandas()
    ok = pdf.total_rooms.notna() & pdf.median_house_value.notna()
    xs, ys = pdf.total_rooms[ok].tolist(), (pdf.median_house_value[ok] / 1000).tolist()
    expected = _brute_force_steps(xs, ys, 10)
    got = [tuple(r) for r in housing.housing_gradient_step_trace(spark, sf).orderBy("step").collect()]
    for g, e in zip(got, expected):
        assert g[0] == e[0]
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(g[1:], e[1:]))


def test_trace_matches_recursive_sql(spark, sf, duck):
    assert_same_rows(housing.housing_gradient_step_trace(spark, sf), duck, regression.HOUSING_GRADIENT_STEP_TRACE_SQL)


def test_least_squares(spark, sf, duck):
    assert_same_rows(housing.housing_least_squares_check(spark, sf), duck, regression.HOUSING_LEAST_SQUARES_SQL)
    pairs = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    r = regression.least_squares(pairs).first()
    assert r.rows_used == 2 and r.slope is None and r.intercept is None


def test_workable_learning_rate_approaches_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 2, 500)
    pairs = spark.createDataFrame([(float(a), float(3 * a + 1 + rng.normal(0, 0.1))) for a in x], "x double, y double")
    fit = regression.fit_linear_clipped(spark, pairs, 20000, learning_rate=5e-4, clip_norm=1e9).first()
    ls = regression.least_squares(pairs).first()
    assert math.isclose(fit.weight, ls.slope, rel_tol=1e-3) and math.isclose(fit.intercept, ls.intercept, rel_tol=1e-2)


def test_fit_error_and_regression_agree(spark, sf):
    err = housing.housing_fit_error(spark, sf).first()
    fit = housing.housing_price_regression(spark, sf).first()
    assert err.rows_used == fit.rows_used and err.steps == fit.steps == 100
    assert math.isclose(err.weight, fit.weight, rel_tol=1e-9)
    pdf = read_table(spark, sf, "housing").toPandas()
    ok = pdf.total_rooms.notna() & pdf.median_house_value.notna()
    resid = err.weight * pdf.total_rooms[ok] + err.intercept - pdf.median_house_value[ok] / 1000
    assert math.isclose(err.rmse, float(np.sqrt(np.mean(resid ** 2))), rel_tol=1e-9)


def test_assemble_and_select(spark, sf, duck):
    assert_same_rows(housing.assemble_features(spark, sf), duck, regression.ASSEMBLE_FEATURES_SQL)
    assert_same_rows(housing.select_features_label(spark, sf), duck, regression.SELECT_FEATURES_LABEL_SQL)


def test_two_feature_steps_match_per_row_gradients(spark):
    rng = np.random.default_rng(11)
    x = rng.uniform(0, 3, (200, 2))
    y = 2 * x[:, 0] - x[:, 1] + 0.5 + rng.normal(0, 0.05, 200)
    rows = [(float(a), float(b), float(t)) for (a, b), t in zip(x, y)] + [(None, 1.0, 1.0), (1.0, float("nan"), 2.0)]
    df = spark.createDataFrame(rows, "a double, b double, label double")
    fit = {r.name: r.value for r in regression.fit_linear_clipped_features(
        spark, df, ["a", "b"], "label", steps=5, learning_rate=1e-3, clip_norm=5.0).collect()}
    theta = np.zeros(3)
    z = np.column_stack([x, np.ones(200)])
    for _ in range(5):
        g = 2 * z.T @ (z @ theta - y)
        theta = theta - 1e-3 * g * 5.0 / max(np.linalg.norm(g), 5.0)
    assert np.allclose([fit["a"], fit["b"], fit["intercept"]], theta, rtol=1e-9)
    long = {r.name: r.value for r in regression.fit_linear_clipped_features(
        spark, df, ["a", "b"], "label", steps=20000, learning_rate=5e-4, clip_norm=1e9).collect()}
    best = np.linalg.lstsq(z, y, rcond=None)[0]
    assert np.allclose([long["a"], long["b"], long["intercept"]], best, rtol=1e-6)


def test_fit_and_error_match_recursive_sql(spark, sf, duck):
    assert_same_rows(housing.housing_fit_error(spark, sf), duck, regression.HOUSING_FIT_ERROR_SQL)
    assert_same_rows(housing.housing_price_regression(spark, sf), duck, regression.HOUSING_PRICE_REGRESSION_SQL)


def test_predictions_match_recursive_sql(spark, sf, duck):
    assert_same_rows(housing.housing_price_predictions(spark, sf), duck, regression.HOUSING_PRICE_PREDICTIONS_SQL)
