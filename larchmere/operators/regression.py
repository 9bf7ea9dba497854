"""Linear regression of a label on numeric features.

The clipped gradient-descent fit needs, at every step, the gradient of the
summed squared error. For a linear model ``theta . z`` with ``z`` the features
and a constant 1, that gradient is ``2 (Z^T Z theta - Z^T y)``: linear in the
sums of ``z z^T`` and ``z y``. One distributed aggregation computes those few
numbers and every step then runs on the driver on them: the data is read once,
not once per step, and only coefficients and sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from larchmere.operators.profiling import nan_sql

LEARNING_RATE = 1e-7
CLIP_NORM = 5.0


def _present(c):
    return c.isNotNull() & ~F.isnan(c)


def select_features_label(
    df: DataFrame, features: Sequence[str] = ("total_rooms",), label: str = "median_house_value", key: str = "row_id"
) -> DataFrame:
    """The key, the feature columns and the label, taken from the same rows."""
    return df.select(key, *features, label)


def assemble_features(
    df: DataFrame, features: Sequence[str] = ("total_rooms",), label: str = "median_house_value", key: str = "row_id"
) -> DataFrame:
    """``key``, ``features`` (the unscaled feature values, in order, as an array
    of doubles) and ``label``, for rows whose features are all present.

    ``pyspark.ml.functions.array_to_vector`` turns ``features`` into an MLlib
    vector when an MLlib estimator is to be used.
    """
    cols = [F.col(c).cast("double") for c in features]
    keep = _present(cols[0])
    for c in cols[1:]:
        keep = keep & _present(c)
    return df.where(keep).select(
        key, F.array(*cols).alias("features"), F.col(label).cast("double").alias("label")
    )


def usable_pairs(
    df: DataFrame, feature: str = "total_rooms", label: str = "median_house_value", label_divisor: float = 1.0
) -> DataFrame:
    """``(x, y)`` with ``y = label / label_divisor``, for rows where both are
    present (not null, not NaN)."""
    x = F.col(feature).cast("double")
    y = F.col(label).cast("double") / F.lit(float(label_divisor))
    return df.select(x.alias("x"), y.alias("y")).where(_present(F.col("x")) & _present(F.col("y")))


def usable_rows(
    df: DataFrame, features: Sequence[str], label: str, label_divisor: float = 1.0
) -> DataFrame:
    """Feature columns ``x0, x1, ...`` and ``y = label / label_divisor`` for rows
    where every value is present."""
    xs = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)]
    y = (F.col(label).cast("double") / F.lit(float(label_divisor))).alias("y")
    out = df.select(*xs, y)
    keep = _present(F.col("y"))
    for i in range(len(features)):
        keep = keep & _present(F.col(f"x{i}"))
    return out.where(keep)


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics of a least-squares fit with an intercept: with
    ``z = (x0, ..., x_{p-1}, 1)``, ``gram`` is the sum of ``z z^T`` and ``cross``
    the sum of ``z y`` over the rows; ``n`` is the number of rows."""

    n: int
    gram: np.ndarray
    cross: np.ndarray


def moments(rows: DataFrame, features: Sequence[str] | None = None) -> Moments:
    """One aggregation over ``rows`` (feature columns and ``y``; by default the
    single feature ``x`` of :func:`usable_pairs`); returns (p + 1)^2 + p + 2
    numbers, however many rows there are."""
    names = list(features) if features is not None else ["x"]
    z = [F.col(c) for c in names] + [F.lit(1.0)]
    k = len(z)
    sums = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i, k):
            sums.append(F.sum(z[i] * z[j]).alias(f"g{i}_{j}"))
        sums.append(F.sum(z[i] * F.col("y")).alias(f"c{i}"))
    r = rows.agg(*sums).first()
    gram = np.zeros((k, k))
    cross = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            gram[i, j] = gram[j, i] = r[f"g{i}_{j}"] or 0.0
        cross[i] = r[f"c{i}"] or 0.0
    return Moments(int(r["n"]), gram, cross)


def gradient(m: Moments, theta: np.ndarray) -> np.ndarray:
    """Gradient of sum((theta . z - y)^2) with respect to theta (weights, then intercept)."""
    return 2.0 * (m.gram @ theta - m.cross)


def clipped_steps(
    m: Moments, steps: int, learning_rate: float = LEARNING_RATE, clip_norm: float = CLIP_NORM
) -> list[tuple[int, float, np.ndarray]]:
    """``(step, grad_norm, theta)`` after each step from zero; a step is
    ``theta -= learning_rate * g * clip_norm / max(|g|, clip_norm)``."""
    theta = np.zeros(len(m.cross))
    trace = []
    for step in range(1, steps + 1):
        g = gradient(m, theta)
        norm = float(np.sqrt(np.sum(g * g)))
        theta = theta - learning_rate * g * (clip_norm / max(norm, clip_norm))
        trace.append((step, norm, theta.copy()))
    return trace


def step_trace(
    spark: SparkSession, pairs: DataFrame, steps: int = 10,
    learning_rate: float = LEARNING_RATE, clip_norm: float = CLIP_NORM,
) -> DataFrame:
    """One row per step of a one-feature fit: ``step, grad_norm, weight, intercept``."""
    schema = StructType([
        StructField("step", IntegerType()), StructField("grad_norm", DoubleType()),
        StructField("weight", DoubleType()), StructField("intercept", DoubleType()),
    ])
    rows = [
        (step, norm, float(theta[0]), float(theta[1]))
        for step, norm, theta in clipped_steps(moments(pairs), steps, learning_rate, clip_norm)
    ]
    return spark.createDataFrame(rows, schema)


def fit_coefficients(
    rows: DataFrame, features: Sequence[str] | None = None, steps: int = 100,
    learning_rate: float = LEARNING_RATE, clip_norm: float = CLIP_NORM,
) -> tuple[int, np.ndarray]:
    """Rows used and ``theta`` (one weight per feature, then the intercept) after
    ``steps`` clipped steps."""
    m = moments(rows, features)
    theta = clipped_steps(m, steps, learning_rate, clip_norm)[-1][2] if steps else np.zeros(len(m.cross))
    return m.n, theta


def fit_linear_clipped(
    spark: SparkSession, pairs: DataFrame, steps: int = 100,
    learning_rate: float = LEARNING_RATE, clip_norm: float = CLIP_NORM,
) -> DataFrame:
    """One row for a one-feature fit: ``steps, rows_used, weight, intercept``."""
    n, theta = fit_coefficients(pairs, None, steps, learning_rate, clip_norm)
    schema = StructType([
        StructField("steps", IntegerType()), StructField("rows_used", LongType()),
        StructField("weight", DoubleType()), StructField("intercept", DoubleType()),
    ])
    return spark.createDataFrame([(steps, n, float(theta[0]), float(theta[1]))], schema)


def fit_linear_clipped_features(
    spark: SparkSession, df: DataFrame, features: Sequence[str], label: str, steps: int = 100,
    learning_rate: float = LEARNING_RATE, clip_norm: float = CLIP_NORM, label_divisor: float = 1.0,
) -> DataFrame:
    """A fit on any number of features: one row per coefficient, ``name``
    (a feature, or ``intercept``) and ``value``, plus ``rows_used``."""
    rows = usable_rows(df, features, label, label_divisor)
    n, theta = fit_coefficients(rows, [f"x{i}" for i in range(len(features))], steps, learning_rate, clip_norm)
    names = list(features) + ["intercept"]
    return spark.createDataFrame(
        [(name, float(v), n) for name, v in zip(names, theta)], "name string, value double, rows_used bigint"
    )


def fit_error(
    spark: SparkSession, pairs: DataFrame, steps: int = 100,
    learning_rate: float = LEARNING_RATE, clip_norm: float = CLIP_NORM,
) -> DataFrame:
    """The fitted line after ``steps`` steps and its root mean squared error over
    the pairs, computed from the residuals in a second pass (not from the
    moments, which would cancel catastrophically for a good fit)."""
    n, theta = fit_coefficients(pairs, None, steps, learning_rate, clip_norm)
    w, b = float(theta[0]), float(theta[1])
    residual = F.lit(w) * F.col("x") + F.lit(b) - F.col("y")
    return pairs.agg(F.sqrt(F.avg(residual * residual)).alias("rmse")).select(
        F.lit(steps).cast("int").alias("steps"),
        F.lit(n).cast("long").alias("rows_used"),
        F.lit(w).cast("double").alias("weight"),
        F.lit(b).cast("double").alias("intercept"),
        "rmse",
    )


def predictions(
    pairs: DataFrame, steps: int = 100, learning_rate: float = LEARNING_RATE, clip_norm: float = CLIP_NORM,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Every usable row with the fitted line's ``prediction`` and ``residual``
    (prediction minus y) after ``steps`` steps: the fit is one aggregation,
    the predictions a projection that needs no shuffle."""
    _, theta = fit_coefficients(pairs, None, steps, learning_rate, clip_norm)
    w, b = float(theta[0]), float(theta[1])
    prediction = F.lit(w) * F.col("x") + F.lit(b)
    return pairs.select(
        *keys, "x", "y", prediction.alias("prediction"), (prediction - F.col("y")).alias("residual")
    )


def least_squares(pairs: DataFrame) -> DataFrame:
    """Closed-form least-squares slope and intercept (null when x takes fewer
    than two distinct values), using Spark's numerically stable moments."""
    has_spread = F.var_pop("x") > 0
    return pairs.agg(
        F.count(F.lit(1)).alias("rows_used"),
        F.when(has_spread, F.regr_slope("y", "x")).alias("slope"),
        F.when(has_spread, F.regr_intercept("y", "x")).alias("intercept"),
    )


# Reference queries in DuckDB SQL over a ``housing`` view.

_PAIRS_SQL = (
    "SELECT total_rooms AS x, median_house_value / 1000 AS y FROM housing "
    f"WHERE total_rooms IS NOT NULL AND NOT {nan_sql('total_rooms')} "
    f"AND median_house_value IS NOT NULL AND NOT {nan_sql('median_house_value')}"
)

HOUSING_LEAST_SQUARES_SQL = f"""
SELECT count(*) AS rows_used,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM ({_PAIRS_SQL})
"""

SELECT_FEATURES_LABEL_SQL = "SELECT row_id, total_rooms, median_house_value FROM housing"

ASSEMBLE_FEATURES_SQL = (
    "SELECT row_id, [total_rooms] AS features, median_house_value AS label FROM housing "
    f"WHERE total_rooms IS NOT NULL AND NOT {nan_sql('total_rooms')}"
)

# The clipped steps as a recursive query: each step recomputes the gradient
# from the residuals of every usable row.
_STEPS_SQL = """
WITH RECURSIVE pairs AS ({pairs}),
steps(step, grad_norm, weight, intercept) AS (
  SELECT 0, CAST(NULL AS DOUBLE), 0.0::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT s.step + 1, g.norm,
         s.weight - 1e-7 * g.gw * 5 / greatest(g.norm, 5),
         s.intercept - 1e-7 * g.gb * 5 / greatest(g.norm, 5)
  FROM steps s,
       LATERAL (SELECT gw, gb, sqrt(gw * gw + gb * gb) AS norm FROM (
         SELECT sum(2 * (s.weight * x + s.intercept - y) * x) AS gw,
                sum(2 * (s.weight * x + s.intercept - y)) AS gb FROM pairs)) g
  WHERE s.step < {steps}
)
"""

HOUSING_GRADIENT_STEP_TRACE_SQL = (
    _STEPS_SQL.format(pairs=_PAIRS_SQL, steps=10)
    + "SELECT CAST(step AS INTEGER) AS step, grad_norm, weight, intercept FROM steps WHERE step > 0"
)

HOUSING_PRICE_REGRESSION_SQL = (
    _STEPS_SQL.format(pairs=_PAIRS_SQL, steps=100)
    + "SELECT 100 AS steps, (SELECT count(*) FROM pairs) AS rows_used, weight, intercept "
    + "FROM steps WHERE step = 100"
)

HOUSING_FIT_ERROR_SQL = (
    _STEPS_SQL.format(pairs=_PAIRS_SQL, steps=100)
    + "SELECT 100 AS steps, count(*) AS rows_used, any_value(s.weight) AS weight, "
    + "any_value(s.intercept) AS intercept, sqrt(avg(power(s.weight * x + s.intercept - y, 2))) AS rmse "
    + "FROM pairs, (SELECT * FROM steps WHERE step = 100) s"
)

HOUSING_PRICE_PREDICTIONS_SQL = (
    _STEPS_SQL.format(pairs=_PAIRS_SQL.replace("SELECT total_rooms AS x", "SELECT row_id, total_rooms AS x"),
                      steps=100)
    + "SELECT row_id, x, y, s.weight * x + s.intercept AS prediction, "
    + "s.weight * x + s.intercept - y AS residual FROM pairs, (SELECT * FROM steps WHERE step = 100) s"
)
