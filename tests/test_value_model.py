import numpy as np

from larchmere.operators.linear_model import least_squares_weights, value_model
from larchmere.plans import housing


def refitted(rows, features, label):
    """Every row's value under a fit of the train rows with NumPy."""
    z = np.array([[1.0, *(r[f] for f in features)] for r in rows])
    train = np.array([r["split"] == "train" for r in rows])
    y = np.array([r[label] for r in rows])
    scale = np.abs(z).max(0)
    return z @ (np.linalg.lstsq(z[train] / scale, y[train], rcond=None)[0] / scale)


def test_refitting_the_train_rows_gives_every_prediction(spark, sf):
    table = spark.read.parquet(f"{sf}/housing.parquet")
    features = [c for c in table.columns if c not in ("row_id", "median_house_value")]
    out = housing.housing_value_model(spark, sf)
    rows = out.join(table.dropDuplicates(["row_id"]), "row_id").collect()
    usable = table.dropna().select("row_id").distinct().count()
    assert out.count() == len(rows) == usable
    assert np.abs(refitted(rows, features, "actual") - [r["prediction"] for r in rows]).max() < 1e-6
    assert 0.1 < np.mean([r["split"] == "test" for r in rows]) < 0.3


def test_split_ignores_order_partitions_and_copies(spark, sf):
    table = spark.read.parquet(f"{sf}/housing.parquet")
    def splits(df):
        return {r["row_id"]: r["split"] for r in value_model(df, ["total_rooms"], "median_house_value", "row_id").collect()}
    assert splits(table) == splits(table.union(table).orderBy("population").repartition(7))


def test_columns_that_nearly_depend_on_each_other(spark):
    rng = np.random.default_rng(3)
    a = rng.standard_normal(400) + 1000
    b = a + rng.standard_normal(400) * 1e-7  # sums of products would not tell these apart
    y = 3 * a - 2 * b + 5
    rows = spark.createDataFrame(list(zip(a.tolist(), b.tolist(), [7.0] * 400, y.tolist(), strict=True)), "a double, b double, c double, y double")
    weights = least_squares_weights(rows.repartition(6), ["a", "b", "c"], "y")
    assert np.abs(np.column_stack((np.ones(400), a, b, np.full(400, 7.0))) @ weights - y).max() < 1e-8


def test_tables_without_usable_rows(spark):
    empty = spark.createDataFrame([(1, None, 2.0), (2, float("nan"), 1.0)], "row_id long, x double, y double")
    assert value_model(empty, ["x"], "y", "row_id").count() == 0
