"""Housing jobs: column profiles, a seeded shuffle and the clipped
gradient-descent line of house value (in thousands) on room count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larchmere.operators import linear_model, neighbourhood, profiling, regression
from larchmere.sources.housing import scan_csv_inferred
from larchmere.sources.tables import read_table

FEATURE = "total_rooms"
LABEL = "median_house_value"
LABEL_DIVISOR = 1000
SEED = 42


def _housing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "housing")


def _profiled_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "row_id"]


def select_features_label(spark: SparkSession, root: str) -> DataFrame:
    return regression.select_features_label(_housing(spark, root))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    return regression.assemble_features(_housing(spark, root))


def count_non_null(spark: SparkSession, root: str) -> DataFrame:
    return profiling.count_non_null(_housing(spark, root))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return profiling.describe_numeric(_housing(spark, root), exact=True)


def describe_numeric_approx(spark: SparkSession, root: str) -> DataFrame:
    return profiling.describe_numeric(_housing(spark, root), exact=False)


def shuffle_rows(spark: SparkSession, root: str) -> DataFrame:
    return profiling.shuffle_rows(_housing(spark, root), SEED)


def scale_column(spark: SparkSession, root: str) -> DataFrame:
    return profiling.scale_column(_housing(spark, root), LABEL, LABEL_DIVISOR)


def _pairs(df: DataFrame) -> DataFrame:
    return regression.usable_pairs(df, FEATURE, LABEL, LABEL_DIVISOR)


def housing_least_squares_check(spark: SparkSession, root: str) -> DataFrame:
    return regression.least_squares(_pairs(_housing(spark, root)))


def housing_gradient_step_trace(spark: SparkSession, root: str, steps: int = 10) -> DataFrame:
    return regression.step_trace(spark, _pairs(_housing(spark, root)), steps)


def housing_fit_error(spark: SparkSession, root: str, steps: int = 100) -> DataFrame:
    return regression.fit_error(spark, _pairs(_housing(spark, root)), steps)


def housing_price_predictions(spark: SparkSession, root: str, steps: int = 100) -> DataFrame:
    """Each usable housing row's value in thousands, the fitted line's
    prediction after ``steps`` clipped steps, and the residual."""
    df = _housing(spark, root)
    x = F.col(FEATURE).cast("double")
    y = F.col(LABEL).cast("double") / F.lit(float(LABEL_DIVISOR))
    pairs = df.select("row_id", x.alias("x"), y.alias("y")).where(
        x.isNotNull() & ~F.isnan(x) & y.isNotNull() & ~F.isnan(y)
    )
    return regression.predictions(pairs, steps, keys=["row_id"])


def housing_price_regression(spark: SparkSession, root: str, steps: int = 100, seed: int = SEED) -> DataFrame:
    """The profile job's preparation (seeded shuffle, label in thousands), then
    the clipped gradient-descent fit; returns the coefficients."""
    prepared = profiling.scale_column(profiling.random_order(_housing(spark, root), seed), LABEL, LABEL_DIVISOR)
    pairs = regression.usable_pairs(prepared, FEATURE, LABEL, 1.0)
    return regression.fit_linear_clipped(spark, pairs, steps)


def housing_profile_report(spark: SparkSession, csv_uri: str, seed: int = SEED) -> DataFrame:
    """Profiles housing CSV (header, inferred types) as read (``raw``) and after a
    seeded random reordering with the label divided by 1,000 (``scaled``).

    The typed rows are stored once, so that the text is parsed once, and so are the
    reordered ones. The non-missing values are counted before anything else; they
    are the ``count`` column.
    """
    raw = scan_csv_inferred(spark, csv_uri).checkpoint()
    counted = profiling.count_non_null(raw)
    non_null = spark.createDataFrame(counted.collect(), counted.schema)  # one row per column
    prepared = profiling.scale_column(profiling.random_order(raw, seed), LABEL, LABEL_DIVISOR).checkpoint()
    stages = [
        profiling.describe(rows, {c: F.col(c).cast("double") for c in _profiled_columns(rows)}, exact=True)
        .withColumn("stage", F.lit(stage))
        for stage, rows in (("raw", raw), ("scaled", prepared))
    ]
    return stages[0].unionByName(stages[1]).drop("count").join(non_null, "column").select(
        "stage", "column", F.col("non_null").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max",
    )


def housing_value_model(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """House values in thousands, fitted on all other measures of four in five
    blocks and predicted for all, so that the error on the others shows."""
    df = _housing(spark, root)
    features = [c for c in _profiled_columns(df) if c != LABEL]
    return linear_model.value_model(df, features, LABEL, "row_id", LABEL_DIVISOR, seed)


def housing_neighbourhood_values(spark: SparkSession, root: str) -> DataFrame:
    """Each block's value in thousands beside the mean of the blocks within 10 km."""
    return neighbourhood.neighbourhood_values(_housing(spark, root), LABEL, divisor=LABEL_DIVISOR)


# Reference query in DuckDB SQL over a ``housing`` view.
HOUSING_PROFILE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, * FROM ({profiling.describe_sql(expr, column)})"
    for stage in ("raw", "scaled")
    for column in profiling.HOUSING_COLUMNS[1:]
    for expr in [f"{column} / 1000" if stage == "scaled" and column == LABEL else column]
)
