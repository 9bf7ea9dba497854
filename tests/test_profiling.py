import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from larchmere.operators import profiling
from larchmere.plans import housing
from larchmere.sources.housing import scan_csv_inferred
from larchmere.sources.tables import read_table
from tests.conftest import as_rows, assert_same_rows


def _example(spark):
    return spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")


def test_describe_example(spark):
    for exact in (True, False):
        r = profiling.describe(_example(spark), ["x"], exact=exact).first()
        assert (r["count"], r.mean, r["min"], r["max"]) == (4, 4.0, 1.0, 10.0)
        assert math.isclose(r.std, 4.082483, rel_tol=1e-6)
        if exact:
            assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 4.75)


def test_describe_empty_and_single(spark):
    df = spark.createDataFrame([(None, 5.0), (float("nan"), None)], "a double, b double")
    rows = {r.column: r for r in profiling.describe(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 0 and rows["a"].mean is None and rows["a"].q50 is None
    assert rows["b"]["count"] == 1 and rows["b"].std is None and rows["b"].q25 == 5.0 == rows["b"].q75


def test_describe_matches_reference_sql(spark, sf, duck):
    assert_same_rows(housing.describe_numeric(spark, sf), duck, profiling.DESCRIBE_NUMERIC_SQL)


@pytest.mark.parametrize("accuracy", [10_000, 200, 20])
def test_exact_quartiles_of_whole_table(spark, data_dir, monkeypatch, accuracy):
    # A coarse sketch cuts slices far from the wanted ranks.
    monkeypatch.setattr(profiling, "APPROX_ACCURACY", accuracy)
    df = read_table(spark, f"{data_dir}/sf0.1", "housing")
    cols = [c for c in df.columns if c != "row_id"]
    got = {r.column: r for r in profiling.describe(df, cols).collect()}
    pdf = df.toPandas()
    for c in cols:
        values = pdf[c].dropna().to_numpy()
        assert got[c]["count"] == len(values)
        expected = list(np.quantile(values, [0.25, 0.5, 0.75]))
        assert [got[c].q25, got[c].q50, got[c].q75] == pytest.approx(expected, rel=1e-12), c


def test_exact_quartiles_with_many_repeated_values(spark, monkeypatch):
    monkeypatch.setattr(profiling, "APPROX_ACCURACY", 100)
    rng = np.random.default_rng(4)
    xs = np.concatenate([rng.integers(0, 7, 3000), rng.normal(3, 2, 500), [np.inf, -np.inf]]).astype(float)
    df = spark.createDataFrame([(float(x),) for x in xs], "x double").repartition(6)
    r = profiling.describe(df, ["x"]).first()
    assert [r.q25, r.q50, r.q75] == pytest.approx(list(np.quantile(xs, [0.25, 0.5, 0.75])), rel=1e-12)


def test_quartiles_rank_only_the_slices_that_hold_them(spark):
    wide = spark.range(200_000).select(F.col("id").cast("double").alias("c0"))
    cuts = {0: [[49_000.0, 51_000.0], [99_000.0, 101_000.0], [149_000.0, 150_000.0]]}
    ranks = {(0, i): p * 199_999 for i, p in enumerate(profiling.QUARTILES)}
    # The last quartile lies between two slices: both are kept.
    assert profiling._locate(wide, cuts, ranks) == {
        (0, 0): (49_000.0, 51_000.0, 49_000), (0, 1): (99_000.0, 101_000.0, 99_000), (0, 2): (149_000.0, None, 149_000)}


def test_approximate_quartiles_are_close_in_rank(spark, sf):
    df = read_table(spark, sf, "housing")
    pdf = df.toPandas()
    for r in housing.describe_numeric_approx(spark, sf).collect():
        values = np.sort(pdf[r.column].dropna().to_numpy())
        n = len(values)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = r[name]
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert v in values
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_count_non_null(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (None, None)], "k bigint, x double")
    assert {r.column: r.non_null for r in profiling.count_non_null(df).collect()} == {"k": 2, "x": 1}


def test_count_non_null_matches_reference_sql(spark, sf, duck):
    assert_same_rows(housing.count_non_null(spark, sf), duck, profiling.COUNT_NON_NULL_SQL)


def test_scale_column(spark, sf, duck):
    assert_same_rows(housing.scale_column(spark, sf), duck, profiling.SCALE_COLUMN_SQL)


def test_shuffle_keeps_rows_and_ignores_partitioning(spark, sf):
    df = read_table(spark, sf, "housing")
    a = profiling.shuffle_rows(df.coalesce(1), 42).collect()
    b = profiling.shuffle_rows(df.repartition(7), 42).collect()
    n = df.count()
    assert sorted(r.shuffle_pos for r in a) == list(range(n))
    order_a = [tuple(r)[:-1] for r in sorted(a, key=lambda r: r.shuffle_pos)]
    order_b = [tuple(r)[:-1] for r in sorted(b, key=lambda r: r.shuffle_pos)]
    assert as_rows(order_a) == as_rows(df.collect())
    assert [str(x) for x in order_a] == [str(x) for x in order_b]
    c = profiling.shuffle_rows(df, 7).collect()
    assert [str(tuple(r)[:-1]) for r in sorted(c, key=lambda r: r.shuffle_pos)] != [str(x) for x in order_a]


def test_random_order_keeps_rows(spark, sf):
    df = read_table(spark, sf, "housing")
    assert as_rows(profiling.random_order(df, 3).collect()) == as_rows(df.collect())


def test_csv_inference_round_trip(spark, sf, workdir):
    df = read_table(spark, sf, "housing")
    df.write.options(header="true").csv(workdir + "/housing")
    back = scan_csv_inferred(spark, workdir + "/housing")
    assert back.dtypes == df.dtypes
    assert as_rows(back.collect()) == as_rows(df.collect())


def test_profile_report(spark, sf, workdir):
    df = read_table(spark, sf, "housing")
    df.write.options(header="true").csv(workdir + "/housing")
    report = {(r.stage, r.column): r for r in housing.housing_profile_report(spark, workdir + "/housing").collect()}
    raw = {r.column: r for r in housing.describe_numeric(spark, sf).collect()}
    assert len(report) == 2 * len(raw)
    for c, r in raw.items():
        assert report[("raw", c)].q50 == r.q50 and report[("raw", c)]["count"] == r["count"]
        scaled = report[("scaled", c)]
        factor = 1000.0 if c == "median_house_value" else 1.0
        for name in ("mean", "min", "q25", "q50", "q75", "max"):
            assert math.isclose(scaled[name] * factor, r[name], rel_tol=1e-9), (c, name)


def test_shuffle_with_a_heavily_repeated_row(spark):
    hot = spark.range(6000).select(F.lit(1).alias("k"), F.lit(2.0).alias("v"))
    rest = spark.range(200).select(F.col("id").alias("k"), (F.col("id") * 0.5).alias("v"))
    df = hot.unionByName(rest).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = profiling.shuffle_rows(df, 9)
        rows = out.collect()
        hot_parts = out.where("k = 1").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r.shuffle_pos for r in rows) == list(range(6200))
    assert as_rows([tuple(r)[:-1] for r in rows]) == as_rows(df.collect())
    # The repeated row is spread over several sorted partitions.
    assert hot_parts > 1
