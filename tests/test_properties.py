"""Property tests: Spark results against plain Python on generated inputs."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larchmere.functions.dates import parse_transfer_date
from larchmere.operators import detection, ranking
from tests.test_detection import _greedy

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _python_parse(text):
    if text is None:
        return None
    head = text[:10]
    if len(head) != 10 or not (head[:4].isdigit() and head[4] == "-" and head[5:7].isdigit()
                               and head[7] == "-" and head[8:].isdigit() and head.isascii()):
        return None
    try:
        return datetime.date(int(head[:4]), int(head[5:7]), int(head[8:]))
    except ValueError:
        return None


date_texts = st.one_of(
    st.none(),
    st.text(max_size=14),
    st.builds(lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}",
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["", " 00:00", "T00:00:00", "x"])),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(1990, 2020), st.integers(1, 12), st.integers(1, 31)),
)


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(parse_transfer_date("d")).collect()]
    assert got == [_python_parse(t) for t in texts]


sales_rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C", "D", "E", "F", None]),
              st.sampled_from(["2018-01-05", "2018-02-11 00:00", "2017-06-30", "2019-01-01", "junk", None]),
              st.sampled_from(["GREATER LONDON", "greater london", None])),
    min_size=1, max_size=80)


@SETTINGS
@given(sales_rows, st.integers(1, 7), st.integers(1, 4))
def test_top_k_matches_python_and_ignores_partitioning(spark, rows, parts, n):
    df = spark.createDataFrame(
        [(f"t{i}", d, dist, c) for i, (dist, d, c) in enumerate(rows)],
        "transaction_id string, date_of_transfer string, district string, county string",
    ).repartition(parts)
    got = sorted((r.year, r.district or "", r["count"], r["rank"])
                 for r in ranking.top_districts_per_year(df, n=n).collect())
    counts = {}
    for dist, d, c in rows:
        parsed = _python_parse(d)
        if c == "GREATER LONDON" and parsed and 1995 <= parsed.year <= 2018:
            counts[(parsed.year, dist)] = counts.get((parsed.year, dist), 0) + 1
    expected = []
    for year in {y for y, _ in counts}:
        ranked = sorted(((k[1], v) for k, v in counts.items() if k[0] == year),
                        key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
        expected += [(year, dist or "", cnt, i + 1) for i, (dist, cnt) in enumerate(ranked[:n])]
    assert got == sorted(expected)


boxes = st.lists(
    st.tuples(st.integers(0, 60), st.integers(0, 60), st.integers(0, 40), st.integers(0, 40),
              st.sampled_from([0.5078125, 0.6, 0.75, 0.875, 0.9])),
    min_size=1, max_size=25)


@SETTINGS
@given(boxes)
def test_suppression_matches_greedy_loop(spark, bs):
    rows = [dict(frame_id=1, cand_idx=i, class_id=0, confidence=c, left=l, top=t, width=w, height=h,
                 right=l + w, bottom=t + h) for i, (l, t, w, h, c) in enumerate(bs)]
    df = spark.createDataFrame(rows, "frame_id bigint, cand_idx int, class_id int, confidence double, "
                                     "left bigint, top bigint, width bigint, height bigint, right bigint, bottom bigint")
    packed = df.groupBy("frame_id").agg(F.collect_list(F.struct(*df.columns[1:])).alias("boxes"))
    got = sorted(r.cand_idx for r in packed.select(F.inline(detection.suppressed_array(F.col("boxes")))).collect())
    assert got == sorted(b["cand_idx"] for b in _greedy(rows))


values = st.lists(
    st.one_of(st.none(), st.just(float("nan")), st.integers(-50, 50).map(float),
              st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
    min_size=0, max_size=60)


@SETTINGS
@given(values, st.integers(1, 5))
def test_describe_matches_pandas(spark, xs, parts):
    import numpy as np
    import pandas as pd

    from larchmere.operators.profiling import describe

    df = spark.createDataFrame([(x,) for x in xs] or [(None,)], "x double").repartition(parts)
    r = describe(df, ["x"]).first()
    s = pd.Series([x for x in xs if x is not None], dtype="float64").dropna()
    assert r["count"] == len(s)
    if len(s) == 0:
        assert r.mean is None and r.q50 is None and r["min"] is None
        return
    assert r["min"] == s.min() and r["max"] == s.max()
    assert np.isclose(r.mean, s.mean(), rtol=1e-9, atol=1e-6)
    if len(s) > 1:
        assert np.isclose(r.std, s.std(), rtol=1e-6, atol=1e-6)
    else:
        assert r.std is None
    q = s.quantile([0.25, 0.5, 0.75]).tolist()
    assert np.allclose([r.q25, r.q50, r.q75], q, rtol=1e-12, atol=1e-9)
