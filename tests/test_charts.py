import math
import os

from larchmere.operators import charts, ranking
from larchmere.operators.lookups import join_district_attributes
from larchmere.plans import detections, leaderboards
from larchmere.sources.tables import read_table
from tests.conftest import plan_text


def _series(rows):
    """position, offset and label per (period, rank) computed in Python."""
    by_period = {}
    for period, rank, count in rows:
        by_period.setdefault(period, []).append((rank, count))
    out = {}
    for period, items in by_period.items():
        k = len(items)
        offset = max(c for _, c in items) // 20
        for rank, count in items:
            out[(period, rank)] = (k - rank, offset, f"{count:,}")
    return out


def test_leaderboard_series(spark, sf):
    rows = leaderboards.leaderboard_series(spark, sf).collect()
    expected = _series([(r.year, r["rank"], r["count"]) for r in rows])
    assert {(r.year, r["rank"]): (r.position, r.offset, r.count_label) for r in rows} == expected


def test_series_example(spark):
    board = spark.createDataFrame([(2018, "A", 1234, 1), (2018, "B", 900, 2), (2018, "C", 45, 3)],
                                  "year int, district string, count bigint, rank int")
    got = sorted((r["rank"], r.position, r.offset, r.count_label)
                 for r in charts.leaderboard_series(board).collect())
    assert got == [(1, 2, 61, "1,234"), (2, 1, 61, "900"), (3, 0, 61, "45")]


def test_district_colours_brute_force(spark, sf):
    board = ranking.top_districts_per_month(read_table(spark, sf, "price_paid"))
    colors = read_table(spark, sf, "district_colors")
    joined = join_district_attributes(board, colors)
    assert "BroadcastHashJoin" in plan_text(joined)
    colour = {r.district: r.color for r in colors.collect()}
    assert sorted((r.year, r.month, r["rank"], r.color) for r in joined.collect()) == sorted(
        (r.year, r.month, r["rank"], colour[r.district]) for r in board.collect())


def test_batch_labels_brute_force(spark, sf):
    names = {r.class_id: r.class_name for r in detections.class_names(spark, sf).collect()}
    for r in detections.batch_detections(spark, sf).collect():
        assert r.class_name == names[r.class_id]
        assert r.label == f"{names[r.class_id]}:{r.confidence:.2f}"
        assert r.confidence > 0.5 and not math.isnan(r.confidence)
        assert (r.right, r.bottom) == (r.left + r.width, r.top + r.height)


def test_series_and_colours_match_reference_sql(spark, sf, duck):
    from larchmere.operators import charts as charts_sql
    from tests.conftest import assert_same_rows

    assert_same_rows(leaderboards.leaderboard_series(spark, sf), duck, charts_sql.LEADERBOARD_SERIES_SQL)
    assert_same_rows(leaderboards.join_district_attributes(spark, sf), duck, charts_sql.JOIN_DISTRICT_ATTRIBUTES_SQL)
