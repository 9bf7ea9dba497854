import random

import pytest

from larchmere.operators.lookups import DISTRICT_COLOR_SUGGESTIONS_SQL, join_district_attributes, nearest_names
from larchmere.plans.leaderboards import district_color_suggestions
from tests.conftest import assert_same_rows


def test_attaches_colour_by_exact_name(spark):
    board = spark.createDataFrame([("MARLOWE", 3), ("CITY OF MARLOWE", 2)], "district string, count bigint")
    colors = spark.createDataFrame([("MARLOWE", "#000001"), ("CITY OF MARLOWE", "#000002")], "district string, color string")
    got = {r.district: r.color for r in join_district_attributes(board, colors).collect()}
    assert got == {"MARLOWE": "#000001", "CITY OF MARLOWE": "#000002"}


@pytest.mark.parametrize("district", ["Marlowe", None])
def test_missing_colour_fails(spark, district):
    board = spark.createDataFrame([("MARLOWE", 3), (district, 1)], "district string, count bigint")
    colors = spark.createDataFrame([("MARLOWE", "#000001")], "district string, color string")
    with pytest.raises(Exception, match="no district color"):
        join_district_attributes(board, colors).collect()


def test_missing_colour_fails_without_the_colour_column(spark):
    board = spark.createDataFrame([("MARLOWE", 3), ("Marlowe", 1)], "district string, count bigint")
    colors = spark.createDataFrame([("MARLOWE", "#000001")], "district string, color string")
    with pytest.raises(Exception, match="no district color"):
        join_district_attributes(board, colors).count()


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_equal_brute_force(spark):
    # Made-up names: one letter to forty, some with accents or nothing in common.
    rng = random.Random(3)
    known = ["MARLOWE", "CITY OF MARLOWE", "É", "", *("".join(rng.choices("ABCDE é", k=rng.randint(2, 40))) for _ in range(40))]
    names = ["MARLOW", "marlowe", "x" * 60, "", "zz", *("".join(rng.choices("ABCDE é", k=rng.randint(1, 45))) for _ in range(40))]
    names += ["".join(c for c in k if rng.random() > 0.1) + "x" for k in known]
    table = spark.createDataFrame([(n,) for n in [*names, *names[:9], None]], "district string")
    dim = spark.createDataFrame([(k, str(i)) for i, k in enumerate(known)], "district string, color string")
    expected = set()
    for n in set(names):
        far = [distance(n, k) for k in known]
        expected |= {(n, k, d, str(i)) for i, (k, d) in enumerate(zip(known, far, strict=True)) if d == min(far)}
    got = [tuple(r) for r in nearest_names(table, dim, "district", "color").collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert nearest_names(table, dim.limit(0), "district", "color").isEmpty()
    assert nearest_names(table.limit(0), dim, "district", "color").isEmpty()


def test_suggestions_for_missing_districts(spark, sf, duck):
    assert_same_rows(district_color_suggestions(spark, sf), duck, DISTRICT_COLOR_SUGGESTIONS_SQL)
