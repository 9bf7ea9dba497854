import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from larchmere.operators.price_index import district_price_index
from larchmere.operators.price_profiles import EXACT_YEARLY_PROFILES_SQL
from larchmere.plans import register as jobs
from tests.conftest import as_rows
from tests.test_register import SCHEMA, sale


def assert_close_to_ranks(got, prices):
    """Quartiles are prices whose rank is near the wanted one; the rest is exact."""
    assert {(r.county, r.year) for r in got} == set(prices) and len(got) == len(prices)
    for r in got:
        own = sorted(prices[r.county, r.year])
        n = len(own)
        assert (r["count"], r.min, r.max) == (n, own[0], own[-1])
        assert r.mean == pytest.approx(np.mean(own))
        assert r.std == (None if n == 1 else pytest.approx(np.std(own, ddof=1), abs=1e-6))
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            low, high = bisect_left(own, q) + 1, bisect_right(own, q)
            assert low <= high and low - 0.01 * n - 1 <= p * n <= high + 0.01 * n + 1


def test_profiles_merge_in_any_order_and_reload(spark, workdir):
    # Made-up sales; one county has most of them, with few different prices in February.
    rng, months, prices = random.Random(3), defaultdict(list), defaultdict(list)
    for k in range(12_000):
        county, month = ("HOT" if k % 4 else rng.choice([None, "", "A", "a"])), rng.randint(1, 4)
        price = rng.choice([1, 250_000]) if month == 2 else int(rng.lognormvariate(12, 2))
        months[month].append(sale(str(k), str(price), f"2011-{month:02d}-0{rng.randint(1, 9)}", rng.choice("ACD"), county=county))
        prices[county, 2011].append(price)
    months[1] += [sale("x", "9" * 18, "1995-01-31", county="ONE"), sale("y", None), sale("z", "1.5"), sale("o", "5", "2019-01-01"), sale("p", "5", "junk")]
    prices["ONE", 1995].append(10**18 - 1)
    tables = {m: spark.createDataFrame(rows, SCHEMA) for m, rows in months.items()}
    every = tables[1]
    for m in range(2, 5):
        every = every.unionByName(tables[m])
    at_once = jobs.update_price_profiles(spark, every, workdir + "/at-once").collect()
    assert_close_to_ranks(at_once, prices)
    jobs.update_price_profiles(spark, tables[3].limit(50), workdir + "/parts")  # replaced below
    for m in (4, 3, 1, 2, 3):
        in_parts = jobs.update_price_profiles(spark, tables[m], workdir + "/parts")
    assert as_rows(in_parts.collect()) == as_rows(at_once)


def test_profiles_beside_exact_ones(spark, sf, duck):
    prices = defaultdict(list)
    inner = EXACT_YEARLY_PROFILES_SQL.split("FROM (", 1)[1].split(")\nWHERE")[0]
    for county, year, price in duck.execute(f"SELECT county, year(d), p FROM ({inner}) WHERE year(d) BETWEEN 1995 AND 2018 AND p IS NOT NULL").fetchall():
        prices[county, year].append(price)
    got = jobs.county_price_profiles(spark, sf)
    assert_close_to_ranks(got.collect(), prices)
    exact = ["county", "year", "count", "mean", "std", "min", "max"]
    assert as_rows(got.select(exact).collect()) == as_rows(duck.execute(f"SELECT {', '.join(exact)} FROM ({EXACT_YEARLY_PROFILES_SQL})").fetchall())


def plain_index(rows):
    """The index by least squares over single sales, one column per linked year."""
    found = {}
    by_district = defaultdict(list)
    for district, before, after, old, new in rows:
        by_district[district].append((before, after, np.log(new / old)))
    for district, own in by_district.items():
        first = min(b for b, _, _ in own)
        linked = {first}
        for _ in range(24):
            linked |= {y for b, a, _ in own for y in (a, b) if linked & {a, b}}
        years = sorted(linked)
        used = [r for r in own if r[0] in linked]
        design = np.zeros((len(used), len(years)))
        for k, (b, a, _) in enumerate(used):
            design[k, years.index(a)] += 1
            design[k, years.index(b)] -= 1
        levels = np.zeros(len(years))
        levels[1:] = np.linalg.lstsq(design[:, 1:], np.array([g for _, _, g in used]), rcond=None)[0]
        for y, level in zip(years, levels, strict=True):
            found[district, y] = (sum(a == y for _, a, _ in own), 100 * np.exp(level))
    return found


def test_price_index_equals_plain_least_squares(spark):
    rng = random.Random(8)
    rows = [("three", 2000, 2003, 100, 200), ("three", 2003, 2006, 200, 300), ("apart", 2000, 2000, 5, 7), ("apart", 2004, 2009, 5, 7)]
    for district, n in ((None, 2000), ("few", 6), ("some", 25)):
        for _ in range(n):
            before = rng.randint(1995, 2018)
            rows.append((district, before, rng.randint(before, 2018), rng.randint(1, 900), rng.randint(1, 900)))
    unused = [("three", 2001, 2004, 0, 5), ("three", 2001, 2004, 5, 0), ("three", 1994, 2003, 5, 5), ("three", 2003, 2019, 5, 5)]
    for scale in (1, 2):
        table = spark.createDataFrame(
            [(d, f"{b}-02-03", f"{a}-04-05", p * scale, q * scale) for d, b, a, p, q in rows + unused],
            "district string, previous_date string, transfer_date string, previous_price long, price long")
        got = {(r.district, r.year): (r.resales, r["index"]) for r in district_price_index(table).collect()}
        expected = plain_index(rows)
        assert got.keys() == expected.keys()
        assert all(got[k] == pytest.approx(expected[k], rel=1e-9) for k in got)
    assert [got["three", y] for y in (2000, 2003, 2006)] == [pytest.approx(v) for v in ((0, 100), (1, 200), (1, 300))]


def test_price_index_job(spark, sf):
    changes = jobs.repeat_sale_price_changes(spark, sf).where("year(previous_date) >= 1995 AND year(transfer_date) <= 2018 AND price > 0 AND previous_price > 0")
    rows = [(r.district, r.previous_date.year, r.transfer_date.year, r.previous_price, r.price) for r in changes.collect()]
    got = {(r.district, r.year): (r.resales, r["index"]) for r in jobs.district_price_index(spark, sf).collect()}
    expected = plain_index(rows)
    assert rows and got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], rel=1e-9) for k in got)
