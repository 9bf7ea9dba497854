import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest

from larchmere.operators import register
from larchmere.plans import register as jobs
from larchmere.sources.sales import SALES_COLUMNS
from tests.conftest import assert_same_rows

SCHEMA = ", ".join(f"{c} string" for c in SALES_COLUMNS)


def sale(i, price="100", day="2010-05-06 00:00", status="A", district="D1", county="GREATER LONDON", **more):
    """A made-up sale record."""
    row = dict.fromkeys(SALES_COLUMNS) | {
        "transaction_id": i, "price": price, "date_of_transfer": day, "paon": "1", "street": "HIGH ST", "town_city": "T",
        "district": district, "county": county, "record_status": status}
    return tuple((row | more).values())


def test_register_and_records_set_aside(spark, workdir):
    rows = [
        sale("a"), sale("a"), sale("a", "150", status="C"), sale("a", "90", status="C"),  # the greatest change as text counts
        sale("b"), sale("b", "2", status="C"), sale("b", status="D"),
        sale("c", status="C"), sale("c", status="C"), sale("d", status="D"),
        sale("e", status=None), sale("e", status="a"), sale("f"), sale("f", None), sale("f", saon="x"),
    ]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    current, aside = jobs.update_register(spark, table, workdir + "/register")
    assert sorted((r.transaction_id, r.price, r.saon) for r in current.collect()) == [("a", "90", None), ("f", "100", "x")]
    assert Counter((r.transaction_id, r.record_status) for r in aside.collect()) == {("c", "C"): 2, ("d", "D"): 1, ("e", None): 1, ("e", "a"): 1}


def test_medians_of_a_district_with_a_third_of_all_sales(spark):
    rng = random.Random(4)
    rows = [("hot" if k % 3 == 0 else rng.choice([None, "b", "c", "d"]), rng.choice([None, rng.randrange(10**rng.randint(1, 18)), 250_000])) for k in range(9000)]
    rows += [("one", 7), ("two", 1), ("two", 10**18 - 1), ("none", None)]
    groups = defaultdict(list)
    for district, price in rows:
        if price is not None:
            groups[district].append(price)
    got = {r[0]: r[1] for r in register.medians(spark.createDataFrame(rows, "district string, price long"), ["district"], "price").collect()}
    assert got == pytest.approx({d: statistics.median(v) for d, v in groups.items()})


def test_price_history(spark):
    rows = [sale("1", "100"), sale("2", "200"), sale("3", "600"), sale("4", None), sale("5", "12a", district=None), sale("6", "5\n", district=None),
            sale("7", day="2019-01-01"), sale("8", day="junk"), sale("9", county="greater london")]
    got = register.district_price_history(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == {(2010, "D1", 4, 300.0, 200.0), (2010, None, 2, None, None)}


def previous_sales(rows):
    """Each property's sales in order, one by one."""
    found = defaultdict(list)
    for r in rows:
        r = dict(zip(SALES_COLUMNS, r, strict=True))
        if r["price"] and r["paon"] and r["street"]:
            found[tuple(r[c] for c in register.PROPERTY)].append((date.fromisoformat(r["date_of_transfer"][:10]), r["transaction_id"], int(r["price"])))
    return {
        (b[1], a[1], b[0], a[0], b[2], a[2], b[2] / a[2] - 1 if a[2] else None)
        for own in found.values() for a, b in zip(sorted(own), sorted(own)[1:], strict=False)}


def test_repeat_sales_equal_a_plain_loop(spark):
    # Made-up sales; one property has a third of them, many on one day.
    rng = random.Random(9)
    rows = []
    for k in range(3000):
        hot = k % 3 == 0
        rows.append(sale(
            f"{{{rng.random()}}}", rng.choice(["0", None, "1500", str(rng.randrange(10**6))]),
            f"20{rng.randint(10, 11)}-0{rng.randint(1, 9)}-{'01' if hot and k % 2 else str(rng.randint(10, 28))}",
            paon="9" if hot else rng.choice([None, *map(str, range(60))]), saon=rng.choice([None, None, "A"]) if not hot else None,
            street=rng.choice(["S", "s", None]) if not hot else "S", district=rng.choice([None, "D"]) if not hot else "D"))
    got = register.repeat_sales(spark.createDataFrame(rows, SCHEMA).repartition(5)).drop("district").collect()
    assert len(got) == len({r[0] for r in got})
    assert {tuple(r) for r in got} == previous_sales(rows)


@pytest.mark.parametrize("job, sql", [
    (jobs.current_sales_register, register.CURRENT_REGISTER_SQL),
    (jobs.district_price_history, register.DISTRICT_PRICE_HISTORY_SQL),
    (jobs.repeat_sale_price_changes, register.REPEAT_SALES_SQL),
])
def test_jobs_equal_sql(spark, sf, duck, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)
