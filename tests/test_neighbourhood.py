import math
import random

import pytest

from larchmere.operators.neighbourhood import NEIGHBOURHOOD_VALUES_SQL, neighbourhood_values
from larchmere.plans import housing as jobs
from tests.conftest import as_rows, assert_same_rows

SCHEMA = "row_id long, latitude double, longitude double, worth double"


def vector(lat, lon):
    a, o = math.radians(lat), math.radians(lon)
    return math.cos(a) * math.cos(o), math.cos(a) * math.sin(o), math.sin(a)


def plain(rows):
    """Each block compared with each other one, by the chord between them."""
    blocks, found = {r[0]: r for r in rows}, []
    for i, lat, lon, worth in blocks.values():
        here = None if None in (lat, lon) or math.isnan(lat + lon) else vector(lat, lon)
        value = None if worth is None or math.isnan(worth) else worth / 1000
        near = [
            w / 1000 for j, la, lo, w in blocks.values()
            if j != i and here and w is not None and not math.isnan(w) and None not in (la, lo) and not math.isnan(la + lo)
            and 2 * 6371 * math.asin(min(1, math.dist(here, vector(la, lo)) / 2)) <= 10]
        mean = math.fsum(near) / len(near) if near else None
        found.append((i, value, len(near), mean, value / mean if mean and value is not None else None))
    return found


def test_neighbours_equal_a_plain_loop(spark):
    # Made-up blocks: a third at one place, others near it, at a pole, on the date line and alone.
    rng, nan = random.Random(6), float("nan")
    places = [(34.05, -118.25), *((34 + rng.random() / 4, -118.4 + rng.random() / 4) for _ in range(60)),
              (89.99, 10.0), (89.98, -170.0), (10.0, 179.99), (10.0, -179.98), (0.0, 0.0), (-0.0, 0.0), (-45.0, 60.0), (nan, 1.0), (1.0, None)]
    rows = [(k, *(places[0] if k % 3 == 0 else rng.choice(places)), rng.choice([None, nan, 0.0, *(float(rng.randint(1, 500_001)) for _ in range(9))])) for k in range(500)]
    rows += rows[:40] + [(900, -80.0, 0.0, 100_000.0), (901, -80.0, 0.0, 0.0), (902, -80.0, 0.0, None)]
    got = neighbourhood_values(spark.createDataFrame(rows, SCHEMA).repartition(4), "worth").collect()
    assert as_rows(got) == as_rows(plain(rows))
    assert {tuple(r)[1:] for r in got if r.row_id >= 900} == {(100.0, 1, 0.0, None), (0.0, 1, 100.0, 0.0), (None, 2, 50.0, None)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_job_equals_sql(spark, data_dir, duck, scale):
    sql = NEIGHBOURHOOD_VALUES_SQL.replace("FROM housing", f"FROM '{data_dir}/{scale}/housing.parquet'")
    assert_same_rows(jobs.housing_neighbourhood_values(spark, f"{data_dir}/{scale}"), duck, sql)
