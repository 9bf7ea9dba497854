from larchmere.operators.successions import DISTRICT_SUCCESSIONS_SQL, district_successions
from larchmere.plans import leaderboards as jobs
from tests.conftest import assert_same_rows
from tests.test_register import SCHEMA, sale


def sales(district, years, postcode="AB1 2CD", times=1, county="C"):
    """Made-up sales of one district."""
    return [sale("t", day=f"{y}-03-04", district=district, county=county, postcode=postcode) for y in years for _ in range(times)]


def test_renamed_and_split_districts(spark):
    rows = [
        # 200 sales before 2005, two misdated ones after; 200 from 2005 on, two before.
        *sales("OLD", range(1995, 2005), times=20), *sales("OLD", [2010, 2011]), *sales("OLD", [2000], "ZZ9 9ZZ"), *sales("OLD", [2000], "NOBLANK"),
        *sales("NEW", range(2005, 2015), times=20), *sales("NEW", [1999, 2001]), *sales("NEW", [2009], None),
        # Split in two.
        *sales("WHOLE", range(1996, 2000), "S1 1AA"), *sales("WHOLE", [1997], "S2 1AA"),
        *sales("LEFT", [2002, 2009], "S1 9ZZ"), *sales("RIGHT", [2001, 2009], "S2 9ZZ"), *sales("RIGHT", [2003], "S1 9ZZ"),
        # No succession: the whole time, another area, another county, dates outside the years.
        *sales("ALWAYS", range(1995, 2018)), *sales("AFAR", [2006], "XY1 1AA"), *sales("NEW", [2006], county="D"),
        *sales("LATE", [2019], "L1 1AA"), *sales("SOON", [2018], "L1 1AA"), *sales(None, [2007]), *sales("JUNK", ["x"]),
    ]
    got = district_successions(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {tuple(r) for r in got} == {
        ("C", "OLD", "NEW", 2005, 204, 203, 2, 1), ("C", "WHOLE", "LEFT", 2000, 5, 2, 2, 1), ("C", "WHOLE", "RIGHT", 2000, 5, 3, 2, 2)}
    assert len(got) == 3


def test_job_equals_sql(spark, sf, duck):
    assert_same_rows(jobs.district_successions(spark, sf), duck, DISTRICT_SUCCESSIONS_SQL)
    assert jobs.district_successions(spark, sf).count() > 0
