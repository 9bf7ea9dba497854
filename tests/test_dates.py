import datetime

from pyspark.sql import functions as F

from larchmere.functions.dates import month_from_index, parse_transfer_date, period_label


def test_strict_transfer_date(spark):
    values = [
        "2018-03-09", "2018-03-09 00:00", "2018-03-09T00:00:00", "2018-02-30", "2016-3-9",
        "31/12/2016", "  2011-05-06 00:00", "", "N/A", None, "2016-02-29", "2018-13-01",
    ]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(parse_transfer_date("d")).collect()]
    day = datetime.date(2018, 3, 9)
    assert got == [day, day, day, None, None, None, None, None, None, None, datetime.date(2016, 2, 29), None]


def test_period_labels(spark):
    df = spark.createDataFrame([(datetime.date(2018, 3, 9),), (None,)], "d date")
    rows = df.select(period_label("d", "year"), period_label("d", "month")).collect()
    assert [tuple(r) for r in rows] == [("2018", "03/2018"), (None, None)]


def test_month_from_index(spark):
    df = spark.createDataFrame([(0,), (11,), (12,), (131,)], "i int")
    got = [r[0] for r in df.select(F.date_format(month_from_index("i"), "MM/yyyy")).collect()]
    assert got == ["01/2008", "12/2008", "01/2009", "12/2018"]
