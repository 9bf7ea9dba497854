import csv
import glob
import hashlib
import os

import pytest
from pyspark.sql import functions as F
from larchmere.sources.sales import SALES_COLUMNS, scan_csv_with_header, scan_sales_csv
from larchmere.sources.tables import read_table
from tests.conftest import as_rows


def _data_files(root):
    return sorted(p for p in glob.glob(f"{root}/**/*.csv", recursive=True))


def test_sales_csv_round_trip_keeps_values(spark, workdir):
    # Made-up records with blanks, commas, quotes and non-ASCII text.
    rows = [
        tuple(f"v{i}" for i in range(16)),
        ("id2", "100", "2018-01-01 00:00", None, "D", "N", "F", "1, A", 'say "hi"', "Rue é",
         None, "TOWN", " DIST ", "GREATER LONDON  ", "A", "A"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SALES_COLUMNS))
    path = os.path.join(workdir, "sales")
    df.write.options(header="false", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(path)
    assert as_rows(scan_sales_csv(spark, path).collect()) == as_rows(rows)
    with_header = os.path.join(workdir, "with_header")
    df.repartition(2).write.options(
        header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(with_header)
    back = scan_csv_with_header(spark, with_header + "/part-*.csv")
    assert back.columns == list(SALES_COLUMNS)
    assert as_rows(back.collect()) == as_rows(rows)


def test_short_and_long_records(spark, workdir):
    path = os.path.join(workdir, "ragged.csv")
    with open(path, "w") as f:
        f.write("a,b,c\n")
        f.write(",".join(str(i) for i in range(18)) + "\n")
        f.write('x,"",z' + ",q" * 13 + "\n")
    rows = scan_sales_csv(spark, path).collect()
    assert rows[0][:3] == ("a", "b", "c") and all(v is None for v in rows[0][3:])
    assert list(rows[1]) == [str(i) for i in range(16)]
    assert rows[2][1] in ("", None)


def test_header_files_with_other_column_order_fail(spark, workdir):
    # Made-up files: the second one lists the same columns in another order.
    os.makedirs(os.path.join(workdir, "h"))
    cols = list(SALES_COLUMNS)
    with open(os.path.join(workdir, "h", "a.csv"), "w") as f:
        f.write(",".join(cols) + "\n" + ",".join(f"a{i}" for i in range(16)) + "\n")
    with open(os.path.join(workdir, "h", "b.csv"), "w") as f:
        f.write(",".join(reversed(cols)) + "\n" + ",".join(f"b{i}" for i in range(16)) + "\n")
    with pytest.raises(Exception):
        scan_csv_with_header(spark, os.path.join(workdir, "h", "*.csv")).collect()


def test_standard_quoting_is_read_exactly(spark, workdir):
    # A made-up record: a doubled quote, a comma and a trailing backslash inside quotes.
    path = os.path.join(workdir, "quoted.csv")
    with open(path, "w") as file:
        file.write('id,1,2018-01-01,,D,N,F,"THE ""OLD"" MILL, 2","UNIT\\",,,,DIST,COUNTY,A,A\n')
    row = scan_sales_csv(spark, path).first()
    assert (row.paon, row.saon, row.district, row.county) == ('THE "OLD" MILL, 2', "UNIT\\", "DIST", "COUNTY")
