import pytest

from larchmere.operators import quality, ranking, sales
from larchmere.plans import leaderboards
from larchmere.sources.tables import read_table
from tests.conftest import as_rows, assert_same_rows, plan_text

SQL_CASES = [
    ("filter_county", sales.FILTER_COUNTY_SQL),
    ("parse_transfer_date", sales.PARSE_TRANSFER_DATE_SQL),
    ("period_label", sales.PERIOD_LABEL_SQL),
    ("project_period", sales.PROJECT_PERIOD_MONTH_SQL),
    ("filter_period", sales.FILTER_PERIOD_MONTH_SQL),
    ("filter_year_range", sales.FILTER_YEAR_RANGE_SQL),
    ("count_by_year_district", sales.COUNT_BY_YEAR_DISTRICT_SQL),
    ("count_by_month_district", sales.COUNT_BY_MONTH_DISTRICT_SQL),
    ("district_sale_counts", sales.DISTRICT_SALE_COUNTS_SQL),
    ("county_year_sale_counts", sales.COUNTY_YEAR_SALE_COUNTS_SQL),
    ("top_districts_in_period", ranking.TOP_DISTRICTS_IN_PERIOD_SQL),
    ("top_districts_per_year", ranking.TOP_DISTRICTS_PER_YEAR_SQL),
    ("top_districts_per_month", ranking.TOP_DISTRICTS_PER_MONTH_SQL),
    ("county_year_leaderboards", ranking.COUNTY_YEAR_LEADERBOARDS_SQL),
    ("district_rank_history", ranking.DISTRICT_RANK_HISTORY_SQL),
    ("preview_rows", ranking.PREVIEW_ROWS_SQL),
    ("format_count", quality.FORMAT_COUNT_SQL),
    ("county_variant_audit", quality.COUNTY_VARIANT_AUDIT_SQL),
    ("duplicate_transaction_report", quality.DUPLICATE_TRANSACTION_REPORT_SQL),
    ("district_lookup_gaps", quality.DISTRICT_LOOKUP_GAPS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, sf, duck, name, sql):
    assert_same_rows(getattr(leaderboards, name)(spark, sf), duck, sql)


def test_quarantine_matches_reference_sql(spark, sf, duck):
    assert_same_rows(quality.quarantine_rows(read_table(spark, sf, "price_paid")), duck, quality.SALES_ROW_QUARANTINE_SQL)


def test_quarantine_and_accepted_rows_partition_the_table(spark, sf, workdir):
    pp = read_table(spark, sf, "price_paid")
    target = workdir + "/quarantine"
    quality.write_quarantine(pp, target)
    side = spark.read.parquet(target)
    accepted = quality.accepted_rows(pp)
    assert side.count() + accepted.count() == pp.count()
    assert as_rows(side.drop("reason").unionByName(accepted).collect()) == as_rows(pp.collect())
    assert {r.reason for r in side.select("reason").distinct().collect()} == {"bad_date", "out_of_range"}


def _sales(spark, rows):
    cols = ["transaction_id", "date_of_transfer", "district", "county"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    return df


def test_ties_break_by_district_nulls_last(spark):
    rows = [(f"t{i}", "2018-01-0{}".format(1 + i % 5), d, "GREATER LONDON")
            for i, d in enumerate(["A", "A", "A", "C", "C", "B", "B", None, None])]
    top = ranking.top_districts_per_year(_sales(spark, rows), n=2).orderBy("rank").collect()
    assert [(r.district, r["count"], r["rank"]) for r in top] == [("A", 3, 1), ("B", 2, 2)]


def test_every_row_counts_and_null_district_is_a_group(spark):
    rows = [("t1", "2018-01-01", "A", "GREATER LONDON"), ("t1", "2018-01-01", "A", "GREATER LONDON"),
            ("t2", "2018-02-01", None, "GREATER LONDON"), ("t3", "junk", "A", "GREATER LONDON"),
            ("t4", "2018-02-01", "A", "greater london"), ("t5", "2019-01-01", "A", "GREATER LONDON")]
    counts = {(r.year, r.district): r["count"] for r in sales.count_by_year_district(_sales(spark, rows)).collect()}
    assert counts == {(2018, "A"): 2, (2018, None): 1, (None, "A"): 1, (2019, "A"): 1}
    top = ranking.top_districts_per_year(_sales(spark, rows)).collect()
    assert {(r.year, r.district, r["count"]) for r in top} == {(2018, "A", 2), (2018, None, 1)}


def test_result_ignores_partitioning(spark, sf):
    pp = read_table(spark, sf, "price_paid")
    one = as_rows(ranking.top_districts_per_month(pp.coalesce(1)).collect())
    many = as_rows(ranking.top_districts_per_month(pp.repartition(13, "transaction_id")).collect())
    assert one == many


def test_plan_pushes_county_and_limits_per_period(spark, sf):
    df = ranking.top_districts_per_year(read_table(spark, sf, "price_paid"))
    plan = plan_text(df)
    assert "WindowGroupLimit" in plan
    assert "EqualTo(county,GREATER LONDON)" in plan
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<date_of_transfer:string,district:string,county:string>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_period_filter_prefilters_text_for_pushdown(spark, sf):
    df = sales.filter_period(read_table(spark, sf, "price_paid"), 2018, 3)
    plan = plan_text(df)
    assert "StringStartsWith(date_of_transfer,2018-03-)" in plan


def test_preview_keeps_values_whole(spark):
    long_name = "X" * 300
    counts = spark.createDataFrame([(long_name, 5), ("B", 7), (None, 7)], "district string, count bigint")
    rows = ranking.preview_district_counts(counts, 2).collect()
    assert [(r.row_num, r.district) for r in rows] == [(1, "B"), (2, None)]
    assert ranking.preview_district_counts(counts, 20).count() == 3
    assert long_name in [r.district for r in ranking.preview_district_counts(counts, 20).collect()]


def test_command_line_runs_a_table_job(spark, sf, workdir, capsys):
    from larchmere.__main__ import main, table_jobs

    assert {"top_districts_per_year", "batch_detections", "describe_numeric"} <= set(table_jobs())
    out = workdir + "/cli"
    main(["district_sale_counts", sf, "--out", out])
    assert spark.read.parquet(out).count() == leaderboards.district_sale_counts(spark, sf).count()


def test_filter_years_keeps_exactly_those_years(spark, sf):
    from pyspark.sql import functions as F

    from larchmere.functions.dates import parse_transfer_date

    pp = read_table(spark, sf, "price_paid")
    got = sales.filter_years(pp, [2012, 2010, 2012])
    expected = pp.where(F.year(parse_transfer_date("date_of_transfer")).isin(2010, 2012))
    assert as_rows(got.collect()) == as_rows(expected.collect())
    assert sales.filter_years(pp, []).count() == 0
    assert "StringStartsWith(date_of_transfer,2010-)" in plan_text(got)
