"""District leaderboard jobs: counting, ranking, storing and reading back.

Every job reads the sale records once for all periods: one scan, one partial
and final count per (period, district) and one window, where a loop over
periods would scan the table once per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larchmere.operators import charts, lookups, quality, ranking, sales, successions
from larchmere.operators.sales import DEFAULT_COUNTY, FIRST_YEAR, LAST_YEAR
from larchmere.session import scratch_path
from larchmere.sources import leaderboard_store as store
from larchmere.sources.sales import scan_csv_with_header, scan_sales_csv
from larchmere.sources.tables import read_table


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_paid")


def _write_tasks(spark: SparkSession, periods: int) -> int:
    """Tasks writing a store: one per period at most, no more than the cluster runs at once."""
    return max(1, min(periods, spark.sparkContext.defaultParallelism))


# Jobs over the Parquet tables of a dataset folder.


def filter_county(spark: SparkSession, root: str) -> DataFrame:
    return sales.filter_county(_sales(spark, root))


def parse_transfer_date(spark: SparkSession, root: str) -> DataFrame:
    return sales.parse_transfer_dates(_sales(spark, root))


def period_label(spark: SparkSession, root: str) -> DataFrame:
    return sales.label_periods(_sales(spark, root))


def project_period(spark: SparkSession, root: str) -> DataFrame:
    return sales.project_period(_sales(spark, root), "month")


def filter_period(spark: SparkSession, root: str) -> DataFrame:
    return sales.filter_period(_sales(spark, root), 2018, 3)


def filter_year_range(spark: SparkSession, root: str) -> DataFrame:
    return sales.filter_year_range(_sales(spark, root))


def count_by_year_district(spark: SparkSession, root: str) -> DataFrame:
    return sales.count_by_year_district(_sales(spark, root))


def count_by_month_district(spark: SparkSession, root: str) -> DataFrame:
    return sales.count_by_month_district(_sales(spark, root))


def district_sale_counts(spark: SparkSession, root: str) -> DataFrame:
    return sales.count_by_district(_sales(spark, root))


def county_year_sale_counts(spark: SparkSession, root: str) -> DataFrame:
    return sales.count_by_county_year(_sales(spark, root))


def top_districts_in_period(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_districts_in_period(_sales(spark, root), 2018, 3)


def top_districts_per_year(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_districts_per_year(_sales(spark, root))


def top_districts_per_month(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_districts_per_month(_sales(spark, root))


def county_year_leaderboards(spark: SparkSession, root: str) -> DataFrame:
    return ranking.county_year_leaderboards(_sales(spark, root))


def district_rank_history(spark: SparkSession, root: str) -> DataFrame:
    return ranking.district_rank_history(_sales(spark, root))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return ranking.preview_district_counts(sales.count_by_district(_sales(spark, root)), 20)


def format_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.district_count_labels(_sales(spark, root))


def leaderboard_series(spark: SparkSession, root: str) -> DataFrame:
    board = ranking.top_districts_per_year(_sales(spark, root))
    return charts.leaderboard_series(board, ["year"]).select(
        "year", "district", "count", "rank", "position", "offset", "count_label"
    )


def join_district_attributes(spark: SparkSession, root: str) -> DataFrame:
    board = ranking.top_districts_per_month(_sales(spark, root))
    colors = read_table(spark, root, "district_colors")
    return lookups.join_district_attributes(board, colors).select(
        "year", "month", "district", "count", "rank", "color"
    )


def county_variant_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.county_variant_audit(_sales(spark, root))


def duplicate_transaction_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_transactions(_sales(spark, root))


def district_lookup_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.district_lookup_gaps(_sales(spark, root), read_table(spark, root, "district_colors"))


def district_color_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The lookup names spelled most like each district that has no colour."""
    return lookups.nearest_names(district_lookup_gaps(spark, root), read_table(spark, root, "district_colors"), "district", "color")


def district_successions(spark: SparkSession, root: str) -> DataFrame:
    """Districts that stopped, each with those that took over from it."""
    return successions.district_successions(_sales(spark, root))


def sales_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Writes the quarantined rows to a side table below the shared checkpoint
    folder and returns them as read back."""
    target = scratch_path(spark, "sales-quarantine")
    quality.write_quarantine(_sales(spark, root), target)
    return spark.read.parquet(target)


def write_yearly_csv(spark: SparkSession, root: str) -> DataFrame:
    """Stores the yearly leaderboard in a fresh folder and reads the store back."""
    target = scratch_path(spark, "yearly-leaderboard")
    board = ranking.top_districts_per_year(_sales(spark, root))
    store.write_yearly_csv(board, target, parallelism=_write_tasks(spark, LAST_YEAR - FIRST_YEAR + 1))
    return store.read_store(spark, target, monthly=False).select("year", "dot", "district", "count")


def write_monthly_csv(spark: SparkSession, root: str) -> DataFrame:
    """Stores the monthly leaderboard in a fresh folder and reads the store back."""
    target = scratch_path(spark, "monthly-leaderboard")
    board = ranking.top_districts_per_month(_sales(spark, root))
    store.write_monthly_csv(board, target, parallelism=_write_tasks(spark, 12 * (LAST_YEAR - FIRST_YEAR + 1)))
    return store.read_store(spark, target, monthly=True).select("year", "month", "dot", "district", "count")


# Jobs over sale files and stores.


def yearly_district_leaderboard(
    spark: SparkSession,
    sales_uri: str,
    target: str,
    county: str = DEFAULT_COUNTY,
    n: int = 10,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """Reads headerless sale CSV at ``sales_uri`` (local or object store), stores
    the top ``n`` districts of ``county`` per year under ``target`` (which must
    not exist) and returns the store read back with ``year`` and ``rank``."""
    board = ranking.top_districts_per_year(scan_sales_csv(spark, sales_uri), county, n, first, last)
    store.write_yearly_csv(board, target, parallelism=_write_tasks(spark, last - first + 1))
    stored = store.read_store(spark, target, monthly=False)
    return store.rerank(stored, ["year"]).select("year", "dot", "district", "count", "rank")


def monthly_district_leaderboard(
    spark: SparkSession,
    sales_uri: str,
    target: str,
    county: str = DEFAULT_COUNTY,
    n: int = 5,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """Reads headerless sale CSV, stores the top ``n`` districts of ``county`` per
    month under ``target/year=YYYY/month=MM`` (one file each) and returns the
    store read back with ``year``, ``month`` and ``rank``."""
    board = ranking.top_districts_per_month(scan_sales_csv(spark, sales_uri), county, n, first, last)
    store.write_monthly_csv(board, target, parallelism=_write_tasks(spark, 12 * (last - first + 1)))
    stored = store.read_store(spark, target, monthly=True)
    return store.rerank(stored, ["year", "month"]).select(
        "year", F.col("month").cast("int").alias("month"), "dot", "district", "count", "rank"
    )


def monthly_leaderboard_chart_data(
    spark: SparkSession, store_uri: str, colors: DataFrame, base_year: int = 2008, months: int = 132
) -> DataFrame:
    """Chart rows for ``months`` months of a monthly store from January of ``base_year``."""
    return charts.monthly_chart_data(store.read_store(spark, store_uri, monthly=True), colors, base_year, months)


def yearly_leaderboard_chart_data(
    spark: SparkSession, store_uri: str, colors: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Chart rows for the years ``first`` to ``last`` of a yearly store."""
    return charts.yearly_chart_data(store.read_store(spark, store_uri, monthly=False), colors, first, last)


def scan_leaderboard(spark: SparkSession, store_uri: str, year: int, month: int | None = None) -> DataFrame:
    """One stored period with its rank recomputed."""
    return store.scan_leaderboard(spark, store_uri, year, month)


def monthly_top5_browse(
    spark: SparkSession, pattern: str, county: str = DEFAULT_COUNTY, year: int = 2018, n: int = 5
) -> DataFrame:
    """From all header CSV files matched by ``pattern``, the top ``n`` districts of
    ``county`` in each month of ``year``. Nothing is written."""
    board = ranking.top_districts_per_month(scan_csv_with_header(spark, pattern), county, n, year, year)
    return board.select("month", "dot", "district", "count", "rank")


def refresh_yearly_leaderboard(
    spark: SparkSession,
    all_sales: DataFrame,
    new_sales: DataFrame,
    target: str,
    county: str = DEFAULT_COUNTY,
    n: int = 10,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """Rewrites only the year folders of a stored yearly leaderboard that the new
    sale records touch, recounting those years from ``all_sales`` (which
    includes the new records). Other year folders are left byte for byte.

    The touched years are a small list (at most ``last - first + 1`` values), so
    they are collected to restrict the recount and the overwrite.
    """
    touched = [
        r["year"]
        for r in sales.dated_sales(new_sales, county, first, last)
        .select(F.year("transfer_date").alias("year"))
        .distinct()
        .collect()
    ]
    if touched:
        board = ranking.top_districts_per_year(sales.filter_years(all_sales, touched), county, n, first, last)
        store.write_yearly_csv(
            board, target, mode="overwrite", replace_partitions_only=True,
            parallelism=_write_tasks(spark, len(touched)),
        )
    stored = store.read_store(spark, target, monthly=False)
    return store.rerank(stored, ["year"]).select("year", "dot", "district", "count", "rank")


def month_from_index(spark: SparkSession, store_uri: str, base_year: int = 2008, months: int = 132) -> DataFrame:
    """The month of each animation frame and the rows a monthly store holds for it."""
    return charts.frame_coverage(spark, store.read_store(spark, store_uri, monthly=True), base_year, months)


def net_district_sale_counts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly district counts after changes and deletions, next to the raw counts."""
    return sales.net_district_counts(read_table(spark, root, "price_paid"))
