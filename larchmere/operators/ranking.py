"""District leaderboards: the top districts by sale records per period.

All periods are ranked in one plan: one scan, a partial and final count per
(period, district), then a ``row_number`` window per period. Spark turns the
``rank <= n`` filter into a ``WindowGroupLimit`` that also runs before the
shuffle, so only n rows per period and map task move to the window. The
counted table holds one row per period and district, so the window's input
does not grow with the number of sale records.

Ties are broken by district, ascending by code point, with a null district
last, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larchmere.functions.dates import TRANSFER_DATE_SQL, period_label
from larchmere.operators.sales import (
    DEFAULT_COUNTY,
    FIRST_YEAR,
    LAST_YEAR,
    filter_period,
    period_counts,
)


def rank_districts(
    counts: DataFrame, partition_by: Sequence[str], n: int | None = None
) -> DataFrame:
    """Adds ``rank`` (1, 2, 3, no gaps) within each partition: count descending,
    then district ascending with nulls last. Keeps ranks up to ``n`` when given."""
    w = Window.partitionBy(*partition_by).orderBy(
        F.col("count").desc(), F.col("district").asc_nulls_last()
    )
    ranked = counts.withColumn("rank", F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked


def count_periods(
    sales: DataFrame,
    grain: str,
    county: str | None = DEFAULT_COUNTY,
    first: int | None = FIRST_YEAR,
    last: int | None = LAST_YEAR,
    by_county: bool = False,
) -> DataFrame:
    """Sale records per (period, district), ``period`` being the first day of the
    year or month. With ``by_county`` the county is a key too."""
    return period_counts(sales, grain, county, first, last, by_county)


def top_districts_per_year(
    sales: DataFrame,
    county: str = DEFAULT_COUNTY,
    n: int = 10,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """The ``n`` districts of ``county`` with most sale records in every year."""
    ranked = rank_districts(count_periods(sales, "year", county, first, last), ["period"], n)
    return ranked.select(
        F.year("period").alias("year"),
        period_label("period", "year").alias("dot"),
        "district",
        "count",
        F.col("rank").cast("int").alias("rank"),
    )


def top_districts_per_month(
    sales: DataFrame,
    county: str = DEFAULT_COUNTY,
    n: int = 5,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """The ``n`` districts of ``county`` with most sale records in every month."""
    ranked = rank_districts(count_periods(sales, "month", county, first, last), ["period"], n)
    return ranked.select(
        F.year("period").alias("year"),
        F.month("period").alias("month"),
        period_label("period", "month").alias("dot"),
        "district",
        "count",
        F.col("rank").cast("int").alias("rank"),
    )


def top_districts_in_period(
    sales: DataFrame,
    year: int,
    month: int | None = None,
    county: str = DEFAULT_COUNTY,
    n: int = 5,
) -> DataFrame:
    """The ``n`` districts of ``county`` with most sale records in one month, or
    one year when ``month`` is None."""
    dot = f"{year:04d}" if month is None else f"{month:02d}/{year:04d}"
    counts = (
        filter_period(sales, year, month, county)
        .groupBy(F.lit(dot).alias("dot"), "district")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    # The counted table holds one row per district of one period.
    return rank_districts(counts, ["dot"], n).select(
        "dot", "district", "count", F.col("rank").cast("int").alias("rank")
    )


def county_year_leaderboards(
    sales: DataFrame, n: int = 10, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Top ``n`` districts of every county (as stored) in every year, in one plan.

    Null counties drop. The grouping key (county, year, district) spreads a
    county that holds a third of all rows over many reducers, and the partial
    count before the shuffle shrinks it to one row per key and map task.
    """
    counts = count_periods(sales, "year", None, first, last, by_county=True).where(
        F.col("county").isNotNull()
    )
    return rank_districts(counts, ["county", "period"], n).select(
        "county",
        F.year("period").alias("year"),
        "district",
        "count",
        F.col("rank").cast("int").alias("rank"),
    )


def district_rank_history(
    sales: DataFrame,
    county: str = DEFAULT_COUNTY,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """Every district's yearly count, rank and share of the county's kept sales."""
    counts = count_periods(sales, "year", county, first, last)
    ranked = rank_districts(counts, ["period"]).withColumn(
        "share", F.col("count") / F.sum("count").over(Window.partitionBy("period"))
    )
    return ranked.select(
        F.year("period").alias("year"),
        "district",
        "count",
        F.col("rank").cast("int").alias("rank"),
        F.col("share").cast("double").alias("share"),
    )


def preview_rows(df: DataFrame, order_by: Sequence, n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered from 1 in ``row_num``,
    values whole. A bounded top-n: Spark plans it as ``TakeOrderedAndProject``,
    so each task keeps only n rows and only n rows are numbered."""
    top = df.orderBy(*order_by).limit(n)
    w = Window.partitionBy(F.lit(0)).orderBy(*order_by)
    return top.select(F.row_number().over(w).cast("int").alias("row_num"), *df.columns)


def preview_district_counts(counts: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` district counts by count descending, then district (nulls last)."""
    return preview_rows(counts, [F.col("count").desc(), F.col("district").asc_nulls_last()], n).select(
        "row_num", "district", "count"
    )


# Reference queries in DuckDB SQL over a ``price_paid`` view.

_RANK = "CAST(row_number() OVER (PARTITION BY {p} ORDER BY count DESC, district ASC NULLS LAST) AS INTEGER)"

TOP_DISTRICTS_PER_YEAR_SQL = f"""
WITH c AS (
  SELECT CAST(year(d) AS INTEGER) AS year, district, count(*) AS count
  FROM (SELECT district, {TRANSFER_DATE_SQL} AS d FROM price_paid WHERE county = 'GREATER LONDON')
  WHERE year(d) BETWEEN 1995 AND 2018 GROUP BY ALL
)
SELECT year, CAST(year AS VARCHAR) AS dot, district, count, rank
FROM (SELECT *, {_RANK.format(p="year")} AS rank FROM c) WHERE rank <= 10
"""

TOP_DISTRICTS_PER_MONTH_SQL = f"""
WITH c AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, district, count(*) AS count
  FROM (SELECT district, {TRANSFER_DATE_SQL} AS d FROM price_paid WHERE county = 'GREATER LONDON')
  WHERE year(d) BETWEEN 1995 AND 2018 GROUP BY ALL
)
SELECT year, month, lpad(CAST(month AS VARCHAR), 2, '0') || '/' || CAST(year AS VARCHAR) AS dot,
       district, count, rank
FROM (SELECT *, {_RANK.format(p="year, month")} AS rank FROM c) WHERE rank <= 5
"""

TOP_DISTRICTS_IN_PERIOD_SQL = f"""
WITH c AS (
  SELECT district, count(*) AS count
  FROM (SELECT district, {TRANSFER_DATE_SQL} AS d FROM price_paid WHERE county = 'GREATER LONDON')
  WHERE year(d) = 2018 AND month(d) = 3 GROUP BY ALL
)
SELECT '03/2018' AS dot, district, count, rank
FROM (SELECT *, {_RANK.format(p="1")} AS rank FROM c) WHERE rank <= 5
"""

COUNTY_YEAR_LEADERBOARDS_SQL = f"""
WITH c AS (
  SELECT county, CAST(year(d) AS INTEGER) AS year, district, count(*) AS count
  FROM (SELECT county, district, {TRANSFER_DATE_SQL} AS d FROM price_paid WHERE county IS NOT NULL)
  WHERE year(d) BETWEEN 1995 AND 2018 GROUP BY ALL
)
SELECT county, year, district, count, rank
FROM (SELECT *, {_RANK.format(p="county, year")} AS rank FROM c) WHERE rank <= 10
"""

DISTRICT_RANK_HISTORY_SQL = f"""
WITH c AS (
  SELECT CAST(year(d) AS INTEGER) AS year, district, count(*) AS count
  FROM (SELECT district, {TRANSFER_DATE_SQL} AS d FROM price_paid WHERE county = 'GREATER LONDON')
  WHERE year(d) BETWEEN 1995 AND 2018 GROUP BY ALL
)
SELECT year, district, count, {_RANK.format(p="year")} AS rank,
       count / sum(count) OVER (PARTITION BY year) AS share
FROM c
"""

PREVIEW_ROWS_SQL = f"""
SELECT row_num, district, count FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, district ASC NULLS LAST) AS INTEGER) AS row_num,
         district, count
  FROM (SELECT district, count(*) AS count FROM price_paid WHERE county = 'GREATER LONDON' GROUP BY district)
) WHERE row_num <= 20
"""

MONTHLY_TOP5_BROWSE_SQL = f"""
SELECT month, dot, district, count, rank FROM ({TOP_DISTRICTS_PER_MONTH_SQL}) WHERE year = 2018
"""
