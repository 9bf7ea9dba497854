"""Filters, period projections and counts over sale records.

Every sale record counts: repeated rows and change or deletion records are not
removed, and a null district is a group of its own. Counties are compared
exactly, so spelling variants (case, surrounding blanks) are separate counties;
``county_variant_audit`` reports them.

Dates are text. Besides the strict parse, period filters add a redundant
prefix or range test on the raw text. It is implied by the parse (a strict date
starts with its year and month), and unlike the parse, Parquet can push it
down to skip row groups of a date-ordered table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larchmere.sources.sales import SALES_COLUMNS
from larchmere.functions.dates import (
    TRANSFER_DATE_SQL,
    parse_transfer_date,
    period_label,
    period_start,
)

DEFAULT_COUNTY = "GREATER LONDON"
FIRST_YEAR = 1995
LAST_YEAR = 2018


def filter_county(df: DataFrame, county: str = DEFAULT_COUNTY) -> DataFrame:
    """Rows whose county equals ``county`` exactly; null counties drop.

    A plain equality, so it reaches the scan as a pushed filter.
    """
    return df.where(F.col("county") == F.lit(county))


def parse_transfer_dates(df: DataFrame) -> DataFrame:
    """``transaction_id``, the raw ``date_of_transfer`` and its parsed ``transfer_date``."""
    return df.select(
        "transaction_id",
        "date_of_transfer",
        parse_transfer_date("date_of_transfer").alias("transfer_date"),
    )


def label_periods(df: DataFrame) -> DataFrame:
    """Each sale's transfer date with its ``yyyy`` and ``MM/yyyy`` labels."""
    d = parse_transfer_date("date_of_transfer")
    return df.select(
        "transaction_id",
        d.alias("transfer_date"),
        period_label(d, "year").alias("year_label"),
        period_label(d, "month").alias("month_label"),
    )


def project_period(df: DataFrame, grain: str = "month", county: str = DEFAULT_COUNTY) -> DataFrame:
    """``district``, ``county``, the period's first day and its label, per sale of ``county``."""
    d = parse_transfer_date("date_of_transfer")
    return filter_county(df, county).select(
        "district",
        "county",
        period_start(d, grain).alias("period"),
        period_label(d, grain).alias("dot"),
    )


def _year_text_bounds(first: int, last: int):
    # A strict date of year Y starts with the four digits of Y, so the raw text
    # lies in ['first', 'last + 1') whenever the year is in range.
    raw = F.col("date_of_transfer")
    return (raw >= F.lit(f"{first:04d}")) & (raw < F.lit(f"{last + 1:04d}"))


def filter_year_range(df: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Rows whose transfer year lies in ``[first, last]``; null dates drop. Columns unchanged.

    A valid date's text starts with its year, so the text bounds decide the
    year exactly once the date parses."""
    valid = parse_transfer_date("date_of_transfer").isNotNull()
    return df.where(_year_text_bounds(first, last)).where(valid)


def filter_years(df: DataFrame, years) -> DataFrame:
    """Rows whose transfer year is one of ``years`` (text prefixes that Parquet
    and CSV scans can push down, then the strict parse). Columns unchanged."""
    raw = F.col("date_of_transfer")
    years = sorted(set(years))
    if not years:
        return df.where(F.lit(False))
    prefix = raw.startswith(f"{years[0]:04d}-")
    for y in years[1:]:
        prefix = prefix | raw.startswith(f"{y:04d}-")
    return df.where(prefix).where(parse_transfer_date("date_of_transfer").isNotNull())


def filter_period(
    df: DataFrame, year: int, month: int | None = None, county: str = DEFAULT_COUNTY
) -> DataFrame:
    """Rows of ``county`` whose transfer date lies in one month, or one year when
    ``month`` is None. Columns unchanged."""
    d = parse_transfer_date("date_of_transfer")
    if month is None:
        prefix = f"{year:04d}-"
        inside = F.year(d) == year
    else:
        prefix = f"{year:04d}-{month:02d}-"
        inside = (F.year(d) == year) & (F.month(d) == month)
    return (
        filter_county(df, county)
        .where(F.col("date_of_transfer").startswith(prefix))
        .where(inside)
    )


def dated_sales(
    df: DataFrame,
    county: str | None = DEFAULT_COUNTY,
    first: int | None = FIRST_YEAR,
    last: int | None = LAST_YEAR,
) -> DataFrame:
    """``county``, ``district`` and the parsed ``transfer_date`` of the sales a
    leaderboard counts: one county (all when None), dates inside the year range
    (no range when None; null dates drop only under a range)."""
    if county is not None:
        df = filter_county(df, county)
    if first is not None and last is not None:
        df = df.where(_year_text_bounds(first, last))
    out = df.select("county", "district", parse_transfer_date("date_of_transfer").alias("transfer_date"))
    if first is not None and last is not None:
        out = out.where(F.year("transfer_date").between(first, last))
    return out


def period_counts(
    df: DataFrame,
    grain: str,
    county: str | None = DEFAULT_COUNTY,
    first: int | None = FIRST_YEAR,
    last: int | None = LAST_YEAR,
    by_county: bool = False,
) -> DataFrame:
    """Sale records per (period, district): ``period`` is the first day of the
    transfer year or month, ``count`` the number of rows. One county (all when
    None); with ``by_county`` the county is a key too. With a year range, null
    dates and years outside it drop; without one, a null date is a group.

    Each row's date is parsed once, only to validate it: a valid date's year or
    month is its leading ``yyyy`` or ``yyyy-MM`` text, so rows are grouped by that
    text and converted to a date after the aggregation, on one row per group.
    With a range, the text bounds on the raw value decide the year exactly.
    """
    if grain not in ("year", "month"):
        raise ValueError(f"grain must be 'year' or 'month', got {grain!r}")
    if county is not None:
        df = filter_county(df, county)
    valid = parse_transfer_date("date_of_transfer").isNotNull()
    head = F.substring("date_of_transfer", 1, 4 if grain == "year" else 7)
    if first is not None and last is not None:
        df = df.where(_year_text_bounds(first, last)).where(valid)
        key = head
    else:
        key = F.when(valid, head)
    keys = [key.alias("period_text")]
    if by_county:
        keys.insert(0, F.col("county"))
    suffix = "-01-01" if grain == "year" else "-01"
    counted = df.groupBy(*keys, "district").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        *(["county"] if by_county else []),
        F.to_date(F.concat(F.col("period_text"), F.lit(suffix))).alias("period"),
        "district",
        "count",
    )


def count_by_district(df: DataFrame, county: str = DEFAULT_COUNTY) -> DataFrame:
    """Every district of ``county`` with its number of sale records over all dates."""
    return filter_county(df, county).groupBy("district").agg(F.count(F.lit(1)).alias("count"))


def count_by_year_district(df: DataFrame, county: str = DEFAULT_COUNTY) -> DataFrame:
    """Sale records of ``county`` per transfer year and district; a null date is a group."""
    return period_counts(df, "year", county, None, None).select(
        F.year("period").alias("year"), period_label("period", "year").alias("dot"), "district", "count"
    )


def count_by_month_district(df: DataFrame, county: str = DEFAULT_COUNTY) -> DataFrame:
    """Sale records of ``county`` per calendar month and district; a null date is a group."""
    return period_counts(df, "month", county, None, None).select(
        "period", period_label("period", "month").alias("dot"), "district", "count"
    )


def count_by_county_year(df: DataFrame) -> DataFrame:
    """Sale records per county (as stored) and transfer year over the whole table.

    Null counties and null dates stay visible as their own groups, which shows
    where data is missing before any leaderboard drops it.
    """
    return (
        df.select("county", F.year(parse_transfer_date("date_of_transfer")).alias("year"))
        .groupBy("county", "year")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def current_sales(sales: DataFrame) -> DataFrame:
    """One row per sale after its change and deletion records.

    A sale is a transaction id with an addition record and no deletion record;
    its change record stands for it if there is one. Of several different
    records the greatest counts, compared column by column.
    """
    row = F.struct(*sales.columns)
    latest = sales.groupBy("transaction_id").agg(
        F.max(F.when(F.col("record_status") == "A", row)).alias("added"),
        F.max(F.when(F.col("record_status") == "C", row)).alias("changed"),
        F.max(F.col("record_status") == "D").alias("deleted"),
    )
    kept = latest.where(F.col("added").isNotNull() & ~F.coalesce("deleted", F.lit(False)))
    return kept.select(F.coalesce("changed", "added").alias("sale")).select("sale.*")


def net_district_counts(
    sales: DataFrame, county: str = DEFAULT_COUNTY, grain: str = "month", first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Per period and district of one county: ``raw_count``, its sale records of
    every kind, and ``net_count``, its sales after changes and deletions."""
    def counts(rows: DataFrame, name: str) -> DataFrame:
        day = parse_transfer_date("date_of_transfer")
        dated = rows.where(F.col("county") == county).withColumn("day", day).where(F.year("day").between(first, last))
        return dated.groupBy(F.trunc("day", grain).alias("period"), "district").agg(F.count("*").alias(name))

    both = counts(sales, "raw_count").withColumn("net_count", F.lit(0).cast("long")).unionByName(
        counts(current_sales(sales), "net_count").withColumn("raw_count", F.lit(0).cast("long")))
    summed = both.groupBy("period", "district").agg(F.sum("raw_count").alias("raw_count"), F.sum("net_count").alias("net_count"))
    return summed.where("raw_count > 0").select("period", period_label("period", grain).alias("dot"), "district", "raw_count", "net_count")


# Reference queries in DuckDB SQL over a ``price_paid`` view.

FILTER_COUNTY_SQL = "SELECT * FROM price_paid WHERE county = 'GREATER LONDON'"

PARSE_TRANSFER_DATE_SQL = (
    f"SELECT transaction_id, date_of_transfer, {TRANSFER_DATE_SQL} AS transfer_date FROM price_paid"
)

PERIOD_LABEL_SQL = f"""
SELECT transaction_id, d AS transfer_date, strftime(d, '%Y') AS year_label,
       strftime(d, '%m/%Y') AS month_label
FROM (SELECT transaction_id, {TRANSFER_DATE_SQL} AS d FROM price_paid)
"""

PROJECT_PERIOD_MONTH_SQL = f"""
SELECT district, county, CAST(date_trunc('month', d) AS DATE) AS period, strftime(d, '%m/%Y') AS dot
FROM (SELECT district, county, {TRANSFER_DATE_SQL} AS d FROM price_paid WHERE county = 'GREATER LONDON')
"""

FILTER_PERIOD_MONTH_SQL = f"""
SELECT * FROM price_paid
WHERE county = 'GREATER LONDON' AND year({TRANSFER_DATE_SQL}) = 2018 AND month({TRANSFER_DATE_SQL}) = 3
"""

FILTER_YEAR_RANGE_SQL = f"""
SELECT * FROM price_paid WHERE year({TRANSFER_DATE_SQL}) BETWEEN 1995 AND 2018
"""

DISTRICT_SALE_COUNTS_SQL = """
SELECT district, count(*) AS count FROM price_paid WHERE county = 'GREATER LONDON' GROUP BY district
"""

COUNT_BY_YEAR_DISTRICT_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(year(d) AS VARCHAR) AS dot, district, count(*) AS count
FROM (SELECT district, {TRANSFER_DATE_SQL} AS d FROM price_paid WHERE county = 'GREATER LONDON')
GROUP BY ALL
"""

COUNT_BY_MONTH_DISTRICT_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS period, strftime(d, '%m/%Y') AS dot, district,
       count(*) AS count
FROM (SELECT district, {TRANSFER_DATE_SQL} AS d FROM price_paid WHERE county = 'GREATER LONDON')
GROUP BY ALL
"""

COUNTY_YEAR_SALE_COUNTS_SQL = f"""
SELECT county, CAST(year({TRANSFER_DATE_SQL}) AS INTEGER) AS year, count(*) AS count
FROM price_paid GROUP BY ALL
"""

NET_DISTRICT_COUNTS_SQL = f"""
WITH marked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id, record_status
    ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in SALES_COLUMNS)}) AS nth,
    bool_or(record_status = 'A') OVER w AS added, bool_or(record_status = 'D') OVER w AS deleted,
    bool_or(record_status = 'C') OVER w AS changed
  FROM price_paid WINDOW w AS (PARTITION BY transaction_id)
), net AS (
  SELECT * FROM marked WHERE nth = 1 AND added AND NOT coalesce(deleted, false)
    AND record_status = CASE WHEN changed THEN 'C' ELSE 'A' END
), raw_counts AS (
  SELECT date_trunc('month', {TRANSFER_DATE_SQL})::DATE AS period, district, count(*) AS n FROM price_paid
  WHERE county = 'GREATER LONDON' AND year({TRANSFER_DATE_SQL}) BETWEEN 1995 AND 2018 GROUP BY ALL
), net_counts AS (
  SELECT date_trunc('month', {TRANSFER_DATE_SQL})::DATE AS period, district, count(*) AS n FROM net
  WHERE county = 'GREATER LONDON' AND year({TRANSFER_DATE_SQL}) BETWEEN 1995 AND 2018 GROUP BY ALL
)
SELECT r.period, strftime(r.period, '%m/%Y') AS dot, r.district, r.n AS raw_count, coalesce(c.n, 0) AS net_count
FROM raw_counts r LEFT JOIN net_counts c ON r.period = c.period AND r.district IS NOT DISTINCT FROM c.district
"""
