"""Data-quality reports over sale records: what the leaderboards would drop,
misspell or double count, made visible instead of silently lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larchmere.functions.dates import TRANSFER_DATE_SQL, parse_transfer_date
from larchmere.functions.text import format_count
from larchmere.operators.sales import FIRST_YEAR, LAST_YEAR
from larchmere.sources.sales import SALES_COLUMNS


def classify_dates(df: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Adds ``reason``: ``bad_date`` for a null, junk or impossible transfer date,
    ``out_of_range`` for a year outside ``[first, last]``, null when accepted."""
    year = F.year(parse_transfer_date("date_of_transfer"))
    reason = (
        F.when(year.isNull(), F.lit("bad_date"))
        .when(~year.between(first, last), F.lit("out_of_range"))
    )
    return df.withColumn("reason", reason)


def quarantine_rows(df: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """The rows a leaderboard cannot place in time, all columns unchanged, with ``reason``."""
    return classify_dates(df, first, last).where(F.col("reason").isNotNull())


def accepted_rows(df: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """The complement of :func:`quarantine_rows`, columns unchanged."""
    return classify_dates(df, first, last).where(F.col("reason").isNull()).drop("reason")


def write_quarantine(
    df: DataFrame, target: str, first: int = FIRST_YEAR, last: int = LAST_YEAR, mode: str = "errorifexists"
) -> None:
    """Writes the quarantined rows with their reason to a Parquet side table,
    one folder per reason."""
    quarantine_rows(df, first, last).write.mode(mode).partitionBy("reason").parquet(target)


def county_variant_audit(df: DataFrame) -> DataFrame:
    """County spellings that differ from their canonical form (surrounding
    blanks removed, upper case), with their row count and whether the canonical
    spelling itself occurs.

    One scan: the table is reduced to one row per distinct spelling, and the
    spellings are then grouped by canonical form. A group holds the few
    spellings of one county, however many rows they stand for.
    """
    spellings = df.where(F.col("county").isNotNull()).groupBy("county").agg(F.count(F.lit(1)).alias("rows"))
    canonical = F.upper(F.trim(F.col("county")))
    groups = spellings.groupBy(canonical.alias("canonical")).agg(
        F.collect_list(F.struct("county", "rows")).alias("spellings"),
        F.max(F.col("county") == canonical).alias("canonical_exists"),
    )
    return (
        groups.select("canonical", "canonical_exists", F.inline("spellings"))
        .where(F.col("county") != F.col("canonical"))
        .select("county", "canonical", "rows", "canonical_exists")
    )


def duplicate_transactions(df: DataFrame) -> DataFrame:
    """Transaction ids that occur in more than one row, with the number of rows,
    of distinct rows (nulls equal) and the sorted distinct record statuses.

    Two partial aggregations: whole rows first, so exact repeats collapse before
    any shuffle and a hot id spreads over many reducers by its distinct rows;
    then per id, on at most one row per id and map task. Shuffling the table by
    id once would save the second (small) exchange but put a hot id's rows in
    one task.
    """
    distinct_rows = df.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        distinct_rows.groupBy("transaction_id")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.array_sort(F.collect_set("record_status")).alias("statuses"),
        )
        .where(F.col("rows") > 1)
    )


def district_lookup_gaps(df: DataFrame, colors: DataFrame) -> DataFrame:
    """District values, over all counties, with no exactly equal entry in the
    lookup (a null district is one), with row count and number of distinct
    non-null counties."""
    per_county = df.groupBy("district", "county").agg(F.count(F.lit(1)).alias("n"))
    per_district = per_county.groupBy("district").agg(
        F.sum("n").alias("rows"), F.count("county").alias("counties")
    )
    keys = colors.select("district").distinct()
    return per_district.join(keys, "district", "left_anti").select(
        "district", "rows", "counties"
    )


def district_count_labels(df: DataFrame) -> DataFrame:
    """Every district value over all counties with its row count and the count
    as a chart label (comma thousands separators)."""
    return (
        df.groupBy("district")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("count_label", format_count("count"))
    )


# Reference queries in DuckDB SQL over ``price_paid`` and ``district_colors`` views.

SALES_ROW_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN {TRANSFER_DATE_SQL} IS NULL THEN 'bad_date'
                 WHEN year({TRANSFER_DATE_SQL}) NOT BETWEEN 1995 AND 2018 THEN 'out_of_range' END AS reason
  FROM price_paid
) WHERE reason IS NOT NULL
"""

COUNTY_VARIANT_AUDIT_SQL = """
WITH s AS (SELECT county, count(*) AS rows FROM price_paid WHERE county IS NOT NULL GROUP BY county)
SELECT county, upper(trim(county, ' ')) AS canonical, rows,
       upper(trim(county, ' ')) IN (SELECT county FROM s) AS canonical_exists
FROM s WHERE county <> upper(trim(county, ' '))
"""

DUPLICATE_TRANSACTION_REPORT_SQL = """
SELECT transaction_id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM price_paid q WHERE q.transaction_id = p.transaction_id)) AS distinct_rows,
       coalesce(list_sort(list_distinct(list(record_status) FILTER (WHERE record_status IS NOT NULL))),
                CAST([] AS VARCHAR[])) AS statuses
FROM price_paid p GROUP BY transaction_id HAVING count(*) > 1
"""

DISTRICT_LOOKUP_GAPS_SQL = """
SELECT district, count(*) AS rows, count(DISTINCT county) AS counties
FROM price_paid
WHERE district IS NULL OR district NOT IN (SELECT district FROM district_colors)
GROUP BY district
"""

FORMAT_COUNT_SQL = """
SELECT district, count(*) AS count, format('{:,}', count(*)) AS count_label
FROM price_paid GROUP BY district
"""
