"""Chart-ready leaderboard tables: bar positions, label offsets, colours and
formatted counts for every period in one distributed result, instead of one
driver-side frame per period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larchmere.functions.dates import month_from_index, period_label
from larchmere.functions.text import format_count
from larchmere.operators.lookups import join_district_attributes
from larchmere.operators.ranking import TOP_DISTRICTS_PER_MONTH_SQL, TOP_DISTRICTS_PER_YEAR_SQL
from larchmere.sources.leaderboard_store import rerank


def leaderboard_series(board: DataFrame, period_cols: list[str] | None = None) -> DataFrame:
    """Adds ``position`` (0 for the lowest-ranked row of a period, k-1 for the
    top one), ``offset`` (the period's largest count over 20, truncated) and
    ``count_label``. ``board`` carries ``count`` and ``rank`` per period."""
    period_cols = period_cols or ["year"]
    w = Window.partitionBy(*period_cols)
    return (
        board.withColumn("position", (F.count(F.lit(1)).over(w) - F.col("rank")).cast("int"))
        .withColumn("offset", F.floor(F.max("count").over(w) / 20).cast("long"))
        .withColumn("count_label", format_count("count"))
    )


def monthly_chart_data(
    store: DataFrame, colors: DataFrame, base_year: int = 2008, months: int = 132
) -> DataFrame:
    """Chart rows for ``months`` months from January of ``base_year``, read from a
    monthly store (``dot, district, count, year, month``).

    Frame i is month (i mod 12) + 1 of year base_year + i div 12. The year
    filter prunes store folders; a district without a colour fails the job.
    """
    month = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1))
    frame = F.months_between(month, month_from_index(F.lit(0), base_year))
    last_year = base_year + (months - 1) // 12
    window_rows = store.where(F.col("year").between(base_year, last_year)).where(
        month.between(month_from_index(F.lit(0), base_year), month_from_index(F.lit(months - 1), base_year))
    )
    ranked = rerank(window_rows.withColumn("frame", frame.cast("int")), ["frame"])
    series = leaderboard_series(ranked, ["frame"])
    return join_district_attributes(series, colors).select(
        "frame", "dot", "district", "count", "position", "offset", "color", "count_label"
    )


def frame_coverage(spark: SparkSession, store: DataFrame, base_year: int = 2008, months: int = 132) -> DataFrame:
    """The month that each of ``months`` frames shows and how many rows the
    monthly ``store`` holds for it, so that gaps show before charting."""
    month = month_from_index("frame", base_year)
    frames = spark.range(months).select(F.col("id").cast("int").alias("frame")).select(
        "frame", F.year(month).alias("year"), F.date_format(month, "MM").alias("month"), period_label(month, "month").alias("dot"))
    stored = store.groupBy(F.col("year").cast("int").alias("year"), F.format_string("%02d", F.col("month").cast("int")).alias("month")).agg(
        F.count("*").alias("stored_rows"))
    return frames.join(stored, ["year", "month"], "left").select(
        "frame", "year", "month", "dot", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"))


def yearly_chart_data(store: DataFrame, colors: DataFrame, first: int = 1995, last: int = 2018) -> DataFrame:
    """Chart rows for the stored years ``first`` to ``last`` of a yearly store;
    the frame is the year. The year filter prunes store folders."""
    ranked = rerank(store.where(F.col("year").between(first, last)), ["year"])
    series = leaderboard_series(ranked, ["year"])
    return join_district_attributes(series, colors).select(
        F.col("year").alias("frame"), "dot", "district", "count", "position", "offset", "color", "count_label"
    )


# Reference queries in DuckDB SQL over ``price_paid`` and ``district_colors`` views.

LEADERBOARD_SERIES_SQL = f"""
SELECT year, district, count, rank,
       CAST(count(*) OVER (PARTITION BY year) - rank AS INTEGER) AS position,
       CAST(floor(max(count) OVER (PARTITION BY year) / 20) AS BIGINT) AS "offset",
       format('{{:,}}', count) AS count_label
FROM ({TOP_DISTRICTS_PER_YEAR_SQL})
"""

MONTHLY_LEADERBOARD_CHART_DATA_SQL = f"""
SELECT CAST((year - 2008) * 12 + month - 1 AS INTEGER) AS frame, dot, t.district, count,
       CAST(count(*) OVER (PARTITION BY year, month) - rank AS INTEGER) AS position,
       CAST(floor(max(count) OVER (PARTITION BY year, month) / 20) AS BIGINT) AS "offset",
       c.color, format('{{:,}}', count) AS count_label
FROM ({TOP_DISTRICTS_PER_MONTH_SQL}) t LEFT JOIN district_colors c ON c.district = t.district
WHERE year BETWEEN 2008 AND 2018
"""

YEARLY_LEADERBOARD_CHART_DATA_SQL = f"""
SELECT year AS frame, dot, t.district, count,
       CAST(count(*) OVER (PARTITION BY year) - rank AS INTEGER) AS position,
       CAST(floor(max(count) OVER (PARTITION BY year) / 20) AS BIGINT) AS "offset",
       c.color, format('{{:,}}', count) AS count_label
FROM ({TOP_DISTRICTS_PER_YEAR_SQL}) t LEFT JOIN district_colors c ON c.district = t.district
"""

JOIN_DISTRICT_ATTRIBUTES_SQL = f"""
SELECT year, month, t.district, count, rank, c.color
FROM ({TOP_DISTRICTS_PER_MONTH_SQL}) t LEFT JOIN district_colors c ON c.district = t.district
"""
