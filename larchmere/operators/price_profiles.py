"""Sale prices per county and year from stored monthly profiles.

A month's profile holds, for each county, what can be merged later: the number of
prices, their sum and spread, the extremes, and a few hundred prices with weights
that stand for all of them. A year is merged from its months' profiles, so a new
month is the only one whose sales are read.

The weights are exact counts rather than a random sketch. Loading a month again,
or the months in another order, therefore gives the same year to the last digit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larchmere.functions.dates import TRANSFER_DATE_SQL, parse_transfer_date
from larchmere.operators.register import whole_price
from larchmere.operators.sales import FIRST_YEAR, LAST_YEAR

# A county's month is cut into this many steps of equal count: a merged quartile's
# rank is off by at most one price and one part in 200 of all prices.
STEPS = 200

PROFILE_SCHEMA = (
    "county string, count long, total decimal(38,0), spread double, min long, max long, "
    "points array<struct<price: long, weight: long>>, year int, month int")
MAX_WRITE_TASKS = 64


def _usable_prices(sales: DataFrame, first: int, last: int) -> DataFrame:
    day = parse_transfer_date("date_of_transfer")
    return sales.select(
        "county", F.year(day).alias("year"), F.month(day).alias("month"), whole_price("price").alias("price"),
    ).where(F.col("year").between(first, last) & F.col("price").isNotNull())


def monthly_profiles(sales: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR, steps: int = STEPS) -> DataFrame:
    """:data:`PROFILE_SCHEMA` of every county and month with a usable price.

    Equal prices are counted before anything is sorted. The different ones are
    ranked in parts (those that share their length and first three digits), so no
    task sorts a whole county. ``points`` holds each price at which the running
    count passes a step, with the count of the steps that it passes.
    """
    group = F.struct("county", "year", "month").alias("group")
    digits = F.col("price").cast("string")
    counts = (
        _usable_prices(sales, first, last).groupBy(group, "price").agg(F.count("*").alias("n"))
        .withColumn("part", F.concat_ws(":", F.length(digits), F.substring(digits, 1, 3))))
    number = F.col("price").cast("decimal(38,0)")
    parts = counts.groupBy("group", "part").agg(
        F.sum("n").alias("held"), F.sum(number * F.col("n")).cast("decimal(38,0)").alias("part_total"), F.min("price").alias("least"))
    whole = Window.partitionBy("group")
    up_to = whole.orderBy("least").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = parts.select(
        "group", "part", (F.sum("held").over(up_to) - F.col("held")).alias("before"), F.sum("held").over(whole).alias("count"),
        F.sum("part_total").over(whole).cast("decimal(38,0)").alias("total"))
    within = Window.partitionBy("group", "part").orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.greatest(F.lit(1), F.expr(f"count DIV {int(steps)}"))
    ranked = (
        counts.join(placed, ["group", "part"]).withColumn("reached", F.col("before") + F.sum("n").over(within))
        .withColumn("step", step)
        # The greatest price also stands for the rest after the last whole step.
        .withColumn("upto", F.when(F.col("reached") == F.col("count"), F.col("count")).otherwise(F.expr("reached DIV step * step")))
        .withColumn("weight", F.col("upto") - F.expr("(reached - n) DIV step * step")))
    away = F.col("price") - F.col("total").cast("double") / F.col("count")
    point = F.when(F.col("weight") > 0, F.struct("price", "weight"))
    return ranked.groupBy("group").agg(
        F.first("count").alias("count"), F.first("total").alias("total"), F.sum(F.col("n") * away * away).alias("spread"),
        F.min("price").alias("min"), F.max("price").alias("max"), F.array_sort(F.collect_list(point)).alias("points"),
    ).select("group.county", "count", "total", "spread", "min", "max", "points", "group.year", "group.month")


def load_months(sales: DataFrame, store: str, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> None:
    """Profile every month that ``sales`` has prices for into its own folder below
    ``store``. A month that is there already is replaced, so ``sales`` must hold all
    of a month's rows; other months stay as they are."""
    tasks = min(sales.sparkSession.sparkContext.defaultParallelism, MAX_WRITE_TASKS)
    (monthly_profiles(sales, first, last).repartition(tasks, "year", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(store))


def read_profiles(spark: SparkSession, store: str) -> DataFrame:
    """The stored profiles; filters on ``year`` and ``month`` open only those folders."""
    return spark.read.schema(PROFILE_SCHEMA).parquet(store)


def yearly_profiles(profiles: DataFrame) -> DataFrame:
    """``county, year, count, mean, std, min, q25, q50, q75, max`` merged from monthly
    profiles. Each quartile is one of the prices, near its rank as :data:`STEPS` says."""
    year = Window.partitionBy("county", "year")
    months = profiles.withColumn("mean", F.sum("total").over(year).cast("double") / F.sum("count").over(year))
    off = F.col("total").cast("double") / F.col("count") - F.col("mean")
    sums = months.groupBy("county", "year").agg(
        F.sum("count").alias("count"), F.first("mean").alias("mean"),
        F.sum(F.col("spread") + F.col("count") * off * off).alias("spread"),
        F.min("min").alias("min"), F.max("max").alias("max"))
    points = profiles.select("county", "year", F.inline("points")).groupBy("county", "year", "price").agg(F.sum("weight").alias("weight"))
    reached = F.sum("weight").over(year.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = points.select("county", "year", "price", reached.alias("reached"), F.sum("weight").over(year).alias("n"))
    quartiles = ranked.groupBy(F.col("county").alias("in_county"), F.col("year").alias("in_year")).agg(
        *(F.min(F.when(4 * F.col("reached") >= k * F.col("n"), F.col("price"))).alias(f"q{25 * k}") for k in (1, 2, 3)))
    same = F.col("county").eqNullSafe(F.col("in_county")) & (F.col("year") == F.col("in_year"))
    std = F.when(F.col("count") > 1, F.sqrt(F.col("spread") / (F.col("count") - 1)))
    return sums.join(quartiles, same).select("county", "year", "count", "mean", std.alias("std"), "min", "q25", "q50", "q75", "max")


# The same in DuckDB SQL over a ``price_paid`` view, but with exact quartiles.
EXACT_YEARLY_PROFILES_SQL = f"""
SELECT county, CAST(year(d) AS INTEGER) AS year, count(*) AS count, avg(p) AS mean, stddev_samp(p) AS std, min(p) AS min,
       quantile_disc(p, 0.25) AS q25, quantile_disc(p, 0.5) AS q50, quantile_disc(p, 0.75) AS q75, max(p) AS max
FROM (SELECT county, {TRANSFER_DATE_SQL} AS d,
             CASE WHEN regexp_full_match(price, '[0-9]{{1,18}}') THEN CAST(price AS BIGINT) END AS p FROM price_paid)
WHERE year(d) BETWEEN 1995 AND 2018 AND p IS NOT NULL GROUP BY ALL
"""
