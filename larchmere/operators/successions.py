"""Districts that took over from others, such as after a renaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larchmere.functions.dates import TRANSFER_DATE_SQL, parse_transfer_date
from larchmere.operators.sales import FIRST_YEAR, LAST_YEAR

# Share of a district's sales, in percent, that must lie on its side of the change.
CLEAR_SHARE = 99


def district_successions(sales: DataFrame, first: int = FIRST_YEAR + 1, last: int = LAST_YEAR, share: int = CLEAR_SHARE) -> DataFrame:
    """Pairs of a county's districts where ``old_district`` stops as ``new_district``
    begins and both have sales in one postcode area: ``county, old_district,
    new_district, since_year, old_rows, new_rows, old_areas, shared_areas``.

    ``since_year`` is the first year from ``first`` to ``last`` that has ``share``
    percent of the old district's sales before it and as many of the new one's in or
    after it, so a few misdated sales hide nothing. The sales are counted once, per
    district, area and year; all that follows works on these counts, and only
    districts that stop are compared with districts that begin.
    """
    area = F.when(F.col("postcode").contains(" "), F.substring_index("postcode", " ", 1))
    dated = sales.select("county", "district", area.alias("area"), F.year(parse_transfer_date("date_of_transfer")).alias("year"))
    counts = dated.where("county IS NOT NULL AND district IS NOT NULL AND year IS NOT NULL").groupBy(
        "county", "district", "area", "year").agg(F.count("*").alias("n"))

    district = Window.partitionBy("county", "district")
    up_to = district.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    years = counts.groupBy("county", "district", "year").agg(F.sum("n").alias("n")).select(
        "county", "district", "year", F.sum("n").over(up_to).alias("reached"), F.sum("n").over(district).alias("rows"))
    spans = years.groupBy("county", "district").agg(
        F.first("rows").alias("rows"),
        # The first year that has enough sales before it, and the last that has enough from it on.
        (F.min(F.when(100 * F.col("reached") >= share * F.col("rows"), F.col("year"))) + 1).alias("ended"),
        F.min(F.when(100 * F.col("reached") > (100 - share) * F.col("rows"), F.col("year"))).alias("began"))

    areas = counts.where("area IS NOT NULL").select("county", "district", "area").distinct()
    placed = areas.join(spans, ["county", "district"])
    old = placed.where(F.col("ended") <= last).select(
        "county", "area", F.col("district").alias("old_district"), F.col("rows").alias("old_rows"),
        F.greatest("ended", F.lit(first)).alias("since_year"))
    new = placed.where(F.col("began") >= first).select(
        "county", "area", F.col("district").alias("new_district"), F.col("rows").alias("new_rows"), "began")
    pairs = old.join(new, ["county", "area"]).where("since_year <= began").groupBy(
        "county", "old_district", "new_district", "since_year", "old_rows", "new_rows").agg(F.count("*").alias("shared_areas"))
    held = areas.groupBy("county", F.col("district").alias("old_district")).agg(F.count("*").alias("old_areas"))
    return pairs.join(held, ["county", "old_district"]).select(
        "county", "old_district", "new_district", "since_year", "old_rows", "new_rows", "old_areas", "shared_areas")


# The same in DuckDB SQL over a ``price_paid`` view, trying every year for every pair.
DISTRICT_SUCCESSIONS_SQL = f"""
WITH s AS (
  SELECT county, district, CASE WHEN contains(postcode, ' ') THEN split_part(postcode, ' ', 1) END AS area, year({TRANSFER_DATE_SQL}) AS y
  FROM price_paid WHERE county IS NOT NULL AND district IS NOT NULL AND {TRANSFER_DATE_SQL} IS NOT NULL),
cuts AS (
  SELECT county, district, cut, count(*) AS n, count(*) FILTER (y < cut) AS before
  FROM s, (SELECT unnest(range(1996, 2019)) AS cut) GROUP BY ALL),
pairs AS (
  SELECT o.county, o.district AS old_district, w.district AS new_district, min(o.cut) AS since_year, any_value(o.n) AS old_rows, any_value(w.n) AS new_rows
  FROM cuts o JOIN cuts w ON o.county = w.county AND o.cut = w.cut
  WHERE 100 * o.before >= 99 * o.n AND 100 * (w.n - w.before) >= 99 * w.n GROUP BY ALL),
areas AS (SELECT DISTINCT county, district, area FROM s WHERE area IS NOT NULL)
SELECT p.county, old_district, new_district, CAST(since_year AS INTEGER) AS since_year, old_rows, new_rows, count(*) AS old_areas, count(b.area) AS shared_areas
FROM pairs p JOIN areas a ON a.county = p.county AND a.district = old_district
LEFT JOIN areas b ON b.county = p.county AND b.district = new_district AND b.area = a.area
GROUP BY ALL HAVING count(b.area) > 0
"""
