"""The register of current sales, and price reports on it.

Change and deletion records name the sale that they correct by its transaction
id. :func:`sale_states` brings the records of each sale together once; the
register and the records that correct nothing are both read from its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larchmere.functions.dates import TRANSFER_DATE_SQL, parse_transfer_date
from larchmere.operators.sales import DEFAULT_COUNTY, FIRST_YEAR, LAST_YEAR
from larchmere.sources.sales import SALES_COLUMNS

# What makes two sales the same property; blanks, case and nulls count.
PROPERTY = ("paon", "saon", "street", "town_city", "district")


def sale_states(sales: DataFrame) -> DataFrame:
    """One row per transaction id: ``sale``, its greatest change record or else
    its greatest addition record, and whether it was ever ``added`` or
    ``deleted``. Records compare column by column, null lowest, so neither their
    order nor repeats matter. The maxima are taken before the shuffle, so an id
    with very many records is no burden.
    """
    record = F.struct(*SALES_COLUMNS)
    return sales.groupBy("transaction_id").agg(
        F.max(F.when(F.col("record_status") == "A", record)).alias("addition"),
        F.max(F.when(F.col("record_status") == "C", record)).alias("change"),
        F.coalesce(F.bool_or(F.col("record_status") == "D"), F.lit(False)).alias("deleted"),
    ).select("transaction_id", F.coalesce("change", "addition").alias("sale"), F.col("addition").isNotNull().alias("added"), "deleted")


def current_register(states: DataFrame) -> DataFrame:
    """The sales that were added and not deleted, one row each."""
    return states.where("added AND NOT deleted").select("sale.*")


def records_set_aside(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Each record that the register can't use, as often as it occurs: changes and
    deletions of sales that were never added, and records of another or no status."""
    known = F.coalesce(F.col("record_status").isin("A", "C", "D"), F.lit(False))
    never_added = states.where("NOT added").select(F.col("transaction_id").alias("orphan"))
    orphans = sales.where(F.col("record_status").isin("C", "D")).join(
        never_added, F.col("transaction_id").eqNullSafe(F.col("orphan")), "left_semi")
    return sales.where(~known).unionByName(orphans)


def whole_price(c: Column | str) -> Column:
    """A price text of 1 to 18 digits and nothing else as a number, else null."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("long"))


def medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and ``median`` of the whole numbers from 0 in ``value``, exactly;
    nulls in the keys are groups, those in ``value`` don't count.

    Values are counted before they are sorted, and sorted in parts: those that
    share their length and first three digits. So the values of one group are
    shared out, however many it has.
    """
    digits = F.col("value").cast("string")
    counts = (
        values.where(F.col(value).isNotNull())
        .groupBy(F.struct(*keys).alias("group"), F.col(value).alias("value")).agg(F.count("*").alias("n"))
        .withColumn("part", F.concat_ws(":", F.length(digits), F.substring(digits, 1, 3))))
    parts = counts.groupBy("group", "part").agg(F.sum("n").alias("held"), F.min("value").alias("least"))
    whole = Window.partitionBy("group")
    up_to = whole.orderBy("least").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Ranks from 0 of the one or two middle values.
    low, high = F.expr("(total - 1) DIV 2"), F.expr("total DIV 2")
    middle = (
        parts.withColumn("before", F.sum("held").over(up_to) - F.col("held")).withColumn("total", F.sum("held").over(whole))
        .where((F.col("before") <= high) & (F.col("before") + F.col("held") > low)).select("group", "part", "before", "total"))
    within = Window.partitionBy("group", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.join(middle, ["group", "part"]).withColumn("reached", F.col("before") + F.sum("n").over(within))
    found = ranked.groupBy("group").agg(
        F.min(F.when(F.col("reached") > low, F.col("value"))).alias("low"),
        F.min(F.when(F.col("reached") > high, F.col("value"))).alias("high"))
    return found.select("group.*", ((F.col("low") + F.col("high")) / 2).alias("median"))


def district_price_history(
    register: DataFrame, county: str = DEFAULT_COUNTY, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Sales of one county per ``year`` and ``district``, with their mean and median
    price. Sales without a usable price count in ``sales`` only."""
    dated = register.where(F.col("county") == county).select(
        F.year(parse_transfer_date("date_of_transfer")).alias("year"), "district", whole_price("price").alias("price"))
    dated = dated.where(F.col("year").between(first, last))
    means = dated.groupBy("year", "district").agg(F.count("*").alias("sales"), F.avg("price").alias("mean_price"))
    middle = medians(dated, ["year", "district"], "price").toDF("in_year", "in_district", "median_price")
    same = (F.col("year") == F.col("in_year")) & F.col("district").eqNullSafe(F.col("in_district"))
    return means.join(middle, same, "left").select("year", "district", "sales", "mean_price", "median_price")


def repeat_sales(register: DataFrame) -> DataFrame:
    """Each sale of a property with the property's sale before it and the change in
    price between them (null after a sale for nothing).

    Only sales with a date, a price, a house number or name and a street count.
    They are ordered by date, then transaction id. Sales of one day are put in
    order first; then the first and last of each day are, so that no task sees
    more of a property than one day or two sales for each day.
    """
    sale = F.struct(F.col("day"), "transaction_id", "price")
    dated = register.select(
        F.struct(*PROPERTY).alias("property"), "transaction_id", whole_price("price").alias("price"),
        parse_transfer_date("date_of_transfer").alias("day")
    ).where("day IS NOT NULL AND price IS NOT NULL AND property.paon IS NOT NULL AND property.street IS NOT NULL")
    in_day = Window.partitionBy("property", "day").orderBy("transaction_id")
    placed = dated.select(
        "property", "day", sale.alias("sale"), F.lag(sale).over(in_day).alias("before"), F.lead("transaction_id").over(in_day).isNull().alias("last"))
    same_day = placed.where("before IS NOT NULL").select("property", "sale", "before")
    # A day's only sale stands at both of its ends.
    ends = placed.select(
        "property", "day", "sale", F.explode(F.array_compact(F.array(F.when(F.col("before").isNull(), 0), F.when(F.col("last"), 1)))).alias("end"))
    over_days = ends.withColumn("before", F.lag("sale").over(Window.partitionBy("property").orderBy("day", "end")))
    pairs = same_day.unionByName(over_days.where("end = 0 AND before IS NOT NULL").select("property", "sale", "before"))
    return pairs.select(
        "sale.transaction_id", F.col("before.transaction_id").alias("previous_id"), "property.district",
        F.col("sale.day").alias("transfer_date"), F.col("before.day").alias("previous_date"),
        "sale.price", F.col("before.price").alias("previous_price"),
        F.when(F.col("before.price") != 0, F.col("sale.price") / F.col("before.price") - 1).alias("change"))


# Reference queries in DuckDB SQL over a ``price_paid`` view.

CURRENT_REGISTER_SQL = f"""
SELECT {", ".join(SALES_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY record_status DESC, {", ".join(f"{c} DESC NULLS LAST" for c in SALES_COLUMNS)}) AS nth
  FROM price_paid
  WHERE record_status IN ('A', 'C')
    AND transaction_id IN (SELECT transaction_id FROM price_paid WHERE record_status = 'A')
    AND transaction_id NOT IN (SELECT transaction_id FROM price_paid WHERE record_status = 'D')
) WHERE nth = 1
"""

_PRICE_SQL = "CASE WHEN regexp_full_match(price, '[0-9]{1,18}') THEN CAST(price AS BIGINT) END"

DISTRICT_PRICE_HISTORY_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, district, count(*) AS sales, avg(p) AS mean_price, median(p) AS median_price
FROM (SELECT district, {TRANSFER_DATE_SQL} AS d, {_PRICE_SQL} AS p FROM ({CURRENT_REGISTER_SQL}) WHERE county = 'GREATER LONDON')
WHERE year(d) BETWEEN 1995 AND 2018 GROUP BY ALL
"""

REPEAT_SALES_SQL = f"""
SELECT transaction_id, previous_id, district, d AS transfer_date, previous_date, p AS price, previous_price,
       CASE WHEN previous_price <> 0 THEN p / previous_price - 1 END AS change
FROM (
  SELECT *, lag(transaction_id) OVER w AS previous_id, lag(d) OVER w AS previous_date, lag(p) OVER w AS previous_price
  FROM (SELECT *, {TRANSFER_DATE_SQL} AS d, {_PRICE_SQL} AS p FROM ({CURRENT_REGISTER_SQL}))
  WHERE d IS NOT NULL AND p IS NOT NULL AND paon IS NOT NULL AND street IS NOT NULL
  WINDOW w AS (PARTITION BY {", ".join(PROPERTY)} ORDER BY d, transaction_id)
) WHERE previous_id IS NOT NULL
"""
