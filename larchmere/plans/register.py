"""Jobs on the register of current sales (the register itself, with the records
that it sets aside, and price reports) and price profiles of all sale records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larchmere.operators import price_index, price_profiles, register
from larchmere.session import scratch_path
from larchmere.sources.tables import read_table


def update_register(spark: SparkSession, sales: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Bring the records of each sale together once, in a table below ``target``,
    and write the records that correct no sale to another. Returns the register
    and the records set aside."""
    register.sale_states(sales).write.parquet(f"{target}/states")
    states = spark.read.parquet(f"{target}/states")
    register.records_set_aside(sales, states).write.parquet(f"{target}/set_aside")
    return register.current_register(states), spark.read.parquet(f"{target}/set_aside")


def current_sales_register(spark: SparkSession, root: str) -> DataFrame:
    """One current row per sale; records that refer to no sale go to a side table
    below the shared checkpoint folder."""
    return update_register(spark, read_table(spark, root, "price_paid"), scratch_path(spark, "sales-register"))[0]


def _register(spark: SparkSession, root: str) -> DataFrame:
    return register.current_register(register.sale_states(read_table(spark, root, "price_paid")))


def district_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median price per year and district of one county."""
    return register.district_price_history(_register(spark, root))


def repeat_sale_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change in price between sales of one property that follow each other."""
    return register.repeat_sales(_register(spark, root))


def district_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Each district's price level per year, from properties sold more than once."""
    return price_index.district_price_index(repeat_sale_price_changes(spark, root))


def update_price_profiles(spark: SparkSession, sales: DataFrame, store: str) -> DataFrame:
    """Profile the months that ``sales`` holds into ``store``, in place of what was
    there for them, and merge all stored months into one row per county and year."""
    price_profiles.load_months(sales, store)
    return price_profiles.yearly_profiles(price_profiles.read_profiles(spark, store))


def county_price_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Price profiles per county and year, from monthly ones stored below the shared
    checkpoint folder."""
    return update_price_profiles(spark, read_table(spark, root, "price_paid"), scratch_path(spark, "price-profiles"))
