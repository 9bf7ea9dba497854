"""A price index per district from properties that were sold more than once."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larchmere.operators.sales import FIRST_YEAR, LAST_YEAR

# Ships this module's code with each task, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INDEX_SCHEMA = "district string, year int, resales long, index double"


def year_levels(before: np.ndarray, after: np.ndarray, n: np.ndarray, growth: np.ndarray, years: int) -> np.ndarray:
    """The level of each year, 0 in year 0, that fits summed log ratios best.

    Row k says that ``n[k]`` properties sold in year ``before[k]`` and again in
    ``after[k]`` grew by ``growth[k]`` in all. Years that no chain of rows links to
    year 0 are NaN.
    """
    links = np.zeros((years, years))
    np.add.at(links, (before, after), n)
    links += links.T
    np.fill_diagonal(links, 0)
    linked = np.zeros(years, bool)
    linked[0] = True
    while (more := linked | (links[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = more
    change = np.zeros(years)
    apart = before != after  # sales in one year say nothing about levels
    np.add.at(change, after[apart], growth[apart])
    np.add.at(change, before[apart], -growth[apart])
    free = np.flatnonzero(linked)[1:]
    normal = np.diag(links.sum(axis=1)) - links
    levels = np.where(linked, 0.0, np.nan)
    if len(free):
        levels[free] = np.linalg.solve(normal[np.ix_(free, free)], change[free])
    return levels


def _district_index(pairs: pd.DataFrame) -> pd.DataFrame:
    start = int(pairs["before"].min())
    before, after = (pairs[c].to_numpy(np.int64) - start for c in ("before", "after"))
    n = pairs["n"].to_numpy(np.int64)
    levels = year_levels(before, after, n, pairs["growth"].to_numpy(float), int(after.max()) + 1)
    resales = np.bincount(after, n, len(levels)).astype(np.int64)
    kept = np.flatnonzero(~np.isnan(levels))
    return pd.DataFrame({"district": pairs["district"].iloc[0], "year": start + kept, "resales": resales[kept], "index": 100 * np.exp(levels[kept])})


def district_price_index(repeat_sales: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """:data:`INDEX_SCHEMA`: each district's price level, 100 in its first year, that
    explains the price changes in ``repeat_sales`` best (least squares of their
    logarithms). Years that no chain of sales links to the first one give no row.

    The fit needs only the number and the summed growth of the sales between two
    years. These are added up in Spark, so a district's task gets at most one row
    for each pair of years, however many sales it has.
    """
    pairs = repeat_sales.where("price > 0 AND previous_price > 0").select(
        "district", F.year("previous_date").alias("before"), F.year("transfer_date").alias("after"),
        (F.log("price") - F.log("previous_price")).alias("growth"))
    pairs = pairs.where((F.col("before") >= first) & (F.col("after") <= last))
    summed = pairs.groupBy("district", "before", "after").agg(F.count("*").alias("n"), F.sum("growth").alias("growth"))
    return summed.groupBy("district").applyInPandas(_district_index, INDEX_SCHEMA)
