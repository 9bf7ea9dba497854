"""Column profiles of numeric tables: non-missing counts, summary statistics,
seeded shuffles and rescaling.

Missing means null or NaN throughout, as in pandas.

Exact quartiles are found without holding a column's values in one task, by
the same three passes whatever the table's size. The first computes counts,
moments and approximate quantiles around each wanted rank, which cut the column
into slices, thin ones near the rank. The second counts the values of each slice
and so finds the slices that hold the wanted ranks. The third ranks the values
of those slices only. The slices cover the whole column, so an inexact quantile
makes a wider slice be ranked, never a wrong quartile.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

QUARTILES = (0.25, 0.5, 0.75)

APPROX_ACCURACY = 10_000
# Where slices are cut, in rank errors (n / APPROX_ACCURACY) to both sides of
# each wanted rank.
SLICE_CUTS = (0, 1, 2, 16, 128, 1024)


def present(df: DataFrame, name: str) -> Column:
    """True when column ``name`` holds a value: not null and, for floats, not NaN."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def count_non_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column with the number of rows holding a value. One pass."""
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count(F.when(present(df, c), 1)).alias(c) for c in columns])
    return wide.unpivot([], columns, "column", "non_null")


def scale_column(df: DataFrame, name: str = "median_house_value", divisor: float = 1000) -> DataFrame:
    """Replaces ``name`` by its true quotient by ``divisor`` as a double."""
    return df.withColumn(name, F.col(name).cast("double") / F.lit(float(divisor)))


def shuffle_key(df: DataFrame, seed: int) -> Column:
    """A 64-bit hash of the seed and every column: a reproducible random key."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def random_order(df: DataFrame, seed: int = 42) -> DataFrame:
    """The rows redistributed at random by a seeded hash and ordered by it inside
    each partition: one exchange, no global sort."""
    key = "__shuffle_key"
    return (
        df.withColumn(key, shuffle_key(df, seed))
        .repartition(key)
        .sortWithinPartitions(key)
        .drop(key)
    )


def shuffle_rows(df: DataFrame, seed: int = 42) -> DataFrame:
    """Every row once, with ``shuffle_pos``, its place 0..n-1 in a random order
    that the seed reproduces whatever the partitioning.

    The order is by a hash of seed and row, ties broken by the row values, so
    equal rows are interchangeable. A distributed range sort is checkpointed to
    the shared folder, so partition numbers and row order are fixed; each row's
    position is then its partition's offset (a running total over one count per
    partition) plus its index inside the partition, both read off
    ``monotonically_increasing_id``.
    """
    key = "__shuffle_key"
    cols = df.columns
    # Copies of one row are interchangeable, so a last tie-break by input
    # position changes no result; it only lets the range sort split a row that
    # is repeated very many times across partitions.
    ordered = (
        df.withColumn(key, shuffle_key(df, seed))
        .withColumn("__tie", F.monotonically_increasing_id())
        .orderBy(key, *cols, "__tie")
        .drop("__tie")
        .checkpoint(eager=True)
    )
    mid = F.monotonically_increasing_id()
    indexed = ordered.select(
        *cols,
        (mid.bitwiseAND(F.lit((1 << 33) - 1))).alias("__idx"),
        F.shiftright(mid, 33).alias("__part"),
    )
    # One row per partition: small enough for a single window and a broadcast.
    sizes = indexed.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = sizes.select(
        "__part",
        (F.sum("__rows").over(Window.orderBy("__part")) - F.col("__rows")).alias("__offset"),
    )
    return indexed.join(F.broadcast(offsets), "__part").select(
        *cols, (F.col("__offset") + F.col("__idx")).alias("shuffle_pos")
    )


def _stat_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """A wide frame with one double column ``c<j>`` per profiled label, NaN as null."""
    out = []
    for j, expr in enumerate(columns.values()):
        v = expr.cast("double")
        out.append(F.when(~F.isnan(v), v).alias(f"c{j}"))
    return df.select(*out)


def _cut_probabilities() -> list[float]:
    """Where to cut slices around each quartile, as many for each, ascending."""
    cuts = sorted({side * cut / APPROX_ACCURACY for cut in SLICE_CUTS for side in (-1, 1)})
    return [min(1.0, max(0.0, p + cut)) for p in QUARTILES for cut in cuts]


def _slice_of(v: Column, cuts: Sequence[float]) -> Column:
    """How many of the ascending ``cuts`` are not above ``v``."""
    number = F.when(v < cuts[0], 0)
    for k, cut in enumerate(cuts[1:], 1):
        number = number.when(v < cut, k)
    return number.otherwise(len(cuts))


def _locate(wide: DataFrame, cuts: Mapping[int, Sequence], ranks: Mapping) -> dict:
    """For every (column, quartile): the values between which its two ``ranks``
    lie (from the first up to but not including the second; None without a
    bound), and how many values lie before. The driver reads one total per slice."""
    quartiles = range(len(QUARTILES))
    numbered = [
        F.struct(
            F.lit(x).alias("j"), F.col(f"c{x}").isNotNull().alias("held"),
            *[_slice_of(F.col(f"c{x}"), cuts[x][i]).alias(f"s{i}") for i in quartiles],
        )
        for x in cuts
    ]
    slices = [f"s{i}" for i in quartiles]
    totals = wide.select(F.inline(F.array(*numbered))).where("held").groupBy("j", *slices).count().collect()
    sizes: dict = {}
    for r in totals:
        for i in quartiles:
            per_slice = sizes.setdefault((r["j"], i), {})
            per_slice[r[f"s{i}"]] = per_slice.get(r[f"s{i}"], 0) + r["count"]
    found = {}
    for (x, i), per_slice in sizes.items():
        start, held = 0, []
        for number, size in sorted(per_slice.items()):
            if start <= math.ceil(ranks[x, i]) and start + size > math.floor(ranks[x, i]):
                held.append((number, start))
            start += size
        bounds = [None, *cuts[x][i], None]
        found[x, i] = (bounds[held[0][0]], bounds[held[-1][0] + 1], held[0][1])
    return found


def _exact_quartiles(wide: DataFrame, names: Sequence[str], summary) -> DataFrame:
    """``(j, q0, q1, q2)``: exact quartiles of each wide column, from the counts
    and approximate quantiles in ``summary`` (the first pass's one row)."""
    k = len(QUARTILES)
    result = "j int, " + ", ".join(f"q{i} double" for i in range(k))
    filled = [x for x, c in enumerate(names) if summary[f"{c}_n"]]
    if not filled:
        return wide.sparkSession.createDataFrame([], result)
    ranks = {(x, i): p * (summary[f"c{x}_n"] - 1) for x in filled for i, p in enumerate(QUARTILES)}
    each = len(_cut_probabilities()) // k
    cuts = {x: [summary[f"c{x}_cuts"][i * each:(i + 1) * each] for i in range(k)] for x in filled}
    found = _locate(wide, cuts, ranks)

    held = []
    for (x, i), (low, high, _) in found.items():
        v = F.col(f"c{x}")
        inside = (v >= low if low is not None else F.lit(True)) & (v < high if high is not None else F.lit(True))
        held.append(F.struct(F.lit(x).alias("j"), F.lit(i).alias("i"), F.when(inside, v).alias("v")))
    values = wide.select(F.inline(F.array(*held))).where("v IS NOT NULL").groupBy("j", "i", "v").agg(F.count("*").alias("cnt"))

    # One row per column and quartile: a bounded broadcast.
    targets = wide.sparkSession.createDataFrame(
        [(x, i, before, float(ranks[x, i])) for (x, i), (_, _, before) in found.items()],
        "j int, i int, before bigint, pos double",
    )
    w = Window.partitionBy("j", "i").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.join(F.broadcast(targets), ["j", "i"]).withColumn("cum", F.col("before") + F.sum("cnt").over(w))
    around = ranked.groupBy("j", "i").agg(
        F.min(F.when(F.col("cum") > F.floor("pos"), F.col("v"))).alias("v_lo"),
        F.min(F.when(F.col("cum") > F.ceil("pos"), F.col("v"))).alias("v_hi"),
        F.first("pos").alias("pos"),
    )
    q = F.col("v_lo") + (F.col("pos") - F.floor("pos")) * (F.col("v_hi") - F.col("v_lo"))
    return around.select("j", "i", q.alias("q")).groupBy("j").pivot("i", list(range(k))).agg(F.first("q")).select(
        "j", *[F.col(str(i)).alias(f"q{i}") for i in range(k)]
    )


def describe(
    df: DataFrame, columns: Mapping[str, Column] | Sequence[str], exact: bool = True
) -> DataFrame:
    """Summary statistics per profiled column, skipping null and NaN: ``column,
    count, mean, std, min, q25, q50, q75, max``. ``std`` is the sample standard
    deviation (null below two values). Exact quartiles interpolate linearly at
    position p(n-1); ``exact=False`` returns approximate quartiles (a value
    whose rank is within n / 10,000 of the wanted one) in a single pass.

    ``columns`` maps output labels to expressions, so derived columns (a label
    divided by 1,000) are profiled in the same pass as the stored ones.
    """
    if not isinstance(columns, Mapping):
        columns = {c: F.col(c) for c in columns}
    labels = list(columns)
    wide = _stat_columns(df, columns)
    names = [f"c{j}" for j in range(len(labels))]

    aggs = []
    for c in names:
        aggs += [
            F.count(c).alias(f"{c}_n"),
            F.avg(c).alias(f"{c}_mean"),
            F.stddev_samp(c).alias(f"{c}_std"),
            F.min(c).alias(f"{c}_min"),
            F.max(c).alias(f"{c}_max"),
        ]
    if exact:
        aggs += [F.percentile_approx(c, _cut_probabilities(), APPROX_ACCURACY).alias(f"{c}_cuts") for c in names]
    else:
        aggs += [F.percentile_approx(c, list(QUARTILES), APPROX_ACCURACY).alias(f"{c}_q") for c in names]
    first = wide.agg(*aggs)

    if not exact:
        rows = first.select(F.inline(F.array(*[
            F.struct(
                F.lit(labels[j]).alias("column"),
                F.col(f"{c}_n").alias("count"),
                F.col(f"{c}_mean").alias("mean"),
                F.col(f"{c}_std").alias("std"),
                F.col(f"{c}_min").alias("min"),
                F.col(f"{c}_q")[0].alias("q25"),
                F.col(f"{c}_q")[1].alias("q50"),
                F.col(f"{c}_q")[2].alias("q75"),
                F.col(f"{c}_max").alias("max"),
            )
            for j, c in enumerate(names)
        ])))
        return rows

    # The first pass yields one row of a few numbers per column. The later
    # passes need its quantiles as constants, and the per-column statistics are
    # returned from these numbers rather than by running the pass again.
    summary = first.first()
    base = df.sparkSession.createDataFrame(
        [
            (j, labels[j], summary[f"{c}_n"], summary[f"{c}_mean"], summary[f"{c}_std"],
             summary[f"{c}_min"], summary[f"{c}_max"])
            for j, c in enumerate(names)
        ],
        "j int, column string, count bigint, mean double, std double, min double, max double",
    )
    quartiles = _exact_quartiles(wide, names, summary)
    return base.join(quartiles, "j", "left").select(
        "column", "count", "mean", "std", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max",
    )


def describe_numeric(df: DataFrame, exact: bool = True, exclude: Sequence[str] = ("row_id",)) -> DataFrame:
    """:func:`describe` of every numeric column except the key columns in ``exclude``."""
    numeric = [
        f.name for f in df.schema.fields
        if f.name not in exclude and f.dataType.typeName() in ("double", "float", "long", "integer", "short", "byte", "decimal")
    ]
    return describe(df, numeric, exact)


# Reference queries in DuckDB SQL over a ``housing`` view.

HOUSING_COLUMNS = (
    "row_id", "longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms",
    "population", "households", "median_income", "median_house_value",
)


def nan_sql(c: str) -> str:
    """DuckDB test for NaN by its text form; comparisons with NaN misbehave when
    DuckDB pushes them into a Parquet scan."""
    return f"(lower(CAST({c} AS VARCHAR)) LIKE '%nan%')"


def _present_sql(c: str) -> str:
    return f"{c} IS NOT NULL" + ("" if c == "row_id" else f" AND NOT {nan_sql(c)}")


COUNT_NON_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {_present_sql(c)}) AS non_null FROM housing"
    for c in HOUSING_COLUMNS
)


def describe_sql(expr: str, label: str, source: str = "housing") -> str:
    v = f"(CASE WHEN NOT {nan_sql(expr)} THEN {expr} END)"
    return (
        f"SELECT '{label}' AS column, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
        f"min({v}) AS min, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
        f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM {source}"
    )


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(describe_sql(c, c) for c in HOUSING_COLUMNS[1:])

SCALE_COLUMN_SQL = (
    "SELECT row_id, longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, "
    "households, median_income, median_house_value / 1000 AS median_house_value FROM housing"
)
