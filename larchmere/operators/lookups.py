"""Dimension lookups that must not lose rows, and the nearest entries of names that
a lookup lacks.

A leaderboard row without a colour, or a detection without a class name, is an
error rather than a silently dropped row: the lookup is a left join, and a row
that finds nothing fails the job whichever columns are then used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_required(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    attribute: str,
    what: str,
) -> DataFrame:
    """Left-joins ``dim`` on ``on`` and fails the job when a row finds no
    ``attribute`` (a null key never matches). ``dim`` keys must be unique and its
    attribute non-null."""
    keys = list(on)
    found = "__found"
    right = dim.select(*keys, F.col(attribute), F.lit(True).alias(found))
    joined = df.join(right, keys, "left")
    key_text = F.concat_ws(", ", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
    # As a condition, the check stays in the plan when no column of ``dim`` is used.
    missing = F.raise_error(F.concat(F.lit(f"no {what} for key: "), key_text)).cast("boolean")
    return joined.where(F.when(F.col(found).isNull(), missing).otherwise(F.lit(True))).drop(found)


def join_district_attributes(df: DataFrame, dim: DataFrame, attribute: str = "color") -> DataFrame:
    """Attaches a per-district attribute (a colour) by exact district name.

    Names are not normalised: ``MARLOWE`` and ``CITY OF MARLOWE`` are separate
    keys. A district missing from ``dim``, or a null district, fails the job.
    """
    return join_required(df, dim, ["district"], attribute, "district " + attribute)


def _pieces(name: Column, edits: int) -> Column:
    """``name`` cut into ``edits`` + 1 pieces, of which that many edits leave one whole."""
    def cut(i: Column) -> Column:
        return F.floor(i * F.length(name) / (edits + 1)).cast("int")

    pieces = F.transform(F.sequence(F.lit(0), F.lit(edits)), lambda i: F.substr(name, cut(i) + 1, cut(i + 1) - cut(i)))
    return F.array_distinct(pieces)


def _parts(name: Column, edits: int) -> Column:
    """The parts of ``name`` as long as a piece of a name within ``edits`` can be."""
    length = F.length(name)
    shortest = F.greatest(F.lit(0), F.floor((length - edits) / (edits + 1)).cast("int"))
    longest = F.floor((length + 2 * edits) / (edits + 1)).cast("int")
    parts = F.transform(F.sequence(shortest, longest), lambda size: F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), length - size + 1)), lambda start: F.substr(name, start, size)))
    return F.array_distinct(F.flatten(parts))


def nearest_names(names: DataFrame, dim: DataFrame, name: str, attribute: str) -> DataFrame:
    """For each distinct, non-null ``name`` of ``names``, the ``dim`` names at the
    smallest edit distance: ``name, suggestion, distance, attribute``.

    The distance counts code points inserted, deleted or replaced. Names are
    compared only if they share a piece that the edits allowed would leave whole.
    Those that find nothing go on with about twice the edits, so each finds its
    nearest, and only names unlike all others are compared with many. Names that
    tie give one row each; an empty ``dim`` gives none.
    """
    entries = dim.where(F.col(name).isNotNull()).select(F.col(name).alias("suggestion"), attribute)
    left = names.where(F.col(name).isNotNull()).select(name).distinct().checkpoint()
    found, edits = [], 1
    known = not entries.isEmpty()
    while not found or known and not left.isEmpty():
        pairs = left.withColumn("_piece", F.explode(_parts(F.col(name), edits))).join(
            entries.withColumn("_piece", F.explode(_pieces(F.col("suggestion"), edits))), "_piece")
        near = pairs.where(F.abs(F.length(name) - F.length("suggestion")) <= edits).select(
            name, "suggestion", F.levenshtein(name, "suggestion").alias("distance"), attribute)
        ranked = near.where(F.col("distance") <= edits).distinct().withColumn(
            "_rank", F.rank().over(Window.partitionBy(name).orderBy("distance")))
        found.append(ranked.where("_rank = 1").drop("_rank").checkpoint())
        left = left.join(found[-1], name, "left_anti").checkpoint()
        edits = 2 * edits + 1
    return reduce(DataFrame.unionByName, found)


# Every missing district against every lookup name.
DISTRICT_COLOR_SUGGESTIONS_SQL = """
SELECT g.district, c.district AS suggestion, levenshtein(g.district, c.district)::INT AS distance, c.color
FROM (SELECT DISTINCT district FROM price_paid
      WHERE district IS NOT NULL AND district NOT IN (SELECT district FROM district_colors)) g, district_colors c
QUALIFY rank() OVER (PARTITION BY g.district ORDER BY levenshtein(g.district, c.district)) = 1
"""
