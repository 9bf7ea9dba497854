"""Transfer-date parsing and period labels.

Sale records carry their transfer date as free text, mostly ``yyyy-MM-dd 00:00``
but with a time suffix sometimes missing and with junk mixed in. Only the first
ten characters are read, and they must form a strict calendar date; anything
else becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, two-digit month, two-digit day, nothing else.
_STRICT_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

GRAINS = ("year", "month")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_transfer_date(c: Column | str) -> Column:
    """The first 10 characters of ``c`` as a strict ``yyyy-MM-dd`` date, else null.

    The regular expression rejects short fields such as ``2016-3-9`` and leading
    blanks; ``try_to_date`` then rejects impossible days such as ``2018-02-30``.
    """
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(_STRICT_DATE), F.try_to_date(head, "yyyy-MM-dd"))


def period_start(d: Column | str, grain: str) -> Column:
    """First day of the year or month containing date ``d`` (null stays null)."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    return F.trunc(_col(d), grain)


def period_label(d: Column | str, grain: str) -> Column:
    """``yyyy`` for a year, ``MM/yyyy`` for a month; null for a null date."""
    if grain == "year":
        return F.date_format(_col(d), "yyyy")
    if grain == "month":
        return F.date_format(_col(d), "MM/yyyy")
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def month_from_index(i: Column | str, base_year: int = 2008) -> Column:
    """First day of month ``i`` counted from January of ``base_year`` (0 is January)."""
    return F.add_months(F.make_date(F.lit(base_year), F.lit(1), F.lit(1)), _col(i).cast("int"))


# The same strict parse as :func:`parse_transfer_date`, as a SQL expression over a
# ``date_of_transfer`` column. Reference queries in DuckDB SQL embed it.
TRANSFER_DATE_SQL = (
    "(CASE WHEN regexp_full_match(substr(date_of_transfer, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substr(date_of_transfer, 1, 10), '%Y-%m-%d') AS DATE) END)"
)
