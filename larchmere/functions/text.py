"""Display text built on the JVM side: count labels and detection labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_count(c: Column | str) -> Column:
    """Whole number with comma thousands separators and no decimals: ``1,234``."""
    return F.format_number(_col(c), 0)


def detection_label(name: Column | str | None, confidence: Column | str) -> Column:
    """``name:0.87``, or just ``0.87`` when there are no class names.

    ``format_number`` rounds the exact binary value half to even, so 0.625 gives
    ``0.62`` and 0.875 gives ``0.88``. Confidences are below 1,000, so no
    thousands separator appears.
    """
    conf = F.format_number(_col(confidence), 2)
    if name is None:
        return conf
    return F.concat_ws(":", _col(name), conf)
