"""Column functions: pure expressions that stay inside whole-stage codegen."""

from larchmere.functions.dates import (
    month_from_index,
    parse_transfer_date,
    period_label,
    period_start,
)
from larchmere.functions.text import detection_label, format_count

__all__ = [
    "detection_label",
    "format_count",
    "month_from_index",
    "parse_transfer_date",
    "period_label",
    "period_start",
]
