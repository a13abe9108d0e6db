"""Column-level helpers: missing-value tokens, text, dates and numeric rules."""

from orderlens.functions.dates import parse_export_timestamp
from orderlens.functions.missing import NA_TOKENS, null_if_missing
from orderlens.functions.numeric import money_sum, round2_half_even, safe_divide
from orderlens.functions.text import strip_ws, title_case, upper_strip

__all__ = [
    "NA_TOKENS",
    "money_sum",
    "null_if_missing",
    "parse_export_timestamp",
    "round2_half_even",
    "safe_divide",
    "strip_ws",
    "title_case",
    "upper_strip",
]
