"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from settlestar.functions.money import exact_bps, money_sum, percent_text
from settlestar.functions.text import is_absent, present_or_null, trim_spaces

__all__ = [
    "exact_bps",
    "money_sum",
    "percent_text",
    "is_absent",
    "present_or_null",
    "trim_spaces",
]
