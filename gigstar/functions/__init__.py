"""Column expressions shared by the operators: white space, dates and exact sums."""

from gigstar.functions.dates import date_key, is_valid_date_text, parse_date_text
from gigstar.functions.numeric import exact_avg, exact_sum, nan_to_null
from gigstar.functions.text import WHITESPACE, case_key, is_padded, strip_ws

__all__ = [
    "WHITESPACE", "case_key", "date_key", "exact_avg", "exact_sum", "is_padded",
    "is_valid_date_text", "nan_to_null", "parse_date_text", "strip_ws",
]
