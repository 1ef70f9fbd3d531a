"""Column expressions shared by the jobs: cleaning, parsing and labels."""

from tillscope.functions.labels import (
    UNKNOWN_CATEGORY,
    category_label,
    merchant_label,
)
from tillscope.functions.text import clean_text, id_text
from tillscope.functions.time import (
    MONTH_ABBREVIATIONS,
    TIMESTAMP_TEXT_PATTERN,
    clock_hour_label,
    minute_label,
    month_label,
    month_start,
    parse_timestamp_text,
)

__all__ = [
    "MONTH_ABBREVIATIONS",
    "TIMESTAMP_TEXT_PATTERN",
    "UNKNOWN_CATEGORY",
    "category_label",
    "clean_text",
    "clock_hour_label",
    "id_text",
    "merchant_label",
    "minute_label",
    "month_label",
    "month_start",
    "parse_timestamp_text",
]
