"""Column expressions: numbers, dates, text and display labels. All run inside Spark's code generation."""

from tariffwise.functions.dates import calendar_year, month_start, parse_date, sheet_date, through_year
from tariffwise.functions.labels import money_label, range_label
from tariffwise.functions.numbers import (
    cost_variance,
    nan_to_null,
    plain_decimal,
    safe_ratio,
    scale_units,
    to_number,
    whole_number,
)
from tariffwise.functions.text import (
    clean_text,
    default_value,
    leading_rate,
    map_values,
    normalize_name,
    starts_with_any,
)

__all__ = [
    "calendar_year",
    "clean_text",
    "cost_variance",
    "default_value",
    "leading_rate",
    "map_values",
    "money_label",
    "month_start",
    "nan_to_null",
    "normalize_name",
    "parse_date",
    "plain_decimal",
    "range_label",
    "safe_ratio",
    "scale_units",
    "sheet_date",
    "starts_with_any",
    "through_year",
    "to_number",
    "whole_number",
]
