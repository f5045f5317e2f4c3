"""Column expressions: every rule is a built-in Spark expression, so it runs
inside whole-stage codegen and never crosses into Python."""

from pedalcast.functions.columns import (
    day_of,
    duration_of,
    duration_text,
    is_blank,
    is_decimal_number,
    not_blank,
    or_empty,
    split_csv_line,
    utc_date,
)

__all__ = [
    "day_of",
    "duration_of",
    "duration_text",
    "is_blank",
    "is_decimal_number",
    "not_blank",
    "or_empty",
    "split_csv_line",
    "utc_date",
]
