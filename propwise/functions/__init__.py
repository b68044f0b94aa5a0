"""Column expressions used by the jobs; all are built-in Spark SQL functions."""

from propwise.functions.text import (
    WHITESPACE_CHARS, DECIMAL_PATTERN, strip_ws, parse_decimal, canonical_code,
    category_token, month_date, open_date_key,
)
from propwise.functions.dates import (
    months_since, recency_bucket, shift_month, whole_periods_since, month_literal, add_months_text,
)
