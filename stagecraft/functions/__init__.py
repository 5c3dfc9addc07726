"""Column -> Column functions: parsing, cleaning, dates and arrays."""

from .arrays import array_text, bracketed_text, first_element, pluck, spread
from .dates import (
    MONTHS_PT,
    QUARTERS_PT,
    WEEKDAYS_PT,
    as_date,
    date_key,
    iso_date_prefix,
    month_name,
    parse_date,
    parse_timestamp,
    quarter_name,
    weekday_name,
)
from .text import (
    char_length,
    is_blank,
    parse_count,
    parse_decimal,
    parse_whole,
    split_item,
    strip_chars,
    strip_space,
    zero_pad,
)

__all__ = [
    "array_text", "bracketed_text", "first_element", "pluck", "spread",
    "MONTHS_PT", "QUARTERS_PT", "WEEKDAYS_PT", "as_date", "date_key", "iso_date_prefix",
    "month_name", "parse_date", "parse_timestamp", "quarter_name", "weekday_name",
    "char_length", "is_blank", "parse_count", "parse_decimal", "parse_whole", "split_item",
    "strip_chars", "strip_space", "zero_pad",
]
