"""Column expressions used across worklens; all are native Spark expressions."""

from worklens.functions.dates import is_weekend, iso_date, iso_weekday, month_name, weekday_name
from worklens.functions.keys import composite_key, surrogate_key
from worklens.functions.logs import (
    LOG_PATTERN,
    log_fields,
    log_hour,
    log_match,
    log_timestamp,
    regex_fields,
    timestamp_from,
)
from worklens.functions.parsing import flag_or_false, is_number, parse_date, to_int, to_number, yes_no
from worklens.functions.text import MISSING_TOKENS, clean_text, null_if_missing, strip, title

__all__ = [
    "LOG_PATTERN",
    "MISSING_TOKENS",
    "clean_text",
    "composite_key",
    "flag_or_false",
    "is_number",
    "is_weekend",
    "iso_date",
    "iso_weekday",
    "log_fields",
    "log_hour",
    "log_match",
    "log_timestamp",
    "month_name",
    "null_if_missing",
    "parse_date",
    "regex_fields",
    "strip",
    "surrogate_key",
    "timestamp_from",
    "title",
    "to_int",
    "to_number",
    "weekday_name",
    "yes_no",
]
