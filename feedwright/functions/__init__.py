"""Column-level helpers used by the decoders, staging models and marts."""

from feedwright.functions.columns import (
    ascii_integer,
    bound_text,
    fail_if,
    first_or,
    month_start,
    name_based_id,
    nullif_empty,
    parse_month,
    parse_utc_timestamp,
    strict_date,
    trim_unicode,
    utc_date,
    weather_description,
)

__all__ = [
    "ascii_integer", "bound_text", "fail_if", "first_or", "month_start", "name_based_id", "nullif_empty",
    "parse_month", "parse_utc_timestamp", "strict_date", "trim_unicode", "utc_date", "weather_description",
]
