"""Scalar ``Column -> Column`` expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Dates and times are computed from epoch values so that the
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weather code names of the staging model; every other code, null included, is "Unknown".
WEATHER_CODES: dict[int, str] = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    61: "Rain",
    71: "Snow",
    80: "Rain showers",
    95: "Thunderstorm",
}

# Unicode White_Space code points, written as a regex character class.
WHITESPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_MICROS_PER_DAY = 86_400_000_000


def weather_description(code: Column, names: dict[int, str] | None = None) -> Column:
    """Text description of a weather code."""
    names = WEATHER_CODES if names is None else names
    expr = None
    for value, text in names.items():
        expr = (F.when(code == value, F.lit(text)) if expr is None else expr.when(code == value, F.lit(text)))
    return expr.otherwise(F.lit("Unknown")) if expr is not None else F.lit("Unknown")


def trim_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, no-break spaces...)."""
    return F.regexp_replace(text, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def nullif_empty(text: Column) -> Column:
    """Null when the text is exactly empty."""
    return F.nullif(text, F.lit(""))


def fail_if(condition: Column, value: Column, message: str) -> Column:
    """``value``, but raise an error for any row where ``condition`` holds."""
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(value)


def strict_date(text: Column, fmt: str = "yyyy-MM-dd", what: str = "date") -> Column:
    """Parse text as a date; text that is not a valid date fails the job, null stays null."""
    parsed = F.try_to_timestamp(text, F.lit(fmt)).cast("date")
    return fail_if(text.isNotNull() & parsed.isNull(), parsed, f"invalid {what} text")


def parse_month(text: Column) -> Column:
    """``yyyy-MM`` text as the first day of that month; invalid text fails the job."""
    return strict_date(text, "yyyy-MM", "month")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def parse_utc_timestamp(text: Column) -> Column:
    """ISO-8601 text as a timestamp; text without an offset is read as UTC.

    ``2026-01-01T05:00`` and ``2026-01-01T05:00:00Z`` are both accepted.
    Unparsable text gives null.
    """
    minutes_only = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$")
    seconds = F.when(minutes_only, F.concat(text, F.lit(":00"))).otherwise(text)
    has_zone = seconds.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
    with_zone = F.when(has_zone, seconds).otherwise(F.concat(seconds, F.lit("Z")))
    return with_zone.try_cast("timestamp")


def ascii_integer(text: Column) -> Column:
    """Integer value of text made only of ASCII digits ('007' is 7), else null."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def first_or(arr: Column, default: Column) -> Column:
    """First element of an array, or ``default`` when the array is null or empty."""
    return F.when(F.coalesce(F.size(arr), F.lit(0)) > 0, F.get(arr, 0)).otherwise(default)


def bound_text(value: float) -> str:
    """A bound as the quality messages print it: always with a decimal point."""
    return str(float(value))


def name_based_id(*parts: Column) -> Column:
    """A stable, UUID-shaped id derived from the given columns (MD5 based)."""
    h = F.md5(F.concat_ws("\u001f", *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )
