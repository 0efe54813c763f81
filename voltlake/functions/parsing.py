"""Strict parsers for numeric, date and timestamp strings.

Spark's casts are too lenient for the feeds: 'NaN', '1d' and '0x1p3' all cast to double, and '2024'
casts to date. Each parser here validates the format first and returns null for invalid input.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

YEAR = r"(?!0000)\d{4}"
DECIMAL_NUMBER = r" *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *"
INTEGER = r" *[+-]?\d++ *"
US_DATE = rf"\d\d?/\d\d?/{YEAR}"
ISO_DATE = rf"{YEAR}-\d\d-\d\d"
ISO_TIME = rf"{ISO_DATE}T\d\d:\d\d:\d\d(?:\.\d+)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with optional sign, fraction, exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(
        is_full_match(text, DECIMAL_NUMBER) & (F.abs(number) < math.inf), number
    )


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with optional sign, ignoring surrounding spaces and leading zeros."""
    return F.when(is_full_match(text, INTEGER), text.try_cast("bigint"))


def parse_us_date(text: Column) -> Column:
    """Parse a valid month/day/year date, with or without leading zeros."""
    # Reordering and casting is faster than a date pattern and independent of session config.
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    year_first = F.concat_ws("-", F.substring_index(text, "/", -1), month_and_day)
    return F.when(is_full_match(text, US_DATE), year_first.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid yyyy-mm-dd date."""
    return F.when(is_full_match(text, ISO_DATE), text.try_cast("date"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp such as 2024-03-05T08:15:00 as ``timestamp_ntz``."""
    return F.when(is_full_match(text, ISO_TIME), text.try_cast("timestamp_ntz"))


def is_unparseable(text: Column, parsed: Column) -> Column:
    """Check whether a non-null string failed to parse."""
    return text.isNotNull() & parsed.isNull()


def fail_on_parse_error(text: Column, parsed: Column, label: str) -> Column:
    """Return ``parsed``, failing the job if a non-null string could not be parsed."""
    error = F.raise_error(F.concat(F.lit(f"Unreadable {label}: '"), text, F.lit("'")))
    return F.coalesce(parsed, F.when(text.isNotNull(), error))
