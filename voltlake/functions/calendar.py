"""Truncate timezone-naive timestamps to the start of a calendar unit."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltlake.functions.literals import timestamp_ntz_literal

# Dashboard time grains as ISO 8601 durations, ordered from finest to coarsest.
GRAINS = {
    "PT1S": "second",
    "PT1M": "minute",
    "PT1H": "hour",
    "P1D": "day",
    "P1W": "week",
    "P1M": "month",
    "P3M": "quarter",
    "P1Y": "year",
}

# Fixed-length units are aligned to 0001-01-01, which is a Monday.
UNIT_SECONDS = {
    "second": 1,
    "minute": 60,
    "hour": 3_600,
    "day": 86_400,
    "week": 604_800,
}
FIRST_MONDAY = datetime.min


def truncate_time(time: Column, grain: str) -> Column:
    """Truncate a date or timezone-naive timestamp to ``grain``. Weeks start on Monday.

    Avoids ``date_trunc``, which converts through the session time zone and shifts timestamps that
    fall in a daylight saving time gap.
    """
    if grain not in GRAINS:
        raise ValueError(
            f"Unknown time grain {grain!r}; use one of {', '.join(GRAINS)}"
        )
    unit = GRAINS[grain]
    if unit not in UNIT_SECONDS:
        return F.trunc(time.cast("date"), unit).cast("timestamp_ntz")
    origin = timestamp_ntz_literal(FIRST_MONDAY)
    seconds = seconds_between(origin, time.cast("timestamp_ntz"))
    return origin + (seconds - F.pmod(seconds, UNIT_SECONDS[unit])).cast(
        "interval second"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds between two timezone-naive timestamps, truncated toward zero."""
    return (end - start).cast("bigint")


def format_year_month(date_col: Column) -> Column:
    """Format a date as yyyy-mm."""
    return F.substring(date_col.cast("string"), 1, 7)
