"""Ratio expressions that return null instead of raising on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Return ``numerator / denominator``, rounded to ``scale`` decimal places."""
    return F.round(F.try_divide(numerator, denominator), scale)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``."""
    return F.try_divide(part * 100.0, total)
