"""Threshold rules for evaluating metric values."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS = "pass"
WARN = "warn"
FAIL = "fail"
ERROR = "error"


class Rule(NamedTuple):
    """A predicate on a metric value, with its display text for reports."""

    text: str
    holds: Callable[[Column], Column]


def equals(target: float) -> Rule:
    """Require ``value == target``."""
    return Rule(f"= {target}", lambda value: value == target)


def above(threshold: float) -> Rule:
    """Require ``value > threshold``."""
    return Rule(f"> {threshold}", lambda value: value > threshold)


def at_least(threshold: float) -> Rule:
    """Require ``value >= threshold``."""
    return Rule(f">= {threshold}", lambda value: value >= threshold)


def below(threshold: float) -> Rule:
    """Require ``value < threshold``."""
    return Rule(f"< {threshold}", lambda value: value < threshold)


def at_most(threshold: float) -> Rule:
    """Require ``value <= threshold``."""
    return Rule(f"<= {threshold}", lambda value: value <= threshold)


def between(lower: float, upper: float) -> Rule:
    """Require ``lower <= value <= upper``."""
    return Rule(
        f"between {lower} and {upper}", lambda value: value.between(lower, upper)
    )


def evaluate_outcome(value: Column, must: Rule, should: Rule | None = None) -> Column:
    """Return the check outcome for a metric value.

    In order of precedence: 'error' if the value is null, 'fail' if it violates ``must``, 'warn' if
    it violates ``should``, otherwise 'pass'.
    """
    outcome = F.when(value.isNull(), ERROR).when(~must.holds(value), FAIL)
    if should is not None:
        outcome = outcome.when(~should.holds(value), WARN)
    return outcome.otherwise(PASS)
