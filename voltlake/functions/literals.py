"""Convert Python values to Spark literal expressions."""

import json
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: Any, data_type: str) -> Column:
    """Build a literal from nested lists and dicts, sent as one JSON string instead of per value."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small ``mapping``, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), key)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` alone would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def named_column(name: str) -> Column:
    """Reference a column by its exact name, quoting it to allow dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
