"""Tests for column expressions. The malformed strings are synthetic test data."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_tuples
from voltlake.functions import parsing
from voltlake.functions.calendar import GRAINS, seconds_between, truncate_time
from voltlake.functions.literals import timestamp_ntz_literal, lookup
from voltlake.functions.numeric import safe_ratio
from voltlake.functions.text import build_alternation_regex, concat_distinct, words


def apply_column_function(spark, function, inputs, data_type="string"):
    df = make_df(spark, f"x {data_type}", *((value,) for value in inputs))
    return dict(collect_tuples(df.select("x", function(F.col("x")).alias("y"))))


@pytest.mark.parametrize(
    ("parser", "readable", "unreadable"),
    [
        (
            parsing.parse_decimal,
            {" -1.5 ": -1.5, "+.5": 0.5, "5.": 5.0, "1E2": 100.0},
            ["", "NaN", "Infinity", "1e999", "$1", "1d", "1\n", "\t1", "1,5"],
        ),
        (
            parsing.parse_integer,
            {" +007 ": 7, "-1": -1},
            ["1.0", "1e2", str(2**63), "1\n", ""],
        ),
        (
            parsing.parse_us_date,
            {"01/05/2023": date(2023, 1, 5), "1/5/2023": date(2023, 1, 5)},
            ["02/30/2023", "1/5/23", "001/5/2023", "2023-01-05", "1/1/0000", "x", ""],
        ),
        (
            parsing.parse_iso_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024", "2024-1-5", "2024-01-05 ", "2024-01-05T00:00:00"],
        ),
        (
            parsing.parse_iso_time,
            {"2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30)},
            ["2024-03-10", "2024-03-10T02:30:00Z", "2024-03-10T25:00:00"],
        ),
    ],
)
def test_parsers_accept_only_expected_format(spark, parser, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, None])
    assert apply_column_function(spark, parser, expected) == expected


def test_truncate_time_ignores_dst_gap(spark):
    timestamp = timestamp_ntz_literal(datetime(2024, 3, 10, 2, 30, 15, 999_999))
    truncated_df = spark.range(1).select(
        *(truncate_time(timestamp, grain).alias(grain) for grain in GRAINS)
    )
    assert [start.isoformat() for start in collect_tuples(truncated_df)[0]] == [
        "2024-03-10T02:30:15",
        "2024-03-10T02:30:00",
        "2024-03-10T02:00:00",
        "2024-03-10T00:00:00",
        "2024-03-04T00:00:00",
        "2024-03-01T00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01T00:00:00",
    ]
    with pytest.raises(ValueError, match="P2D"):
        truncate_time(timestamp, "P2D")


def test_seconds_between_truncates_toward_zero(spark):
    noon = timestamp_ntz_literal(datetime(2024, 3, 10, 12))
    expected = {
        datetime(2024, 3, 10, 11, 59, 58, 500_000): 1,
        datetime(2024, 3, 10, 12, 0, 1, 500_000): -1,
        datetime(2024, 3, 10): 12 * 3600,
    }
    assert (
        apply_column_function(
            spark, lambda x: seconds_between(x, noon), expected, "timestamp_ntz"
        )
        == expected
    )


def test_tokenization_keeps_only_inner_apostrophes(spark):
    expected = {
        "'it's' naïve--a2b o''x": ["it's", "naïve", "a", "b", "o", "x"],
        "42": [],
    }
    assert apply_column_function(spark, words, expected) == expected


def test_alternation_regex_escapes_terms_and_prefers_longest_match(spark):
    pattern = build_alternation_regex(F.lit(["a", "a+", "(.)", "\\e"]))
    expected = {"a+a": "", "(x)(.)": "(x)", "\\e\\": "\\"}
    assert (
        apply_column_function(
            spark, lambda text: F.regexp_replace(text, pattern, ""), expected
        )
        == expected
    )


def test_concat_distinct_returns_null_only_for_all_null_group(spark):
    df = make_df(
        spark, "g int, x string", (1, "b"), (1, "B"), (1, "b"), (2, None), (3, "")
    )
    aggregated_df = df.groupBy("g").agg(concat_distinct(F.col("x")))
    assert dict(collect_tuples(aggregated_df)) == {1: "B, b", 2: None, 3: ""}


def test_safe_ratio_and_lookup_return_null_instead_of_raising(spark):
    assert apply_column_function(
        spark, lambda x: safe_ratio(F.lit(1), x), [0, 3], "int"
    ) == {0: None, 3: 0.33}
    assert apply_column_function(spark, lambda x: lookup(x, {"a": 1}), ["a", "b"]) == {
        "a": 1,
        "b": None,
    }
