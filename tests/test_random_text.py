"""Fuzz tests comparing parsers with Python references on synthetic, mostly malformed text."""

import json
import random
import re
from collections import Counter
from datetime import datetime

from tests import brute_force
from tests.support import assert_rows_equal, make_df, collect_tuples
from voltlake.reviews.cleaning import clean_reviews
from voltlake.sources.files import LANDED_SCHEMA, read_landed
from voltlake.sources.records import accepted, parse_records, rejected


def random_texts(tokens, count, max_tokens):
    rng = random.Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_csv_parsing_matches_reference(spark):
    tokens = ["x", "é", " ", ",", ",", "\n", "\r\n", '"a,b"', '"x""\ny"', '"', ","]
    bodies = ["a,b\n" + text for text in random_texts(tokens, 3_000, 10)]
    rows = [
        (str(i), "feed", "csv", datetime.min, body) for i, body in enumerate(bodies)
    ]
    records = parse_records(make_df(spark, LANDED_SCHEMA, *rows))

    expected_rows, reject_counts = [], Counter()
    for name, *_, body in rows:
        parsed, reject_counts[name] = brute_force.read_csv(body)
        expected_rows += [
            (name, [record["a"] or "", record["b"] or ""]) for record in parsed
        ]
    assert_rows_equal(accepted(records).select("file_name", "texts"), expected_rows)
    assert (
        Counter(
            name for (name,) in collect_tuples(rejected(records).select("file_name"))
        )
        == reject_counts
    )


def test_csv_block_parsing_matches_whole_file_parsing(spark, tmp_path):
    tokens = ["x", "é", ",", ",", "\n", "\r\n", "\r", '"a,b"', '"x""\ny"', '"']
    bodies = ['\n"a\n",b\r\n' + text for text in random_texts(tokens, 30, 300)]
    (tmp_path / "feed").mkdir()
    for i, body in enumerate(bodies):
        (tmp_path / "feed" / f"{i}.csv").write_bytes(body.encode())
    rows = [
        (f"feed/{i}.csv", "feed", "csv", datetime.min, body)
        for i, body in enumerate(bodies)
    ]
    blocks = read_landed(spark, str(tmp_path), block_bytes=16)
    assert blocks.count() > 5 * len(bodies)
    expected_df = parse_records(make_df(spark, LANDED_SCHEMA, *rows)).drop("landed_at")
    assert_rows_equal(
        parse_records(blocks).drop("landed_at"), collect_tuples(expected_df)
    )


def test_model_name_removal_matches_python_regex(spark):
    tokens = ["a", "B", ".", "|", "\\", "😀", "İ", "\n", "(", "$"]
    names = random_texts(tokens, 40, 3)
    texts = random_texts(tokens, 400, 30)
    rows = [(str(i), names[i % len(names)], text) for i, text in enumerate(texts)]
    longest_first = sorted(
        {name.lower() for name in names if name}, key=len, reverse=True
    )
    pattern = re.compile("|".join(map(re.escape, longest_first)))
    expected = [(key, name, pattern.sub("", text.lower())) for key, name, text in rows]
    reviews = make_df(
        spark, "review_id string, vehicle_model string, review_text string", *rows
    )
    assert_rows_equal(clean_reviews(reviews), expected)
    assert_rows_equal(clean_reviews(reviews, max_pattern_names=1), expected)
