"""Tests for the secret scanner against Python's `re`. All credentials are fake test data."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, texts
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    read_raw_rows,
    collect_tuples,
)
from voltlake.llm import queries
from voltlake.llm.automaton import compile_patterns
from voltlake.llm.secret_scan import BASE_RULES, Rule, Scanner, scan_secrets

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 12),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]
FRAGMENTS = "token|SeCret|api_key|apikey|passwd|toKen|=|:| |'|\"|AKIA|ABC1234|0123abcd|é|😀|\n|x"
TEXTS = st.lists(st.sampled_from(FRAGMENTS.split("|")), max_size=40).map("".join)
SCANNER = Scanner(BASE_RULES)


def plain_spans(text: str | None) -> list[dict]:
    matches = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [
        {"kind": kind, "start": start, "end": end} for start, _, kind, end in matches
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_spans_match_backtracking_regex(input_texts):
    assert SCANNER.spans(pa.array(input_texts)).to_pylist() == list(
        map(plain_spans, input_texts)
    )


@pytest.mark.parametrize(
    "text",
    [
        "token=secret = aaaaaaaaaaaaaaaaz",
        "token==abcdefghijk token='abcdefghijk'",
        "é" * 600_000
        + " token"
        + " " * 5_000
        + ": "
        + "0a" * 600_000
        + " AKIA"
        + "Z" * 14,
    ],
    ids=[
        "hidden by a short match",
        "length of the value alone",
        "longer than any lane",
    ],
)
def test_edge_case_spans_match_reference(text):
    assert SCANNER.spans(pa.array(["", text])[1:]).to_pylist() == [plain_spans(text)]


def test_matches_do_not_cross_document_boundaries():
    assert SCANNER.spans(pa.array(["0123456789", "abcdef0123"])).to_pylist() == [[], []]


@settings(max_examples=50, deadline=None)
@given(st.text("abc", min_size=1, max_size=30))
def test_automaton_reports_end_positions_for_each_pattern(text):
    patterns = ["(a|b)*abb", "a{2,3}c?", "(ab|c+)(b*|a)c"]
    automaton = compile_patterns(patterns, anywhere=True)
    positions, match_masks = automaton.scan(np.frombuffer(text.encode(), np.uint8))
    for pattern_index, pattern in enumerate(patterns):
        expected_ends = [
            i for i in range(len(text)) if re.search(f"(?:{pattern})$", text[: i + 1])
        ]
        assert (
            positions[match_masks >> pattern_index & 1 == 1].tolist() == expected_ends
        )


def test_automaton_is_minimal():
    assert len(compile_patterns(["(a|b)*abb|(b|a)*(a|a)bb"]).transitions) == 4 + 1


@pytest.mark.parametrize("pattern", [r"\bkey", r"(a)\1", "a+?", "(?=a)b", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Scanner([Rule("bad", pattern)])


def test_extended_rules_detect_secrets_without_shuffle(spark):
    examples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMadeUp+/==\n-----END RSA PRIVATE KEY-----",
        "web_token": "eyJtYWRl.eyJ1cCB0b2tlbg.bm90LXNpZ25lZA",
        "authorization": "Authorization: Bearer made.up.for.tests",
        "url_password": "db://someone:not-real@",
        "service_token": "ghp_" + "MadeUp" * 5,
    }
    result_df = scan_secrets(
        texts(spark, *(f"é {text} end" for text in examples.values()))
    )
    assert [spans for _, spans in sorted(collect_tuples(result_df))] == [
        [{"kind": kind, "start": 2, "end": 2 + len(text)}]
        for kind, text in examples.items()
    ]
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_scan_preserves_all_rows(spark, rows):
    assert_rows_equal(
        scan_secrets(documents(spark, rows), BASE_RULES), [(row[0], []) for row in rows]
    )


def test_job_matches_python_reference(spark, folders):
    expected = []
    for row in read_raw_rows(folders["sample"], "documents"):
        spans = plain_spans(row["text"])
        serialized = ",".join("{kind}:{start}:{end}".format(**span) for span in spans)
        counts = [
            sum(span["kind"] == kind for span in spans)
            for kind, _, _ in REFERENCE_RULES
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.secret_scan(spark, folders["sample"]), expected)
