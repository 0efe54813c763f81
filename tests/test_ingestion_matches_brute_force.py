"""Ingestion results match Python's standard library CSV and JSON parsers."""

import json
from collections import defaultdict

import pytest

from tests.brute_force import lower_keys, parse_feed_files, read_json, infer_type
from tests.support import assert_rows_equal, read_raw_rows, collect_tuples
from voltlake.sources import queries

pytestmark = pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])

CUSTOMER_STRING_COLUMNS = (
    "first_name last_name email phone address city state country loyalty_tier".split()
)


def to_compact_json(value) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), sort_keys=True)


def common_type(types) -> str:
    distinct_types = set(filter(None, types))
    if distinct_types == {"bigint", "double"}:
        return "double"
    return distinct_types.pop() if len(distinct_types) == 1 else "string"


def group_files_by_feed(folder: str) -> dict[str, list]:
    files_by_feed = defaultdict(list)
    for file in parse_feed_files(folder):
        files_by_feed[file.feed].append(file)
    return files_by_feed


@pytest.mark.parametrize("query", [queries.json_arrays_to_jsonl])
def test_jsonl_lines_match_json_array_elements(folders, folder, result):
    expected = {}
    for file in read_raw_rows(folders[folder], "feed_files"):
        elements = (
            read_json(file["body"], list) if file["file_format"] == "json" else None
        )
        for line_no, element in enumerate(elements or [], start=1):
            values = list(element.values()) if isinstance(element, dict) else None
            counts = (
                (None, None) if values is None else (len(values), values.count(None))
            )
            expected[file["file_name"], line_no] = (element, *counts)

    rows = collect_tuples(result)
    assert len(rows) == len(expected)
    assert {row[:2]: (json.loads(row[2]), *row[3:]) for row in rows} == expected
    assert not any("\\u00e9" in row[2] for row in rows)


@pytest.mark.parametrize("query", [queries.discover_feed_schemas])
def test_schema_discovery_reports_field_types_and_counts(folders, folder, result):
    types_by_field = defaultdict(list)
    for file in parse_feed_files(folders[folder]):
        for record in map(lower_keys, file.records):
            for name, value in record.items():
                types_by_field[file.feed, name].append(
                    value is not None and infer_type(value, file.file_format)
                )

    expected = [
        (*field, common_type(types), len(types), sum(map(bool, types)))
        for field, types in types_by_field.items()
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("query", [queries.feed_schema_changes])
def test_detects_schema_drift_from_first_file_per_feed(folders, folder, result):
    def infer_json_types(file):
        types_by_field = defaultdict(set)
        for record in map(lower_keys, file.records):
            for name, value in record.items():
                types_by_field[name] |= {
                    infer_type(value).replace("bigint", "double")
                } - {"null"}
        return types_by_field

    expected = []
    for feed, files in group_files_by_feed(folders[folder]).items():
        files = sorted(
            (f for f in files if f.records), key=lambda f: (f.landed_at, f.file_name)
        )
        for file in files[1:]:
            baseline = infer_json_types(files[0])
            current = infer_json_types(file)
            for name in {*baseline, *current}:
                if name not in baseline:
                    expected.append((feed, file.file_name, name, "added", "propagate"))
                elif name not in current:
                    expected.append((feed, file.file_name, name, "removed", "review"))
                elif (
                    baseline[name]
                    and current[name]
                    and not baseline[name] & current[name]
                ):
                    expected.append((feed, file.file_name, name, "retyped", "review"))
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("query", [queries.rejected_feed_records])
def test_rejected_records_preserve_raw_text(folders, folder, result):
    files = parse_feed_files(folders[folder])
    expected = [
        (file.feed, file.file_name) for file in files for _ in range(file.rejected)
    ]
    assert_rows_equal(result.select(["feed", "file_name"]), expected)
    bodies = {
        file["file_name"]: file["body"]
        for file in read_raw_rows(folders[folder], "feed_files")
    }
    assert all(row["record"] in bodies[row["file_name"]] for row in result.to_pylist())
