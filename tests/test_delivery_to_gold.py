"""End-to-end results for a file delivery match a reference built with Python parsers and DuckDB."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.brute_force import lower_keys, read_csv, read_json, read_jsonl
from tests.support import assert_tables_equal, read_raw_rows, run_sql, collect_tuples
from voltlake.datasets import BRONZE_DATASETS
from voltlake.lake import GOLD, SILVER
from voltlake.models.sql import GOLD_TABLES, SILVER_TABLES
from voltlake.plans.queries import landed_files_to_gold
from voltlake.sources.feeds import FEEDS

TYPE_PARSERS = {
    pa.int64(): (
        r" *([+-]?\d+)(?: *|\.0+)",
        lambda text: pa.scalar(int(text), pa.int64()).as_py(),
    ),
    pa.float64(): (r" *([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?) *", float),
    pa.timestamp("us"): (
        r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)",
        datetime.fromisoformat,
    ),
    pa.string(): (r"(?s)(.*)", str),
}


def parse_records(file: dict) -> list[dict]:
    if file["file_format"] == "json":
        return [
            item
            for item in read_json(file["body"], list) or []
            if isinstance(item, dict)
        ]
    return {"csv": read_csv, "jsonl": read_jsonl}[file["file_format"]](file["body"])[0]


def try_cast_value(value, data_type: pa.DataType):
    pattern, parse = TYPE_PARSERS[data_type]
    if not isinstance(value, str):
        serialized = json.dumps(
            value, ensure_ascii=False, separators=(",", ":"), sort_keys=True
        )
        value = re.sub(r"(?<=\d)\.0(?=[,}])", "", serialized)
    try:
        return (match := re.fullmatch(pattern, value)) and parse(match[1])
    except (ValueError, OverflowError):
        return None


def write_bronze(files: list[dict], folder) -> Counter:
    """Load the files into the folder's empty bronze tables and return cast failure counts by feed."""
    records_by_feed = defaultdict(list)
    cast_failures = Counter()
    for file in files:
        records_by_feed[file["feed"]] += map(lower_keys, parse_records(file))
    for feed, dataset in BRONZE_DATASETS.items():
        schema = pq.read_schema(folder / f"{dataset}.parquet")
        columns = []
        for field in schema:
            source_name = FEEDS[feed].source_names.get(field.name, field.name)
            raw_values = [record.get(source_name) for record in records_by_feed[feed]]
            columns.append(
                [
                    None if raw is None else try_cast_value(raw, field.type)
                    for raw in raw_values
                ]
            )
            cast_failures[feed] += columns[-1].count(None) - raw_values.count(None)
        pq.write_table(pa.table(columns, schema=schema), folder / f"{dataset}.parquet")
    return cast_failures


@pytest.mark.parametrize(
    ("folder", "files"), [("sample", "delivery_files"), ("awkward", "feed_files")]
)
def test_silver_and_gold_tables_match_reference(
    spark, folders, lake, tmp_path, folder, files
):
    awkward.write_empty_tables(Path(folders[folder]), tmp_path)
    delivery = pq.read_table(f"{folders[folder]}/{files}.parquet")
    pq.write_table(delivery, tmp_path / "delivery_files.parquet")
    cast_failures = write_bronze(read_raw_rows(folders[folder], files), tmp_path)

    outcomes = landed_files_to_gold(spark, str(tmp_path), lake.root).collect()
    report = {row.table_name: row for row in outcomes}
    for layer, tables in ((SILVER, SILVER_TABLES), (GOLD, GOLD_TABLES)):
        for name, query in tables.items():
            expected = run_sql(str(tmp_path), query)
            assert_tables_equal(lake.layer(layer)[name].toArrow(), expected)
            assert (report[name].status, report[name].row_count) == (
                "built",
                len(expected),
            )
    assert (
        report["charging_sessions"].unreadable_values
        == cast_failures["charging_sessions"]
        > 0
    )
    if files == "delivery_files":
        assert (
            not lake.layer(GOLD)["enriched_sales"]
            .filter("customer_name IS NOT NULL")
            .isEmpty()
        )


def test_empty_delivery_builds_no_tables(spark, folders):
    assert "built" not in {
        row[2] for row in collect_tuples(landed_files_to_gold(spark, folders["empty"]))
    }
