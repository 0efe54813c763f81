"""Tests for reading and writing real files. All contents, valid or malformed, are synthetic."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import assert_rows_equal, make_df
from voltlake.plans.ingest import ingest
from voltlake.sources.convert import convert_json_arrays, with_field_counts
from voltlake.sources.feeds import conform_to_schema
from voltlake.sources.files import LANDED_SCHEMA, export_csv, read_csv, read_landed
from voltlake.storage import named_files

LANDED_AT = datetime(2025, 1, 1)


def landed(spark, feed, bodies):
    rows = [
        (name, feed, name.rpartition(".")[2], LANDED_AT, body)
        for name, body in bodies.items()
    ]
    return make_df(spark, LANDED_SCHEMA, *rows)


def test_csv_export_is_sorted_and_round_trips(spark, tmp_path):
    rows = [(3, ' padded, "quoted" '), (2, "two\nlines \\"), (1, None)]
    path = export_csv(
        make_df(spark, "id int, text string", *rows), str(tmp_path), ["id"]
    )
    files = sorted(Path(path).glob("*.csv"))
    ids = [
        row["id"]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert ids == ["1", "2", "3"]
    assert_rows_equal(read_csv(spark, path), rows)


def test_read_landed_returns_file_metadata_and_contents(spark, tmp_path):
    for name, body in {
        "sales/a b+c.csv": "id\n1\n",
        "stations/d.jsonl": "{}\r\n{}",
    }.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(body.encode())
    assert_rows_equal(
        read_landed(spark, str(tmp_path)).drop("landed_at"),
        [
            ("sales/a b+c.csv", "sales", "csv", "id\n1\n"),
            ("stations/d.jsonl", "stations", "jsonl", "{}\r\n"),
            ("stations/d.jsonl", "stations", "jsonl", "{}\n"),
        ],
    )


def test_conversion_reports_skipped_files_and_overwrites_output(spark, tmp_path):
    convert_json_arrays(landed(spark, "stations", {"a.json": "[0]"}), str(tmp_path))
    bodies = {
        "a.json": '[2, {"é": null}]',
        "none.json": "[]",
        "cut.json": "[1,",
        "object.json": "{}",
    }
    files = landed(spark, "stations", bodies)
    conversion = convert_json_arrays(files, str(tmp_path), ["a.json", "lost.json"])
    written = sorted(
        (file.name, file.read_text()) for file in tmp_path.rglob("*.jsonl")
    )
    assert written == [("a.jsonl", '2\n{"é":null}\n'), ("none.jsonl", "")]
    assert_rows_equal(
        conversion.lines(), [("a.json", 1, "2"), ("a.json", 2, '{"é":null}')]
    )
    assert_rows_equal(
        conversion.skipped(),
        [
            ("cut.json", "malformed JSON"),
            ("object.json", "not an array"),
            ("lost.json", "missing"),
        ],
    )


def test_conversion_preserves_numbers_and_duplicate_keys_regardless_of_config(
    spark, tmp_path
):
    elements = ["1" * 43, "1e400", "0.10", '{"a":1,"a":null}', '"\\\\u00e9\\n"']
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    files = landed(
        strict_session, "stations", {"a.json": f"[ {' , '.join(elements)} ]"}
    )
    lines = with_field_counts(convert_json_arrays(files, str(tmp_path)).lines())
    expected = [(text, 1 if text[0] == "{" else None) for text in elements]
    assert_rows_equal(lines.select("line", "field_count"), expected)


def test_array_exceeding_variant_size_limit_is_fully_converted(spark, tmp_path):
    element = '{"text":"' + "x" * 100_000 + '"}'
    (tmp_path / "landing" / "stations").mkdir(parents=True)
    (tmp_path / "landing" / "stations" / "a.json").write_text(
        f"[{','.join([element] * 1400)}]"
    )
    files = read_landed(spark, str(tmp_path / "landing"))
    conversion = convert_json_arrays(files, str(tmp_path / "converted"))
    (output,) = Path(conversion.folder).iterdir()
    assert output.stat().st_size == 1400 * (len(element) + 1) > 128 * 1024**2


def test_ingest_rejects_file_that_fails_conversion(spark, lake):
    files = landed(
        spark, "stations", {"a.json": '[{"id": 1}]', "cut.json": '[{"id": 2}, {'}
    )
    result = ingest(lake, files, convert=True)
    assert_rows_equal(
        result.rejects, [("stations", "cut.json", None, "malformed JSON")]
    )


def test_conversion_works_on_filesystem_unsupported_by_arrow(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(named_files, "ARROW_SCHEMES", {})
    files = landed(
        spark, "stations", {"a/b=1.json": "[2, 1]", "none.json": "[]", "cut.json": "["}
    )
    lines = convert_json_arrays(files, str(tmp_path)).lines()
    assert_rows_equal(lines, [("a/b=1.json", 1, "2"), ("a/b=1.json", 2, "1")])
    assert convert_json_arrays(files.limit(0), str(tmp_path)).lines().isEmpty()


def test_inferred_columns_are_conformed_to_feed_schema(spark):
    synced_df = make_df(
        spark,
        "ID double, Year string, model_name bigint, extra int",
        (1.0, "2020", 3, 0),
        (1.5, "soon", None, 0),
    )
    conformed_df = conform_to_schema(synced_df, "vehicles").select(
        "id", "model_year", "model_name", "color"
    )
    assert_rows_equal(conformed_df, [(1, 2020, "3", None), (None, None, None, None)])
