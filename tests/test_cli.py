"""End-to-end CLI tests, from ingesting landing files to exporting segments."""

import csv
from pathlib import Path

import pytest

from tests.support import read_raw_rows
from voltlake.cli import main
from voltlake.lake import GOLD, RESULTS, SILVER

# The sample files have no matching foreign keys, but the gold quality gate requires a customer
# with a sale and a station with a charging session. These synthetic records provide both.
LINKED_FILES = {
    "customers/linked.csv": "id,email\n0,buyer@x.example\n",
    "sales/linked.csv": "id,customer_id,sale_price\n0,0,50000\n",
    "stations/linked.jsonl": '{"id": 0, "city": "Arn"}',
    "charging_sessions/linked.jsonl": (
        '{"id": 0, "station_id": 0, "energy_consumed_kWh": 5, "start_time": "2024-03-05T08:15:00"}'
    ),
}


@pytest.fixture
def run(spark, lake, capsys):
    def run_command(command, *args):
        capsys.readouterr()
        return main([command, "--lake", lake.root, *map(str, args)], spark)

    return run_command


def read_export(folder):
    files = sorted(Path(folder).glob("*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_pipeline_from_ingestion_to_segment_export(
    run, folders, lake, tmp_path, capsys
):
    landing_dir = tmp_path / "landing"
    for file in read_raw_rows(folders["tiny"], "feed_files"):
        (landing_dir / file["feed"]).mkdir(parents=True, exist_ok=True)
        (landing_dir / file["feed"] / file["file_name"]).write_bytes(
            file["body"].encode()
        )
    for name, content in LINKED_FILES.items():
        (landing_dir / name).write_text(content)

    assert (
        run("convert", "--source", landing_dir, "--expect", "stations/lost.json") == 0
    )
    assert "missing" in capsys.readouterr().out
    assert run("sync", "--source", landing_dir) == 0
    assert run("loads", "sales") == 0
    assert "full sync" in capsys.readouterr().out

    assert run("refresh", "--gated") == 1
    assert not lake.layer(GOLD)
    assert lake.layer(SILVER)["sales"].count() == lake.bronze.tables()["sales"].count()
    assert run("refresh", "--gated", "--quarantine") == 0
    assert run("check", "--layers", "gold") == 0

    assert run("sql", "SELECT count(*) FROM station_performance") == 0
    assert run("sql", "SELECT nothing FROM enriched_sales") == 1
    assert run("dashboard", "--select", "health_status", "Healthy") == 0
    assert "Needs Attention" not in capsys.readouterr().out

    assert run("dashboard", "--over-time") == 0
    assert "P1D" in capsys.readouterr().out
    assert (
        run(
            "check-sql",
            "refund",
            "SELECT * FROM gold_enriched_sales WHERE sale_price < 0",
        )
        == 0
    )
    assert run("check-sql", "any", "FROM sales", "--key", "id") == 1
    assert "|fail " in capsys.readouterr().out

    assert run("describe") == 0
    assert "preferred_models" in capsys.readouterr().out
    assert run("reviews", "--lexicon", f"{folders['tiny']}/review_lexicon.parquet") == 0
    assert "positive" in capsys.readouterr().out

    assert run("refresh", "--layers", "silver", "--source", folders["tiny"]) == 0
    assert run("segment", "--k", "3") == 0
    customers, summary = map(read_export, capsys.readouterr().out.split())
    sort_keys = [
        (int(row["segment_priority"]), -float(row["monetary"])) for row in customers
    ]
    revenue_shares = [float(row["revenue_contribution_pct"]) for row in summary]
    assert sort_keys == sorted(sort_keys)
    assert len(revenue_shares) == 3 and revenue_shares == sorted(
        revenue_shares, reverse=True
    )
    assert sum(int(row["customer_count"]) for row in summary) == len(customers)

    assert run("segment", "--warm-start") == 0
    assert read_export(capsys.readouterr().out.split()[0]) == customers


def test_load_compare_restore_and_promote(run, lake, tmp_path, capsys):
    def write_sales_file(dir_name, price):
        (tmp_path / dir_name / "sales").mkdir(parents=True)
        (tmp_path / dir_name / "sales" / "a.csv").write_text(
            f"id,customer_id,sale_price\n1,1,{price}"
        )
        return tmp_path / dir_name

    def get_price_on_main():
        return lake.bronze.tables()["sales"].first().sale_price

    assert (
        run(
            "load",
            "sales",
            "--format",
            "csv",
            "--source",
            write_sales_file("first", 10) / "sales",
        )
        == 0
    )
    assert run("sync", "--source", write_sales_file("second", 20)) == 0
    assert run("compare", "sales", 1, 3) == 0
    assert "sale_price" in capsys.readouterr().out
    assert (run("restore", "sales", 1), get_price_on_main()) == (0, 10)
    assert (
        run("sync", "--source", write_sales_file("third", -30), "--branch", "dev") == 0
    )
    assert (run("promote", "sales", "dev"), get_price_on_main()) == (1, 10)


def test_streamed_table_can_be_queried(run, tmp_path, capsys):
    (tmp_path / "charging_sessions").mkdir()
    (tmp_path / "charging_sessions" / "a.jsonl").write_text('{"id": 4711}')
    assert run("stream", "session_files", "--source", tmp_path) == 0
    assert run("sql", "SELECT id FROM session_files", "--layer", "streamed") == 0
    assert "4711" in capsys.readouterr().out


def test_named_job_writes_to_lake(run, folders, lake):
    assert run("job", "silver_vehicles", "--source", folders["tiny"]) == 0
    assert run("job", "vehicles_by_year", "--source", folders["tiny"]) == 0
    assert list(lake.layer(SILVER)) == ["vehicles"]
    assert list(lake.layer(RESULTS)) == ["silver_vehicles", "vehicles_by_year"]
