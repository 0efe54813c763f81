"""Tests for data quality checks, monitors and quarantine. All customer records are synthetic."""

from datetime import datetime, timedelta

import pytest

from tests.support import assert_rows_equal, make_df, collect_tuples
from voltlake.catalog import LazyTables
from voltlake.quality import metrics, monitors, queries, rules
from voltlake.quality.checks import Check, scan, count_outcomes
from voltlake.quality.quarantine import split_invalid_rows
from voltlake.quality.suites import EQUALS_ZERO

NOW = datetime(2025, 1, 1)


@pytest.fixture
def customers(spark):
    return make_df(
        spark,
        "id int, email string, city string",
        (1, "ada@x.example", "Arn"),
        (1, "bo@x.example", "Arn"),
        (2, "no-at-sign.example", "arn"),
        (3, "", "arn"),
        (None, None, None),
        (None, "cy@x.example", ""),
    )


def test_metrics_return_expected_values(spark, customers):
    expected = [
        (metrics.row_count(), 6),
        (metrics.null_count("email"), 1),
        (metrics.missing_count("email"), 2),
        (metrics.missing_count("id"), 2),
        (metrics.missing_percent("city"), 100 / 3),
        (metrics.malformed_count("email", metrics.EMAIL_PATTERN), 1),
        (metrics.disallowed_count("city", ["Arn"]), 2),
        (metrics.disallowed_percent("city", ["Arn"]), 100 / 3),
        (metrics.unlisted_values("city", ["Arn"]), 2),
        (metrics.duplicate_count("id"), 1),
        (metrics.duplicate_percent("id", "city"), 100 / 6),
        (metrics.orphan_count("id", "accounts", "id"), 3),
        (metrics.minimum("id"), 1),
        (metrics.maximum("id"), 3),
        (metrics.average("id"), 1.75),
        (metrics.deviation("id"), (2.75 / 3) ** 0.5),
        (metrics.absent_columns("ID", "phone"), 1),
        (metrics.failed_rows("id > 1"), 2),
    ]
    tables = {"customers": customers, "accounts": spark.range(3, 5)}
    scan_result = scan(
        spark,
        tables,
        [Check("customers", metric, EQUALS_ZERO) for metric, _ in expected],
    )
    assert [r.value for r in scan_result.results] == pytest.approx(
        [value for _, value in expected]
    )


def test_outcomes_at_threshold_boundaries(spark, customers):
    expected = [
        (rules.equals(6), None, "pass"),
        (rules.above(6), None, "fail"),
        (rules.below(6), None, "fail"),
        (rules.between(6, 6), rules.at_least(6), "pass"),
        (rules.at_most(6), rules.at_most(5), "warn"),
        (rules.at_most(5), rules.at_most(4), "fail"),
    ]
    checks = [
        Check("t", metrics.row_count(), fail_rule, warn_rule)
        for fail_rule, warn_rule, _ in expected
    ]
    scan_result = scan(spark, {"t": customers}, checks)
    assert [result.outcome for result in scan_result.results] == [
        row[-1] for row in expected
    ]
    assert collect_tuples(count_outcomes(scan_result.to_frame())) == [
        (2, 1, 3, 0, False)
    ]


def test_check_error_does_not_block_other_checks(spark, customers, tmp_path):
    (tmp_path / "part.parquet").write_text("made-up bytes that are no Parquet")
    corrupt_df = spark.read.schema("id int").parquet(str(tmp_path))
    tables = LazyTables(
        ["good", "corrupt"], {"good": customers, "corrupt": corrupt_df}.get
    )
    checks = [
        Check("good", metrics.minimum("absent"), EQUALS_ZERO),
        Check("good", metrics.average("email"), EQUALS_ZERO),
        Check("good", metrics.failed_rows("not even SQL ("), EQUALS_ZERO),
        Check("absent", metrics.row_count(), EQUALS_ZERO),
        Check("corrupt", metrics.row_count(), EQUALS_ZERO),
        Check("good", metrics.row_count(), rules.above(0)),
    ]
    *error_results, passing_result = scan(spark, tables, checks).results
    assert all(result.outcome == "error" and result.error for result in error_results)
    assert (passing_result.value, passing_result.outcome) == (6, "pass")


@pytest.mark.parametrize(
    ("seconds", "outcome"),
    [(43_200, "pass"), (43_201, "warn"), (86_400, "warn"), (86_401, "fail")],
)
def test_freshness_thresholds(spark, seconds, outcome):
    df = make_df(
        spark, "at timestamp_ntz", (NOW - timedelta(seconds=seconds),), (None,)
    )
    assert collect_tuples(monitors.freshness(df, "at", NOW).drop("newest")) == [
        (seconds, outcome)
    ]
    check = Check("t", metrics.age_seconds("at", NOW), **monitors.FRESHNESS_THRESHOLDS)
    assert scan(spark, {"t": df}, [check]).results[0].outcome == outcome


def test_volume_change_after_zero_variance_baseline_fails(spark):
    schema = "table_name string, branch string, loaded_at timestamp_ntz, load_id int, row_count int"
    row_counts = [10, 10, 10, 14, 16, 12]
    loads_df = make_df(
        spark, schema, *(("t", "main", NOW, *load) for load in enumerate(row_counts))
    )
    load_results = (
        monitors.detect_volume_anomalies(loads_df).orderBy("load_id").collect()
    )
    assert [load.outcome for load in load_results] == [
        "pass",
        "pass",
        "pass",
        "fail",
        "warn",
        "pass",
    ]

    check = Check(
        "loads", monitors.latest_volume_deviations(), **monitors.VOLUME_THRESHOLDS
    )
    (fourth_load_result,) = scan(
        spark, {"loads": loads_df.filter("load_id < 4")}, [check]
    ).results
    assert (fourth_load_result.value, fourth_load_result.outcome) == (None, "fail")


def test_quarantined_row_appears_once_with_all_reasons(customers):
    valid_df, quarantined_df = split_invalid_rows(
        customers.union(customers.filter("id = 3")), "customers"
    )
    assert_rows_equal(valid_df, [(None, "cy@x.example", "")])
    assert_rows_equal(
        quarantined_df.select("id", "reasons"),
        [
            *[(1, ["repeated id"])] * 2,
            (2, ["invalid email"]),
            *[(3, ["missing email", "repeated id"])] * 2,
            (None, ["missing email"]),
        ],
    )


@pytest.mark.parametrize("job", [queries.orphan_sales, queries.short_five_star_reviews])
def test_failed_row_count_is_saved_to_check_results(spark, folders, lake, job):
    failed_count = job(spark, folders["awkward"], lake.root).count()
    assert collect_tuples(lake.check_results().select("value", "outcome")) == [
        (failed_count, "fail")
    ]
