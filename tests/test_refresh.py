"""Tests for quality gates, failure handling and resuming of layer refreshes."""

from collections import ChainMap

import pytest
from pyspark.sql import functions as F

from tests.support import collect_tuples
from voltlake.datasets import Datasets
from voltlake.lake import GOLD, QUARANTINE, SILVER
from voltlake.plans.refresh import MODELS, RefreshPlan, check_layers, refresh, resume
from voltlake.storage.journal import utc_now

SALES_DEPENDENTS = {
    "customer_lifetime_value",
    "customer_segmentation",
    "enriched_sales",
    "vehicle_usage",
}


@pytest.fixture
def bronze(spark, folders):
    return Datasets(spark, folders["awkward"]).bronze


def get_current_parts(lake, layer):
    return {name: lake.table(layer, name).current_parts() for name in MODELS[layer]}


def get_tables_with_status(run, status):
    return {
        outcome.table_name
        for outcome in run.outcomes.values()
        if outcome.status == status
    }


def stage_statuses(run):
    stages = (
        run.journal("run_stages")
        .filter(F.col("attempt") == run.attempt)
        .orderBy("stage_no")
    )
    return [stage.status for stage in stages.collect()]


def inject_sales_failure(bronze):
    sales = bronze["sales"].filter(
        F.assert_true(~F.col("id").eqNullSafe(9001)).isNull()
    )
    return ChainMap({"sales": sales}, bronze)


def test_resume_builds_only_missing_tables(lake, bronze, folders):
    first_run = refresh(
        lake, RefreshPlan(source=folders["awkward"]), inject_sales_failure(bronze)
    )
    assert not first_run.succeeded
    assert get_tables_with_status(first_run, "failed") == {"sales"}
    assert get_tables_with_status(first_run, "skipped") == SALES_DEPENDENTS
    assert not lake.table(SILVER, "sales").exists()
    with pytest.raises(RuntimeError, match="sales"):
        first_run.require_tables()

    before = get_current_parts(lake, SILVER) | get_current_parts(lake, GOLD)
    resumed_run = resume(lake, first_run.run_id)
    after = get_current_parts(lake, SILVER) | get_current_parts(lake, GOLD)
    assert resumed_run.succeeded
    rewritten = {name for name in after if after[name] != before[name]}
    assert (
        rewritten
        == get_tables_with_status(resumed_run, "built")
        == {"sales", *SALES_DEPENDENTS}
    )
    assert len(get_tables_with_status(resumed_run, "kept")) == 9


def test_resume_uses_original_branch_and_timestamp(lake, bronze):
    def publish(feed, row_count, branch):
        lake.bronze.publish({feed: bronze[feed].limit(row_count)}, "load", branch)

    publish("sales", 1, "main")
    publish("sales", 2, "dev")
    first_run = refresh(
        lake, RefreshPlan([SILVER], branch="dev", as_of=utc_now()), bronze={}
    )
    publish("sales", 3, "dev")
    assert resume(lake, first_run.run_id).outcomes[SILVER, "sales"].row_count == 2


def test_resume_ignores_data_synced_between_attempts(lake, bronze):
    lake.bronze.publish({"sales": bronze["sales"].limit(1)}, "load")
    first_run = refresh(lake, RefreshPlan([SILVER]), bronze={})
    lake.bronze.publish({"sales": bronze["sales"].limit(2)}, "load")
    assert resume(lake, first_run.run_id).outcomes[SILVER, "sales"].row_count == 1


def test_branch_or_as_of_refresh_leaves_production_unchanged(lake, bronze):
    def publish(row_count, branch):
        lake.bronze.publish(
            {"customers": bronze["customers"].limit(row_count)}, "load", branch
        )
        return utc_now()

    first_load_time = publish(1, "main")
    _ = publish(2, "main")
    _ = publish(3, "dev")
    refresh(lake, RefreshPlan())
    production_parts = get_current_parts(lake, SILVER) | get_current_parts(lake, GOLD)
    for version, expected_count in (
        ({"branch": "dev"}, 3),
        ({"as_of": first_load_time}, 1),
    ):
        refresh(lake, RefreshPlan(**version))
        assert (
            lake.version(**version).layer(GOLD)["customers_gold"].count()
            == expected_count
        )
    assert (
        get_current_parts(lake, SILVER) | get_current_parts(lake, GOLD)
        == production_parts
    )


def test_failed_silver_gate_leaves_gold_unchanged_after_resume(spark, lake, bronze):
    lake.table(GOLD, "customers_gold").replace(spark.range(1))
    gold_parts = get_current_parts(lake, GOLD)
    first_run = refresh(lake, RefreshPlan(gated=True), inject_sales_failure(bronze))
    assert stage_statuses(first_run) == ["failed", "skipped", "skipped", "skipped"]

    resumed_run = resume(lake, first_run.run_id, bronze)
    assert stage_statuses(resumed_run) == ["succeeded", "failed", "skipped", "skipped"]
    assert not resumed_run.succeeded
    assert get_current_parts(lake, GOLD) == gold_parts
    result_counts = lake.check_results().groupBy("suite", "run_id").count()
    assert collect_tuples(result_counts) == [("silver", first_run.run_id, 23)]


def test_quarantine_lets_valid_rows_pass_both_quality_gates(lake, bronze):
    run = refresh(lake, RefreshPlan(gated=True, quarantine=True), bronze)
    assert stage_statuses(run) == ["succeeded"] * 4
    valid_df, quarantined_df = (
        lake.layer(layer)["customers"] for layer in (SILVER, QUARANTINE)
    )
    all_rows = collect_tuples(valid_df.unionByName(quarantined_df.drop("reasons")))
    assert sorted(all_rows, key=repr) == sorted(
        collect_tuples(bronze["customers"]), key=repr
    )


def test_replace_false_preserves_existing_tables(spark, lake, bronze):
    lake.table(SILVER, "vehicles").replace(spark.range(1))
    run = refresh(lake, RefreshPlan([SILVER], replace=False), bronze)
    assert get_tables_with_status(run, "failed") == {"vehicles"}
    assert collect_tuples(lake.layer(SILVER)["vehicles"]) == [(0,)]


def test_checks_report_errors_for_missing_tables_without_building_them(lake):
    scans = check_layers(lake)
    assert [scan.count("error") for scan in scans.values()] == [23, 17]
    assert not lake.layer(SILVER) and not lake.layer(GOLD)


def test_rejects_unknown_layer_and_run_id(lake):
    with pytest.raises(ValueError, match="bronze"):
        RefreshPlan(("bronze",))
    with pytest.raises(LookupError, match="never-started"):
        resume(lake, "never-started")
