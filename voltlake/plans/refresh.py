"""Rebuild silver from bronze and gold from silver, with optional quality gates between layers."""

import logging
import uuid
from collections import ChainMap
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.catalog import Tables
from voltlake.datasets import Datasets
from voltlake.history.loads import MAIN_BRANCH, current_loads
from voltlake.lake import GOLD, QUARANTINE, REPORTS, SILVER, Lake
from voltlake.models.gold import GOLD_MODELS
from voltlake.models.silver import SILVER_MODELS
from voltlake.plans.ingest import find_unparseable_values
from voltlake.quality import suites
from voltlake.quality.checks import Scan
from voltlake.quality.quarantine import split_invalid_rows
from voltlake.quality.rules import PASS
from voltlake.runtime import DATA_ERRORS, run_concurrently, summarize_error
from voltlake.sources.feeds import FEEDS, conform_feeds
from voltlake.storage.journal import Journal, utc_now

log = logging.getLogger(__name__)

MODELS = {SILVER: SILVER_MODELS, GOLD: GOLD_MODELS}
KEY_TESTS = {SILVER: suites.SILVER_KEY_TESTS, GOLD: suites.GOLD_KEY_TESTS}
GATE_CHECKS = {SILVER: suites.SILVER_CHECKS, GOLD: suites.GOLD_CHECKS}

BUILT = "built"
KEPT = "kept"
SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"

# Report of the string values in synced feeds that failed to parse and became null in silver.
UNPARSEABLE_VALUES = "unreadable_values"

# Schemas of the refresh journals. Each entry also has the run ID, attempt and timestamp.
JOURNALS = {
    "runs": (
        "plan struct<layers: array<string>, gated: boolean, key_tests: boolean, "
        "quarantine: boolean, replace: boolean, source: string, branch: string, "
        "as_of: timestamp_ntz>, loads map<string, bigint>"
    ),
    "run_stages": (
        "stage_no int, stage string, status string, rows_written bigint, checks_passed int, "
        "checks_failed int"
    ),
    "run_tables": (
        "layer string, table_name string, status string, row_count bigint, "
        "quarantined_rows bigint, error string"
    ),
}


@dataclass(frozen=True)
class RefreshPlan:
    """Configuration for a refresh run.

    layers      the layers to rebuild
    gated       validate each layer after writing it, and continue only if every check passes
    key_tests   also run the layer's key tests, which are reported but non-blocking
    quarantine  quarantine the silver rows that would fail the quality gate
    replace     allow overwriting tables from a previous run
    source      a directory of raw tables to read instead of the lake's bronze layer
    branch      the bronze branch to build from
    as_of       build from bronze as of this UTC timestamp

    A run on a non-main branch or with ``as_of`` writes to that `Lake.version`, never to production.
    If ``source`` is also set, it reads the loads stored there.
    """

    layers: Sequence[str] = (SILVER, GOLD)
    gated: bool = False
    key_tests: bool = False
    quarantine: bool = False
    replace: bool = True
    source: str | None = None
    branch: str = MAIN_BRANCH
    as_of: datetime | None = None

    def __post_init__(self) -> None:
        if not self.layers or not set(self.layers) <= set(MODELS):
            raise ValueError(
                f"The layers to build are silver, gold or both, not {self.layers}"
            )

    def choose_loads(self, lake: Lake) -> dict[str, int] | None:
        """Return the load ID per feed for a run starting now, or None for unversioned tables."""
        if not self.source:
            loads = lake.bronze.current_loads(self.branch, self.as_of)
        elif self.branch != MAIN_BRANCH or self.as_of:
            source_load_log = Datasets(lake.spark, self.source).read("load_log")
            loads = current_loads(source_load_log, self.branch, self.as_of)
        else:
            return None
        return {feed: loads[feed] for feed in FEEDS if feed in loads}

    def open_bronze(self, lake: Lake, loads: Mapping[str, int] | None) -> Tables:
        """Return the bronze tables to build silver from."""
        if not self.source:
            return conform_feeds(lake.bronze.tables_at(loads))
        datasets = Datasets(lake.spark, self.source)
        return datasets.bronze if loads is None else datasets.bronze_at(loads)


@dataclass(frozen=True)
class TableOutcome:
    """The build result for one table in one attempt."""

    layer: str
    table_name: str
    status: str
    row_count: int | None = None
    quarantined_rows: int = 0
    error: str | None = None


class Refresh:
    """A single attempt of a refresh run. Use `refresh` to start a run and `resume` to retry it."""

    def __init__(
        self,
        lake: Lake,
        plan: RefreshPlan,
        bronze: Tables | None,
        run_id: str,
        attempt: int = 1,
        reused_outcomes: Iterable[TableOutcome] = (),
        loads: Mapping[str, int] | None = None,
    ):
        self.lake = lake
        self.plan = plan
        self.target = lake.version(plan.branch, plan.as_of)
        self.loads = plan.choose_loads(lake) if loads is None else loads
        self.reads_synced_feeds = (
            bronze is None and not plan.source and bool(self.loads)
        )
        self.bronze = plan.open_bronze(lake, self.loads) if bronze is None else bronze
        self.run_id = run_id
        self.attempt = attempt
        self.outcomes = {
            (outcome.layer, outcome.table_name): outcome for outcome in reused_outcomes
        }
        self.gates: dict[str, Scan] = {}
        self.succeeded = True
        self._written: dict[str, dict[str, DataFrame]] = {layer: {} for layer in MODELS}

    def run(self) -> "Refresh":
        """Run the stages in order. A gated run skips all stages after the first failure."""
        self._record("runs", plan=asdict(self.plan), loads=self.loads)
        steps = {"build": self._build, "check": self._check}
        stages = [
            (step, layer)
            for layer in MODELS
            if layer in self.plan.layers
            for step in (steps if self.plan.gated else ["build"])
        ]
        for stage_no, (step, layer) in enumerate(stages, start=1):
            is_blocked = self.plan.gated and not self.succeeded
            result = {"status": SKIPPED} if is_blocked else steps[step](layer)
            self._record(
                "run_stages", stage_no=stage_no, stage=f"{step}_{layer}", **result
            )
            self.succeeded &= result["status"] == SUCCEEDED
        return self

    def layer(self, layer: str) -> Tables:
        """Return the stored tables of a layer."""
        return ChainMap(self._written[layer], self.target.layer(layer))

    def journal(self, name: str) -> DataFrame:
        """Return this run's entries in one of the `JOURNALS`, across all attempts."""
        return read_journal(self.lake, name).filter(F.col("run_id") == self.run_id)

    def require_tables(self) -> "Refresh":
        """Raise if any table failed to build. A failed quality gate alone does not raise."""
        failures = [
            f"{o.table_name}: {o.error}" for o in self.outcomes.values() if o.error
        ]
        if failures:
            raise RuntimeError(
                f"Run {self.run_id} could not build " + "; ".join(failures)
            )
        return self

    def _build(self, layer: str) -> dict:
        inputs = self.bronze if layer == SILVER else self.layer(SILVER)

        def build_and_record(name: str) -> TableOutcome:
            outcome = self.outcomes.get((layer, name)) or self._build_table(
                layer, name, inputs
            )
            self._record("run_tables", **asdict(outcome))
            return outcome

        outcomes = run_concurrently(self.lake.spark, build_and_record, MODELS[layer])
        self.outcomes.update(
            {(layer, outcome.table_name): outcome for outcome in outcomes}
        )
        if layer == SILVER and self.reads_synced_feeds:
            self._report_lost_values(outcomes)
        if self.plan.key_tests:
            self.lake.check(
                f"{layer}_keys", self.layer(layer), KEY_TESTS[layer], self.run_id
            )
        is_complete = all(outcome.status in (BUILT, KEPT) for outcome in outcomes)
        return {
            "status": SUCCEEDED if is_complete else FAILED,
            "rows_written": sum(o.row_count for o in outcomes if o.status == BUILT),
        }

    def _report_lost_values(self, silver_outcomes: Iterable[TableOutcome]) -> None:
        built_models = (
            SILVER_MODELS[o.table_name]
            for o in silver_outcomes
            if o.status in (BUILT, KEPT)
        )
        if loads := {
            feed: self.loads[feed] for model in built_models for feed in model.inputs
        }:
            unparseable_df = find_unparseable_values(self.lake.bronze.tables_at(loads))
            self.target.table(REPORTS, UNPARSEABLE_VALUES).replace(unparseable_df)

    def _build_table(self, layer: str, name: str, inputs: Tables) -> TableOutcome:
        model = MODELS[layer][name]
        upstream = [
            self.outcomes.get((SILVER, table))
            for table in model.inputs
            if layer == GOLD
        ]
        if any(outcome and outcome.status == FAILED for outcome in upstream):
            return TableOutcome(layer, name, SKIPPED)
        try:
            return self._write(layer, name, model.build(inputs))
        except DATA_ERRORS as error:
            log.error("Could not build %s.%s: %s", layer, name, summarize_error(error))
            return TableOutcome(layer, name, FAILED, error=summarize_error(error))

    def _write(self, layer: str, name: str, df: DataFrame) -> TableOutcome:
        invalid_df, quarantined_rows = None, 0
        if self.plan.quarantine and layer == SILVER:
            df, invalid_df = split_invalid_rows(df, name)
        table = self.target.table(layer, name)
        written_df = table.replace(df) if self.plan.replace else table.create(df)
        if invalid_df is not None:
            quarantined_rows = (
                self.target.table(QUARANTINE, name).replace(invalid_df).count()
            )
        self._written[layer][name] = written_df
        return TableOutcome(layer, name, BUILT, written_df.count(), quarantined_rows)

    def _check(self, layer: str) -> dict:
        scan_result = self.lake.check(
            layer, self.layer(layer), GATE_CHECKS[layer], self.run_id
        )
        self.gates[layer] = scan_result
        return {
            "status": SUCCEEDED if scan_result.passed else FAILED,
            "checks_passed": scan_result.count(PASS),
            "checks_failed": len(scan_result.results) - scan_result.count(PASS),
        }

    def _record(self, journal: str, **entry) -> None:
        context = {
            "run_id": self.run_id,
            "attempt": self.attempt,
            "recorded_at": utc_now(),
        }
        _journal(self.lake, journal).append([context | entry])


def refresh(lake: Lake, plan: RefreshPlan, bronze: Tables | None = None) -> Refresh:
    """Start a run on the given ``bronze`` tables, defaulting to those specified by the plan.

    Tables within a layer are built concurrently. A failed table blocks only its downstream
    tables, and each outcome is recorded as soon as it is known.
    """
    run_id = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    log.info("Starting run %s", run_id)
    return Refresh(lake, plan, bronze, run_id).run()


def resume(lake: Lake, run_id: str, bronze: Tables | None = None) -> Refresh:
    """Retry a run with its original plan and loads, reusing the tables it already built."""
    run_filter = F.col("run_id") == run_id
    last_attempt = (
        read_journal(lake, "runs").filter(run_filter).orderBy(F.desc("attempt")).first()
    )
    if last_attempt is None:
        raise LookupError(f"No such run: {run_id}")
    built_tables = read_journal(lake, "run_tables").filter(
        run_filter & (F.col("status") == BUILT)
    )
    reused_outcomes = [
        TableOutcome(
            row.layer, row.table_name, KEPT, row.row_count, row.quarantined_rows
        )
        for row in built_tables.collect()
    ]
    plan = RefreshPlan(**last_attempt.plan.asDict())
    return Refresh(
        lake,
        plan,
        bronze,
        run_id,
        last_attempt.attempt + 1,
        reused_outcomes,
        last_attempt.loads,
    ).run()


def check_layers(lake: Lake, layers: Sequence[str] = (SILVER, GOLD)) -> dict[str, Scan]:
    """Run each layer's gate checks on its stored tables, independently of the other layers."""

    def check_layer(layer: str) -> Scan:
        return lake.check(layer, lake.layer(layer), GATE_CHECKS[layer])

    return dict(zip(layers, run_concurrently(lake.spark, check_layer, layers)))


def read_journal(lake: Lake, name: str) -> DataFrame:
    """Read the entries of all runs from one of the `JOURNALS`."""
    return _journal(lake, name).read()


def _journal(lake: Lake, name: str) -> Journal:
    return lake.journal(
        name, f"run_id string, attempt int, recorded_at timestamp_ntz, {JOURNALS[name]}"
    )
