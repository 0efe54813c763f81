"""Define data quality checks and run them in batches against a layer."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.catalog import Tables
from voltlake.quality.metrics import Metric
from voltlake.quality.rules import ERROR, FAIL, PASS, WARN, Rule, evaluate_outcome
from voltlake.runtime import (
    DATA_ERRORS,
    run_concurrently,
    summarize_error,
    create_small_dataframe,
)

RESULT_SCHEMA = (
    "check_no int, check_name string, table_name string, metric string, column_name string, "
    "rule string, value double, outcome string, error string"
)
OUTCOME_COUNT_COLUMNS = {
    PASS: "passed",
    WARN: "warned",
    FAIL: "failed",
    ERROR: "errored",
}


@dataclass(frozen=True)
class Check:
    """A check on a table metric. Violating ``must`` fails it; violating ``should`` only warns."""

    table: str
    metric: Metric
    must: Rule
    should: Rule | None = None
    name: str | None = None


@dataclass(frozen=True)
class CheckResult:
    """The result of one check. ``error`` holds the reason if the check could not run."""

    check_no: int
    check_name: str
    table_name: str
    metric: str
    column_name: str
    rule: str
    value: float | None
    outcome: str
    error: str | None


@dataclass(frozen=True)
class Scan:
    """The results of a list of checks, in the same order as the checks."""

    spark: SparkSession
    results: list[CheckResult]

    def __str__(self) -> str:
        counts = (
            f"{self.count(outcome)} {label}"
            for outcome, label in OUTCOME_COUNT_COLUMNS.items()
        )
        return f"scan {'passed' if self.passed else 'failed'}: {', '.join(counts)}"

    @property
    def passed(self) -> bool:
        """Whether every check passed. Warnings and errors do not count as passing."""
        return self.count(PASS) == len(self.results)

    def count(self, outcome: str) -> int:
        """Count the checks with the given outcome."""
        return sum(result.outcome == outcome for result in self.results)

    def value(self, metric: str, column: str = "") -> float | None:
        """Return the value measured by the first check on this metric and column."""
        return next(
            r.value
            for r in self.results
            if (r.metric, r.column_name) == (metric, column)
        )

    def to_frame(self) -> DataFrame:
        """Return the results as a DataFrame with one row per check."""
        return create_small_dataframe(
            self.spark, map(asdict, self.results), RESULT_SCHEMA
        )


def scan(spark: SparkSession, tables: Tables, checks: Sequence[Check]) -> Scan:
    """Run all checks. A check that cannot run gets the outcome 'error' without stopping the rest.

    Simple aggregates on the same table are batched into one pass, and batches run concurrently.
    """
    batches = defaultdict(dict)
    for check_no, check in enumerate(checks, start=1):
        batches[check.table, check.metric.rows][check_no] = check
    results = run_concurrently(
        spark, lambda batch: _run_check_batch(tables, batch), batches.values()
    )
    return Scan(spark, sorted(chain(*results), key=lambda result: result.check_no))


def count_outcomes(results: DataFrame, *keys: str) -> DataFrame:
    """Count check results by outcome for each group, and flag whether all of them passed."""
    counts = [
        F.count_if(F.col("outcome") == outcome).cast("int").alias(name)
        for outcome, name in OUTCOME_COUNT_COLUMNS.items()
    ]
    all_passed = F.count_if(F.col("outcome") != PASS) == 0
    return results.groupBy(*keys).agg(*counts, all_passed.alias("all_passed"))


def _run_check_batch(tables: Tables, checks: dict[int, Check]) -> list[CheckResult]:
    """Run checks on the same input in one pass, retrying them individually to isolate an error."""
    (first_check_no, first_check), *other_checks = checks.items()
    try:
        df = tables[first_check.table]
        if first_check.metric.rows:
            df = first_check.metric.rows(df, tables)
        (metrics_row,) = df.agg(*map(_value_and_outcome, checks.values())).collect()
    except DATA_ERRORS as error:
        if not other_checks:
            return [
                _build_check_result(
                    first_check_no, first_check, None, ERROR, summarize_error(error)
                )
            ]
        return [
            _run_check_batch(tables, {check_no: check})[0]
            for check_no, check in checks.items()
        ]
    return [
        _build_check_result(*check_item, *result)
        for check_item, result in zip(checks.items(), metrics_row)
    ]


def _value_and_outcome(check: Check) -> Column:
    value = check.metric.value().cast("double")
    comparison_value = check.metric.graded() if check.metric.graded else value
    return F.struct(
        value.alias("value"),
        evaluate_outcome(comparison_value, check.must, check.should).alias("outcome"),
    )


def _build_check_result(
    check_no: int,
    check: Check,
    value: float | None,
    outcome: str,
    error: str | None = None,
) -> CheckResult:
    return CheckResult(
        check_no=check_no,
        check_name=check.name or check.metric.name,
        table_name=check.table,
        metric=check.metric.name,
        column_name=", ".join(check.metric.columns),
        rule=check.must.text,
        value=value,
        outcome=outcome,
        error=error,
    )
