"""Data quality checks defined as SQL queries that return the rows violating a rule."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.catalog import Tables
from voltlake.lake import FAILED_ROWS, Lake
from voltlake.quality.checks import CheckResult, Scan
from voltlake.quality.rules import ERROR, FAIL, PASS
from voltlake.reporting.adhoc import run_query
from voltlake.runtime import (
    DATA_ERRORS,
    run_concurrently,
    summarize_error,
    create_small_dataframe,
)

REPORT_SCHEMA = (
    "check_name string, failed_rows bigint, failed_keys bigint, outcome string"
)


@dataclass(frozen=True)
class SqlCheck:
    """A ``query`` expected to return no rows. The ``key`` column identifies the failing entity."""

    name: str
    query: str
    key: str | None = None


class SqlScan(NamedTuple):
    """Standard scan results, plus a report that includes distinct failed key counts."""

    scan: Scan
    report: DataFrame


def run_sql_checks(
    lake: Lake, suite: str, tables: Tables, checks: Sequence[SqlCheck]
) -> SqlScan:
    """Run the checks concurrently and write their failing rows to the ``failed_rows`` layer.

    A check whose SQL cannot run or is not a query reports 'error' without affecting the others.
    """

    def run_check(check: SqlCheck) -> dict:
        try:
            failed_df = run_query(lake.spark, tables, check.query)
            stored_df = lake.table(FAILED_ROWS, quote(check.name, safe="")).replace(
                failed_df
            )
            key_count = F.count_distinct(check.key) if check.key else F.lit(None)
            row_count, key_count = stored_df.agg(F.count("*"), key_count).first()
        except DATA_ERRORS as error:
            return {
                "check_name": check.name,
                "outcome": ERROR,
                "error": summarize_error(error),
            }
        counts = {"failed_rows": row_count, "failed_keys": key_count}
        return {
            "check_name": check.name,
            "outcome": FAIL if row_count else PASS,
            **counts,
        }

    summaries = run_concurrently(lake.spark, run_check, checks)
    results = [
        CheckResult(
            check_no=check_no,
            check_name=check.name,
            table_name="",
            metric="failed_rows",
            column_name=check.key or "",
            rule="= 0",
            value=summary.get("failed_rows"),
            outcome=summary["outcome"],
            error=summary.get("error"),
        )
        for check_no, (check, summary) in enumerate(zip(checks, summaries), start=1)
    ]
    scan = lake.record_checks(suite, Scan(lake.spark, results))
    return SqlScan(scan, create_small_dataframe(lake.spark, summaries, REPORT_SCHEMA))
