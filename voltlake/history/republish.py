"""Rollback and branch promotion. Both republish an existing load, so history is preserved."""

from typing import NamedTuple

from voltlake.catalog import MissingTableError
from voltlake.history.loads import (
    MAIN_BRANCH,
    is_committed,
    get_latest_two_load_ids,
    filter_loads,
)
from voltlake.history.store import LoadStore
from voltlake.models.model import build_lazy_layer
from voltlake.models.silver import SILVER_MODELS
from voltlake.quality.checks import Scan, scan
from voltlake.quality.suites import SILVER_CHECKS
from voltlake.sources.feeds import conform_feeds


class PromotionResult(NamedTuple):
    """A candidate load's ID and data quality scan. The load was published if the scan passed."""

    load_id: int
    scan: Scan


def restore_load(
    store: LoadStore, table: str, load_id: int, branch: str = MAIN_BRANCH
) -> None:
    """Republish a previously committed load as the latest load on ``branch``."""
    if not is_committed(store.log(), table, load_id):
        raise MissingTableError(f"{table} at load {load_id}")
    store.publish(
        {table: store.read_load(table, load_id)}, f"restore load {load_id}", branch
    )


def list_non_main_branches(store: LoadStore, table: str) -> list[str]:
    """Return the sorted names of the non-main branches on which the table has loads."""
    branches = filter_loads(store.log(), table).select("branch").distinct().collect()
    return sorted(row.branch for row in branches if row.branch != MAIN_BRANCH)


def promote_branch(store: LoadStore, feed: str, branch: str) -> PromotionResult:
    """Publish a feed's latest load on ``branch`` to main in full if it passes the silver checks."""
    load_id, _ = get_latest_two_load_ids(store.log(), feed, branch)
    if load_id is None:
        raise MissingTableError(f"{feed} on branch {branch}")
    candidate = {feed: store.read_load(feed, load_id)}
    checks = [
        check for check in SILVER_CHECKS if feed in SILVER_MODELS[check.table].inputs
    ]
    scan_result = scan(
        store.spark, build_lazy_layer(SILVER_MODELS, conform_feeds(candidate)), checks
    )
    if scan_result.passed:
        store.publish(candidate, f"promote load {load_id} of branch {branch}")
    return PromotionResult(load_id, scan_result)
