"""Entry points for scheduled jobs. Each is safe to rerun after an interruption."""

import logging
from datetime import date, datetime, timezone
from functools import partial

from dinelink.jobs.build import JobIssues, build_models, check_quality
from dinelink.jobs.enrichment import enrich_with_google, enrich_with_tripadvisor
from dinelink.jobs.loads import (
    MergeOutcome,
    create_warehouse,
    load_inspections,
    merge_venues,
)
from dinelink.session import run_concurrently
from dinelink.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def first_build(warehouse: Warehouse) -> JobIssues:
    """Bootstrap a warehouse that has only exports: load the latest of each source and build a mart without ratings."""
    create_warehouse(warehouse)
    run_concurrently(
        warehouse.spark,
        partial(load_inspections, warehouse),
        partial(merge_venues, warehouse),
    )
    return build_models(warehouse)


def daily_refresh(warehouse: Warehouse, day: date | None = None) -> JobIssues:
    """Load an inspection export and, if the load succeeds, rebuild the models."""
    load_inspections(warehouse, day)
    return build_models(warehouse)


def weekly_refresh(warehouse: Warehouse, day: date | None = None) -> JobIssues:
    """Merge a venue export and rebuild the models, using the existing venues if the merge is rejected."""
    return JobIssues(
        _merge_and_get_issues(warehouse, day) + build_models(warehouse).problems
    )


def run_full_cycle(
    warehouse: Warehouse, run_date: date, exports_until: date | None = None
) -> JobIssues:
    """Run both loads, the model build and both enrichment jobs in sequence.

    The loads use the latest exports up to `exports_until` (default: the run date).
    Each completed job is checkpointed under `runs/`, so a restart for the same date resumes after the last one.
    """
    inspection_day, venue_day = (
        folder.latest_date(exports_until or run_date)
        for folder in warehouse.exports.values()
    )
    jobs = {
        "load_inspections": partial(load_inspections, day=inspection_day),
        "merge_venues": partial(merge_venues, day=venue_day),
        "build_models": build_models,
        "enrich_with_google": partial(enrich_with_google, run_date=run_date),
        "enrich_with_tripadvisor": partial(enrich_with_tripadvisor, run_date=run_date),
    }
    checkpoints = warehouse.folder(f"runs/cycle-{run_date}")
    for name, job in jobs.items():
        if checkpoints.has(name):
            logger.info("%s has finished already", name)
            continue
        job(warehouse)
        checkpoints.publish_text(name, datetime.now(timezone.utc).isoformat())
    return JobIssues(
        _merge_and_get_issues(warehouse, venue_day) + check_quality(warehouse).problems
    )


def _merge_and_get_issues(warehouse: Warehouse, day: date | None) -> list[str]:
    """Merge a venue export and return any issues, reusing the recorded outcome if it was already processed."""
    return (
        ["the venue export was refused"]
        if merge_venues(warehouse, day) is MergeOutcome.REFUSED
        else []
    )
