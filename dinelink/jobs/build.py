"""Build the staging, match and mart tables from the raw tables, and run the data quality rules.

Each table records its input versions and is rebuilt only when one of them changes. Rerunning an interrupted build
therefore completes only the remaining work, and new API responses reach the mart without rereading old responses
or rerunning the matching.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dinelink.jobs.catalog import expose_intermediate_views, update_catalog
from dinelink.jobs.loads import create_warehouse
from dinelink.operators.merging import apply_changes
from dinelink.plans import incremental, mart, matching, quality, staging
from dinelink.session import run_concurrently
from dinelink.sources.table import Table
from dinelink.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Maps each staging table to its raw source table and transformation.
STAGING_MODELS = {
    "inspections": ("inspections", staging.stage_inspections),
    "venues": ("venues", staging.stage_venues),
    "google_ratings": ("google_responses", staging.stage_google_ratings),
    "tripadvisor_ratings": ("tripadvisor_details", staging.stage_tripadvisor_ratings),
}


@dataclass(frozen=True)
class JobIssues:
    """Non-fatal issues reported by a job: failed quality rules or rejected exports."""

    problems: list[str]


def build_models(
    warehouse: Warehouse, force: bool = False, gate: bool = False
) -> JobIssues:
    """Refresh staging, `mart/matches`, `mart/restaurants`, the quality report and the catalog.

    Quality failures do not roll back built tables. With `gate`, the rules run first and a failure leaves the mart
    unchanged. `force` triggers a full refresh of staging, which is required after the model definitions change.
    """
    create_warehouse(warehouse)
    _, _, google_table, tripadvisor_table = build_staging(
        warehouse, *STAGING_MODELS, force=force
    )

    def build_mart() -> None:
        inputs = [build_matches(warehouse), google_table, tripadvisor_table]
        refresh_table(
            warehouse.table("mart", "restaurants"), inputs, mart.restaurant_mart
        )

    tasks = [
        partial(check_quality, warehouse),
        partial(expose_intermediate_views, warehouse),
    ]
    if not (gate and check_quality(warehouse).problems):
        tasks.append(build_mart)
    issues, *_ = run_concurrently(warehouse.spark, *tasks)
    update_catalog(warehouse)
    return issues


def build_staging(
    warehouse: Warehouse, *names: str, force: bool = False
) -> list[Table]:
    """Refresh the named staging tables concurrently and return them."""
    tables = [warehouse.table("staging", name) for name in names]
    tasks = []
    for table, (raw_name, model) in zip(tables, map(STAGING_MODELS.get, names)):
        tasks.append(
            partial(
                _refresh_staging_table,
                table,
                warehouse.table("raw", raw_name),
                model,
                force,
            )
        )
    run_concurrently(warehouse.spark, *tasks)
    return tables


def check_quality(warehouse: Warehouse) -> JobIssues:
    """Write the result of every quality rule to `reports/staging_quality` and return the failures."""
    staging_tables = build_staging(warehouse, "inspections", "venues")
    report = refresh_table(
        warehouse.table("reports", "staging_quality"),
        staging_tables,
        quality.staging_quality_report,
    )
    failed_rules = (
        report.read().filter(~col("passed")).collect()
    )  # Safe to collect: at most one row per rule.
    messages = sorted(
        f"{rule.table_name}: {rule.rule_name} ({rule.failing} failing)"
        for rule in failed_rules
    )
    for message in messages:
        logger.warning("quality rule failed on %s", message)
    return JobIssues(messages)


def build_matches(warehouse: Warehouse) -> Table:
    """Refresh `mart/matches`, recomputing all matches if its inputs have changed."""
    return refresh_table(
        warehouse.table("mart", "matches"),
        build_staging(warehouse, "inspections", "venues"),
        matches_of,
    )


def build_latest_ratings(warehouse: Warehouse) -> Table:
    """Refresh `mart/restaurants_latest`, which has one row per match with only the latest ratings."""
    log_tables = [
        warehouse.table("raw", name)
        for name in ("google_responses", "tripadvisor_details")
    ]
    table = warehouse.table("mart", "restaurants_latest")
    return refresh_table(
        table, [build_matches(warehouse), *log_tables], mart.mart_with_latest_ratings
    )


def update_matches(warehouse: Warehouse) -> DataFrame:
    """Incrementally update an existing `mart/matches`, rematching only affected rows, and return the changes.

    Changes are appended to `mart/match_changes` with an increasing `update_number` before they are applied.
    A restart between the two steps neither loses nor duplicates them.
    """
    matches_table = warehouse.table("mart", "matches")
    changes_table = warehouse.table("mart", "match_changes")
    base_version = matches_table.current()
    old_matches_df = matches_table.read(base_version)
    staging_tables = build_staging(warehouse, "inspections", "venues")
    input_versions = [table.current().number for table in staging_tables]
    if base_version.notes["built_from"] == input_versions:
        return old_matches_df.select(lit("update").alias("change_type"), "*").limit(0)

    idempotency_key = {"applies_to": base_version.number, "built_from": input_versions}
    changes_metadata = changes_table.current().notes
    update_number = changes_metadata.get("updates", 0)
    if changes_metadata.get("last_step") != idempotency_key:
        old_inputs, new_inputs = (
            [
                table.read(table.version(version))
                for table, version in zip(staging_tables, versions)
            ]
            for versions in (base_version.notes["built_from"], input_versions)
        )
        changes_df = incremental.match_changes(old_matches_df, *old_inputs, *new_inputs)
        update_number += 1
        changes_table.append(
            changes_df.withColumn("update_number", lit(update_number)),
            {"last_step": idempotency_key, "updates": update_number},
        )

    latest_changes_df = (
        changes_table.read()
        .filter(col("update_number") == update_number)
        .drop("update_number")
    )
    matches_table.replace(
        apply_changes(old_matches_df, latest_changes_df, matching.MATCH_KEY),
        {"built_from": input_versions},
        base=base_version,
    )
    return latest_changes_df


def refresh_table(
    table: Table,
    inputs: Sequence[Table],
    model: Callable[..., DataFrame],
    force: bool = False,
) -> Table:
    """Overwrite `table` with `model` applied to `inputs` if any input version has changed or `force` is set."""
    versions = [source.current() for source in inputs]
    version_numbers = [version.number for version in versions]
    if force or table.current().notes.get("built_from") != version_numbers:
        result_df = model(
            *(source.read(version) for source, version in zip(inputs, versions))
        )
        table.replace(result_df, {"built_from": version_numbers})
        logger.info("built %s", table.path)
    return table


def _refresh_staging_table(
    table: Table, raw: Table, model: Callable[[DataFrame], DataFrame], force: bool
) -> None:
    """Stage new rows incrementally if `raw` has only had appends (e.g. a log), otherwise use `refresh_table`."""
    raw_version = raw.current()
    staging_version = table.current()
    input_versions = staging_version.notes.get("built_from")
    increment = (
        raw.appended_between(*input_versions, raw_version.number)
        if input_versions and not force
        else None
    )
    if increment and input_versions != [raw_version.number]:
        table.append(
            model(raw.read(increment)),
            {"built_from": [raw_version.number]},
            base=staging_version,
        )
        logger.info("extended %s", table.path)
    else:
        refresh_table(table, [raw], model, force)


def matches_of(staged_inspections: DataFrame, staged_venues: DataFrame) -> DataFrame:
    """Match staged restaurant inspections to staged restaurant venues."""
    inspections_df = matching.restaurant_inspections(staged_inspections)
    return matching.matched_restaurants(
        inspections_df, matching.restaurant_venues(staged_venues)
    )
