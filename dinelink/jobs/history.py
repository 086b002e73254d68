"""History tables for data the loads discard: withdrawn inspections and overwritten venue values."""

from datetime import date

from dinelink import schemas
from dinelink.plans.exports import merge_into_archive, venue_version_history
from dinelink.sources.table import Table
from dinelink.sources.warehouse import Warehouse


def archive_inspections(warehouse: Warehouse, *days: date) -> Table:
    """Merge the exports for `days` (default: all) into `history/inspections`, one at a time and in any order.

    Exports that have already been archived are skipped.
    """
    table = warehouse.table("history", "inspections")
    table.create_if_missing(schemas.INSPECTION_ARCHIVE)
    for day in days or warehouse.inspection_exports.dates():
        version = table.current()
        archived_days = version.notes.get("exports", [])
        if day.isoformat() not in archived_days:
            archived_days = sorted([*archived_days, day.isoformat()])
            export = warehouse.inspection_exports.read(day)
            latest_day = date.fromisoformat(archived_days[-1])
            table.replace(
                merge_into_archive(table.read(version), export, day, latest_day),
                {"exports": archived_days},
                base=version,
            )
    return table


def store_venue_history(warehouse: Warehouse) -> Table:
    """Rebuild `history/venues` from all retained venue exports."""
    table = warehouse.table("history", "venues")
    table.replace(venue_version_history(warehouse.venue_exports.read_all()))
    return table
