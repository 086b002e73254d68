"""Expose warehouse tables as session-scoped SQL views."""

from dinelink.jobs.catalog import expose_intermediate_views
from dinelink.sources.warehouse import Warehouse
from dinelink.streaming.exports import venue_state
from dinelink.streaming.ratings import latest_ratings


def register_warehouse_views(warehouse: Warehouse) -> None:
    """Register each warehouse table and derived view as `<layer>_<name>` in the current session."""
    tables = warehouse.tables()
    for (layer, name), table in tables.items():
        warehouse.expose(layer, name, table.read())
    if {("staging", "inspections"), ("staging", "venues")} <= tables.keys():
        expose_intermediate_views(warehouse)
    if ("live", "venue_updates") in tables:
        warehouse.expose("live", "venue_state", venue_state(warehouse))
    if ("live", "rating_updates") in tables:
        warehouse.expose("live", "latest_ratings", latest_ratings(warehouse))
