"""Access to the raw tables in a data directory and the base models shared across queries."""

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from dinelink import schemas
from dinelink.endpoints import ENDPOINTS, Endpoint
from dinelink.jobs.loads import import_table
from dinelink.plans import directory, linking, matching, staging
from dinelink.plans.exports import get_latest_export
from dinelink.plans.matching import MART_RULE, MatchRule
from dinelink.session import run_concurrently
from dinelink.sources.files import Folder
from dinelink.sources.scratch import materialized, scratch_path
from dinelink.sources.warehouse import Warehouse

# Default run date for date-dependent queries.
DEFAULT_RUN_DATE = date(2025, 6, 16)

MART_INPUTS = ("inspections", "venues", "google_responses", "tripadvisor_details")


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = Folder(spark, data_dir)
        self._source = Warehouse(spark, data_dir) if self._folder.has("raw") else None

    def raw(self, name: str) -> DataFrame:
        """Read a table listed in `schemas.SCHEMAS_BY_TABLE` and validate it against its declared schema."""
        if self._source is None:
            df = self.spark.read.parquet(*self._paths(name))
        elif name == "api_replies":
            df = self._source.landed_replies()
        elif name in self._source.exports:
            df = self._source.exports[name].read_all()
        else:
            df = self._source.table("raw", name).read()
        return schemas.validate_schema(df, schemas.SCHEMAS_BY_TABLE[name])

    def logs(self) -> dict[Endpoint, DataFrame]:
        return {endpoint: self.raw(endpoint.log) for endpoint in ENDPOINTS}

    @cached_property
    def staged_inspections(self) -> DataFrame:
        return staging.stage_inspections(self.raw("inspections"))

    @cached_property
    def staged_venues(self) -> DataFrame:
        return staging.stage_venues(self.raw("venues"))

    @cached_property
    def inspections(self) -> DataFrame:
        return matching.restaurant_inspections(self.staged_inspections)

    @cached_property
    def venues(self) -> DataFrame:
        return matching.restaurant_venues(self.staged_venues)

    @cached_property
    def google_ratings(self) -> DataFrame:
        return staging.stage_google_ratings(self.raw("google_responses"))

    @cached_property
    def tripadvisor_ratings(self) -> DataFrame:
        return staging.stage_tripadvisor_ratings(self.raw("tripadvisor_details"))

    @cached_property
    def distinct_venues(self) -> DataFrame:
        return directory.distinct_venues(self.raw("venues"))

    @cached_property
    def establishments(self) -> DataFrame:
        return directory.establishment_status(self.inspections)

    @cached_property
    def accepted_pairs(self) -> DataFrame:
        """Accepted inspection-venue pairs. Inspections are not deduplicated, so don't use this to count pairs."""
        inspections = matching.restaurant_inspections(
            self.staged_inspections, keep_repeats=True
        )
        return matching.accepted_pairs(inspections, self.venues)

    @cached_property
    def links(self) -> DataFrame:
        """Establishment-venue links, materialized because every downstream query reads them more than once."""
        return materialized(linking.establishment_venue_links(self.accepted_pairs))

    def matches(self, *columns: str) -> DataFrame:
        """Return the matched restaurants with only the given columns."""
        return matching.latest_accepted_pairs(self.accepted_pairs, columns)

    def matches_with_history(self, rule: MatchRule = MART_RULE) -> DataFrame:
        return matching.matched_restaurants(self.inspections, self.venues, rule)

    def warehouse(
        self,
        *names: str,
        latest_exports_only: bool = False,
        catalog_prefix: str | None = None,
    ) -> Warehouse:
        """Create a scratch warehouse seeded with the named raw tables and exports, with access to landed API calls.

        It is meant for trial runs, so its builds don't overwrite catalog entries unless `catalog_prefix` is given.
        """
        (landing,) = self._paths("api_replies")
        warehouse = Warehouse(
            self.spark, scratch_path(self.spark, "warehouse"), landing, catalog_prefix
        )

        def seed_dataset(name: str) -> None:
            if name in warehouse.exports:
                exports = self.raw(name)
                warehouse.exports[name].land_all(
                    get_latest_export(exports) if latest_exports_only else exports
                )
            else:
                import_table(warehouse, name, self._paths(name))

        run_concurrently(self.spark, *(partial(seed_dataset, name) for name in names))
        return warehouse

    def stored(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Write `df` to a table in a new scratch warehouse and read it back."""
        table = self.warehouse().table(layer, name)
        table.replace(df)
        return table.read()

    def _paths(self, name: str) -> list[str]:
        if self._source is None:
            return [self._folder.path_of(f"{name}.parquet")]
        if name == "api_replies":
            return [self._source.landing.path]
        return self._source.table("raw", name).current().paths
