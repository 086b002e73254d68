"""Warehouse layout: a single root directory containing all job inputs and outputs."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from dinelink import schemas
from dinelink.sources.exports import ExportFolder
from dinelink.sources.files import Folder
from dinelink.sources.table import Table

MODEL_LAYERS = ("raw", "staging", "intermediate", "mart")
LAYERS = (*MODEL_LAYERS, "history", "live", "learned", "reports")


class Warehouse:
    """A warehouse with tables stored under `<layer>/<name>`. The intermediate layer contains only views.

    `landing` overrides the default landing directory for API responses under the root. Every build updates the
    catalog schemas `<catalog_prefix><layer>`; pass `catalog_prefix=None` to disable catalog updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landing: str | None = None,
        catalog_prefix: str | None = "",
    ):
        self.spark = spark
        self.catalog_prefix = catalog_prefix
        self.root = Folder(spark, root)
        self.inspection_exports = ExportFolder(
            spark, self.root.path_of("bronze/inspection_exports"), schemas.INSPECTIONS
        )
        self.venue_exports = ExportFolder(
            spark, self.root.path_of("bronze/venue_exports"), schemas.VENUES
        )
        self.exports = {
            "inspection_exports": self.inspection_exports,
            "venue_exports": self.venue_exports,
        }
        self.documents = self.folder("bronze/documents")
        self.landing = Folder(
            spark, landing or self.root.path_of("landing/api_replies")
        )

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, self.root.path_of(name))

    def table(self, layer: str, name: str) -> Table:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer: {layer}")
        return Table(self.spark, self.root.path_of(f"{layer}/{name}"))

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return all existing tables, keyed by layer and name."""
        candidates = {
            (layer, name): self.table(layer, name)
            for layer in LAYERS
            for name in self.root.names(f"{layer}/*")
        }
        return {key: table for key, table in candidates.items() if table.exists()}

    def expose(self, layer: str, name: str, df: DataFrame) -> None:
        """Register `df` as the temporary view `<layer>_<name>`."""
        df.createOrReplaceTempView(f"{layer}_{name}")

    def create_landing(self) -> None:
        """Create the landing directory if it is under the root. An external one is only read and must already exist."""
        if self.landing.path.startswith(self.root.path_of("")):
            self.landing.create_if_missing()

    def landed_replies(self) -> DataFrame:
        """Read all API responses in the landing directory."""
        return self._from_landing(self.spark.read)

    def landing_stream(self, **options: str) -> DataFrame:
        """Stream API responses from the landing directory as their files arrive."""
        return self._from_landing(self.spark.readStream.options(**options))

    def _from_landing(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        self.create_landing()
        return reader.schema(schemas.API_REPLIES).parquet(
            self.landing.path, recursiveFileLookup=True
        )
