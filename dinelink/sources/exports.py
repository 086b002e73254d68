"""Dated bronze-layer exports, stored as `<dataset>/<YYYY-MM-DD>.parquet` files or directories. All are retained."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from dinelink import schemas
from dinelink.sources.files import Folder

_EXPORT_FILE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9].parquet"


class ExportFolder:
    """The exports of one dataset. `schema` declares the required columns; extra columns are allowed."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)

    def dates(self) -> list[date]:
        """Return the available export dates in ascending order."""
        return [
            date.fromisoformat(name.removesuffix(".parquet"))
            for name in self._folder.names(_EXPORT_FILE_GLOB)
        ]

    def latest_date(self, until: date = date.max) -> date:
        dates = [day for day in self.dates() if day <= until]
        if not dates:
            raise FileNotFoundError(f"no export up to {until} in {self._folder.path}")
        return dates[-1]

    def read(self, day: date) -> DataFrame:
        """Read the export for `day`. Raise if it is missing, or if a required column is absent or has the wrong type."""
        if not self._folder.has(_export_file_name(day)):
            raise FileNotFoundError(f"no export of {day} in {self._folder.path}")
        return schemas.validate_schema(
            self.spark.read.parquet(self._folder.path_of(_export_file_name(day))),
            self.schema,
        )

    def read_all(self) -> DataFrame:
        """Read all exports with a merged schema, adding `snapshot_date` from the file path."""
        if not self.dates():
            return self.spark.createDataFrame([], self.schema).withColumn(
                "snapshot_date", lit(None).cast("date")
            )
        df = self.spark.read.option("mergeSchema", True).parquet(
            self._folder.path_of(_EXPORT_FILE_GLOB)
        )
        return schemas.validate_schema(df, self.schema).withColumn(
            "snapshot_date", _extract_date_from_path()
        )

    def read_stream(self, **options: str) -> DataFrame:
        """Stream all exports as their files arrive, with the declared columns and `snapshot_date`."""
        reader = self.spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(self._folder.path_of(_EXPORT_FILE_GLOB)).withColumn(
            "snapshot_date", _extract_date_from_path()
        )

    def land(self, day: date, df: DataFrame) -> None:
        """Write `df` as the export for `day`, unless one already exists."""
        if not self._folder.has(_export_file_name(day)):
            self._folder.publish_rows(_export_file_name(day), df)

    def land_all(self, snapshots_df: DataFrame) -> None:
        """Write an export for each `snapshot_date` that doesn't have one yet, in a single pass."""
        temp_dir = self._folder.draft_name()
        new_snapshots_df = snapshots_df.filter(~col("snapshot_date").isin(self.dates()))
        new_snapshots_df.write.partitionBy("snapshot_date").parquet(
            self._folder.path_of(temp_dir)
        )
        for partition in self._folder.names(f"{temp_dir}/snapshot_date=*"):
            day = date.fromisoformat(partition.removeprefix("snapshot_date="))
            self._folder.rename(f"{temp_dir}/{partition}", _export_file_name(day))


def _export_file_name(day: date) -> str:
    return f"{day.isoformat()}.parquet"


def _extract_date_from_path() -> Column:
    return regexp_extract(
        "_metadata.file_path", r"/(\d{4}-\d\d-\d\d)\.parquet(/[^/]+)?$", 1
    ).cast("date")
