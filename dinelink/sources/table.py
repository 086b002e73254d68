"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones, and can't read a table while replacing it.
Here, each write goes to a new directory under `data/` and is committed by a numbered manifest under `versions/`
that lists the table's data directories. A job that stops before committing leaves the table unchanged. If a
concurrent writer has already committed the same version number, the write raises `FileExistsError` and can be retried.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dinelink.sources.files import Folder

CommitMetadata = dict[str, Any]


@dataclass(frozen=True)
class Version:
    """A table snapshot. Jobs record progress in the `notes` metadata so it is committed atomically with the data."""

    number: int = 0
    paths: list[str] = field(default_factory=list)
    schema: dict[str, Any] | None = None
    notes: CommitMetadata = field(default_factory=dict)

    def appended_since(self, previous: "Version") -> "Version | None":
        """Return this version with only the paths appended since `previous`, or None if its data was rewritten."""
        num_previous_paths = len(previous.paths)
        return (
            replace(self, paths=self.paths[num_previous_paths:])
            if self.paths[:num_previous_paths] == previous.paths
            else None
        )


class Table:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")

    def current(self) -> Version:
        """Return the latest version, or version 0 if the table doesn't exist."""
        name = self._versions.last_name("*.json")
        return self.version(int(name.removesuffix(".json"))) if name else Version()

    def version(self, number: int) -> Version:
        manifest = Version(
            **json.loads(self._versions.read_text(_version_file_name(number)))
        )
        return replace(
            manifest,
            paths=[
                path if "/" in path else self.data.path_of(path)
                for path in manifest.paths
            ],
        )

    def exists(self) -> bool:
        return self.current().number > 0

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, defaulting to the current one. Later writes don't affect the returned DataFrame."""
        version = version or self.current()
        if version.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(version.schema)
        if version.paths:
            return self.spark.read.schema(schema).parquet(*version.paths)
        null_columns = [
            lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return self.spark.range(0).select(*null_columns).limit(0)

    def appended_between(self, start_version: int, end_version: int) -> Version | None:
        """Return a version with the paths appended in (`start_version`, `end_version`], even if since compacted.

        Return None if `start_version` is 0, the table was overwritten in that range, or one of the paths is missing.
        """
        if not start_version:
            return None
        previous, paths = self.version(start_version), []
        if increment := self.version(end_version).appended_since(previous):
            return increment
        for version in map(self.version, range(start_version + 1, end_version + 1)):
            if increment := version.appended_since(previous):
                paths += increment.paths
            elif version.notes.get("compacted") == previous.notes.get("compacted"):
                return None
            previous = version
        return (
            replace(previous, paths=paths)
            if all(self.data.has(path.rpartition("/")[2]) for path in paths)
            else None
        )

    def commit_stream(self, **options: str) -> DataFrame:
        """Stream the `number` of each version as it is committed."""
        return (
            self.spark.readStream.schema("number long")
            .options(**options)
            .json(self._versions.path)
        )

    def create_if_missing(self, schema: StructType, paths: Sequence[str] = ()) -> None:
        """Create the table if it doesn't exist, either empty or referencing existing Parquet `paths` in place."""
        current_version = self.current()
        if current_version.number == 0:
            self._commit(current_version, list(paths), schema.jsonValue(), None)

    def replace(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        base: Version | None = None,
    ) -> None:
        """Overwrite the table with `df`. If `df` was derived from a version of this table, pass that as `base`."""
        base = base or self.current()
        self._commit(base, [self._written(df)], df.schema.jsonValue(), metadata)

    def append(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        base: Version | None = None,
    ) -> None:
        """Append `df`, which must match the table schema, without rewriting existing data.

        An empty append to an existing table commits no new version unless it carries `metadata`, so downstream
        tables stay up to date.
        """
        base = base or self.current()
        if base.schema and df.dtypes != (
            expected_dtypes := self.read(Version(schema=base.schema)).dtypes
        ):
            raise ValueError(
                f"{self.path} has the columns {expected_dtypes}, not {df.dtypes}"
            )
        staged = Version(
            paths=[self._written(df)], schema=base.schema or df.schema.jsonValue()
        )
        new_paths = [] if self.read(staged).isEmpty() else staged.paths
        if new_paths or metadata or not base.schema:
            self._commit(base, base.paths + new_paths, staged.schema, metadata)

    def adopt(self, folder: Folder, name: str, base: Version) -> None:
        """Append Parquet files that this job just wrote to `name` in `folder` by moving them into the table."""
        target_name = uuid.uuid4().hex
        self.data.create_if_missing()
        folder.rename(name, target_name, into=self.data)
        self._commit(
            base, [*base.paths, self.data.path_of(target_name)], base.schema, None
        )

    def compact(self, min_folders: int = 64) -> None:
        """Merge the directories appended since the last compaction into one, if there are at least `min_folders`."""
        base = self.current()
        last_compacted = base.notes.get("compacted")
        start_index = 1 + next(
            (
                i
                for i, path in enumerate(base.paths)
                if path.endswith(f"/{last_compacted}")
            ),
            0,
        )
        if len(base.paths) - start_index >= min_folders:
            compacted_path = self._written(
                self.read(replace(base, paths=base.paths[start_index:]))
            )
            self._commit(
                base,
                [*base.paths[:start_index], compacted_path],
                base.schema,
                {"compacted": compacted_path.rpartition("/")[2]},
            )

    def annotate(self, metadata: CommitMetadata, base: Version | None = None) -> None:
        """Commit a metadata update without changing the data."""
        base = base or self.current()
        self._commit(base, base.paths, base.schema, metadata)

    def superseded_paths(self) -> list[str]:
        """List data directories not referenced by the current version. They can be deleted once all jobs finish."""
        active_paths = set(self.current().paths)
        return [
            path
            for path in map(self.data.path_of, self.data.names("*"))
            if path not in active_paths
        ]

    def _written(self, df: DataFrame) -> str:
        path = self.data.path_of(uuid.uuid4().hex)
        df.write.parquet(path)
        return path

    def _commit(
        self,
        base: Version,
        paths: list[str],
        schema: dict[str, Any] | None,
        metadata: CommitMetadata | None,
    ) -> None:
        """Write the next manifest. Paths under `data/` are relative so the warehouse can be moved or copied."""
        manifest_paths = [path.removeprefix(self.data.path_of("")) for path in paths]
        version = Version(
            base.number + 1, manifest_paths, schema, base.notes | (metadata or {})
        )
        self._versions.publish_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"
