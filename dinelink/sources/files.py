"""Directory operations on any file system accessible to Spark."""

import uuid

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A thin wrapper around the Hadoop FileSystem API for one directory. It never deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(path)
        self._file_system = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._file_system.makeQualified(location).toString()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create_if_missing(self) -> None:
        location = self._hadoop_path(self.path)
        if not self._file_system.exists(location):
            self._file_system.mkdirs(location)

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically."""
        temp_name = self.draft_name()
        stream = self._file_system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def publish_rows(self, name: str, df: DataFrame) -> None:
        """Write a new Parquet directory that is visible to batch and streaming readers only once complete."""
        temp_name = self.draft_name()
        df.write.parquet(self.path_of(temp_name))
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str, into: "Folder | None" = None) -> None:
        """Rename an entry, optionally moving it to another directory on the same file system."""
        into = into or self
        if into.has(new_name):
            raise FileExistsError(into.path_of(new_name))
        if not self._file_system.rename(self._entry(name), into._entry(new_name)):
            raise OSError(f"could not rename {self.path_of(name)} to {new_name}")

    @staticmethod
    def draft_name() -> str:
        """Generate a unique temporary name that Spark readers ignore."""
        return f"_draft-{uuid.uuid4().hex}"

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))

    def _matches(self, pattern: str):
        return self._file_system.globStatus(self._entry(pattern)) or []
