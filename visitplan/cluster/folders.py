"""File system operations that the DataFrame API lacks, for any storage Spark can access."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._to_path(path)
        self._system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        return [entry.getPath().getName() for entry in self._entries()]

    def count(self) -> int:
        """Return the number of entries. Much faster than fetching their names from the JVM."""
        return len(self._entries())

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it exists."""
        self._system.create(self._to_path(self._folder, name), False).close()

    def _entries(self) -> Sequence:
        return (
            self._system.listStatus(self._folder)
            if self._system.exists(self._folder)
            else []
        )


class TemporaryFolder(Folder):
    """A directory created and owned by this run, and deleted when the application exits."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._system.exists(self._folder):
            raise FileExistsError(path)
        self._system.mkdirs(self._folder)
        self._system.deleteOnExit(self._folder)

    def discard(self) -> None:
        """Delete the directory now instead of on exit."""
        self._system.delete(self._folder, True)
        self._system.cancelDeleteOnExit(self._folder)
