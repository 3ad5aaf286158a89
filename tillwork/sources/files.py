"""File utilities for any file system that Spark is configured to use."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, which resolves to the same location everywhere."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI, for non-Spark readers."""
        return self._system.makeQualified(self._path).toUri().toString()

    def names(self) -> list[str]:
        """List the entry names in this folder, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Atomically create this file with ``content``. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())
