"""Path utilities backed by the same file systems that Spark reads and writes."""

import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a ``SharedPath.uri``, for Python code that runs on executors."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class SharedPath:
    """A file or folder on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the absolute URI, which resolves to the same location on every executor."""
        return self._filesystem.makeQualified(self._path).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return the fully qualified path in the form that Spark's readers and writers expect."""
        return self._filesystem.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._filesystem.getContentSummary(self._path).getLength()

    def children(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the folder's entries that match a glob pattern."""
        statuses = self._filesystem.globStatus(self._path.suffix(f"/{pattern}")) or []
        return sorted(status.getPath().getName() for status in statuses)

    def create_file(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._filesystem.create(self._path, False).close()

    def read_bytes(self) -> bytes:
        stream = self._filesystem.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._filesystem.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()


class TemporaryFolder(SharedPath):
    """A new, randomly named folder under ``parent``. It is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._filesystem.mkdirs(self._path)
        self._filesystem.deleteOnExit(self._path)

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)
