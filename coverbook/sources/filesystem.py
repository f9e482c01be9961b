"""Directory listing and small-file I/O on any file system Spark supports (HDFS, S3, local)."""

from __future__ import annotations

from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wraps the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._hadoop.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def partitions_in(self, directory: str, column: str) -> dict[str, str]:
        """Map each partition value to the path of its ``<column>=<value>`` subdirectory."""
        names = (
            name for name in self.names_in(directory) if name.startswith(f"{column}=")
        )
        return {name.partition("=")[2]: f"{directory}/{name}" for name in names}

    def modified_at(self, path: str) -> datetime:
        """Return a file's modification time as a naive UTC datetime."""
        mtime_ms = self._hadoop.getFileStatus(self._path(path)).getModificationTime()
        return datetime(1970, 1, 1) + timedelta(milliseconds=mtime_ms)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def make_folder(self, directory: str) -> None:
        self._hadoop.mkdirs(self._path(directory))

    def make_temporary_folder(self, parent: str) -> str:
        """Create a temporary directory under ``parent`` that is deleted on application exit."""
        temp_dir = f"{parent.rstrip('/')}/coverbook-{uuid4().hex}"
        self.make_folder(temp_dir)
        self._hadoop.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a new small file by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)
