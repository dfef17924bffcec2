"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a mounted disk. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, subpath: str = "") -> list[str]:
        """Return the sorted entry names of this folder or `subpath`, or an empty list if it does not exist."""
        folder = self._child(subpath)
        if not self._system.exists(folder):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(folder)
        )

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._system.exists(self._child(name))

    def size(self, subpath: str = "") -> int:
        """Return the total size in bytes of this folder or `subpath`. The path may also point to a single file."""
        return self._system.getContentSummary(self._child(subpath)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        target_path = self._child(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within this folder. Raises `OSError` if the target exists or the rename fails."""
        target_path = self._child(new_name)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._child(name), target_path
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def make_temporary(self, name: str) -> str:
        """Create a temporary subfolder. Only that subfolder is deleted when the application exits."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._child(name)
        self._system.mkdirs(temp_path)
        self._system.deleteOnExit(temp_path)
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, name: str) -> Iterator[str]:
        """Create a temporary subfolder and yield its path. Only that subfolder is deleted when the block exits."""
        temp_path = self.make_temporary(name)
        try:
            yield temp_path
        finally:
            self.remove(name)

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Callers should only delete folders they created."""
        self._system.delete(self._child(name), True)
