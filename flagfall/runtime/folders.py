"""Folder operations on any Hadoop-compatible file system: HDFS, object stores or local disk."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet. Supports listing, reading and writing, but not deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute_path(self) -> str:
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path, which may be a glob pattern."""
        matches = self._file_system.globStatus(self._hadoop_path) or []
        return sum(
            (
                match.getLen()
                if match.isFile()
                else self._file_system.getContentSummary(match.getPath()).getLength()
            )
            for match in matches
        )

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it doesn't exist."""
        path = self._hadoop_path.suffix(f"/{name}")
        if not self._file_system.exists(path):
            return None
        stream = self._file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def hide(self, name: str) -> None:
        """Rename an entry with a leading dot so that Spark, Hive, Arrow and the shell ignore it."""
        source_path, hidden_path = (
            self._hadoop_path.suffix(f"/{prefix}{name}")
            for prefix in ("", f".{uuid.uuid4().hex[:8]}.")
        )
        if not self._file_system.rename(source_path, hidden_path):
            raise OSError(f"Could not hide {name} in {self.path}")

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically. A temporary file left by an interrupted run is harmless."""
        temp_path = self._hadoop_path.suffix(f"/.{name}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._file_system.rename(
            temp_path, self._hadoop_path.suffix(f"/{name}")
        ):
            raise OSError(f"Could not write {name} in {self.path}")


class NewFolder(Folder):
    """A folder that didn't exist before this run. The library only ever deletes folders of this type."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
