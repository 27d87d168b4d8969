"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(str(location))
        self._system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._system.makeQualified(path).toString()

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def names(self, subfolder: str = "") -> list[str]:
        entries = self._system.listStatus(self._path(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, or raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._path(name)):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self.location}/{name}")
