"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

from __future__ import annotations

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write Parquet to a new folder. Even at level 1, Zstandard halves the hex keys that Snappy cannot compress."""
    writer = df.write.option("parquet.compression.codec.zstd.level", 1)
    writer.parquet(path, partitionBy=partition_by, compression="zstd")


def uri_to_path(uri: str) -> str:
    """Convert a file URI reported by Spark to the path format used by ``Folder``."""
    return unquote(uri).replace(":///", ":/", 1)


class Folder:
    """A folder on a Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(location).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._fs.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match ``pattern``."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._child(pattern)) or []
        ]

    def size(self) -> int:
        """Return the total size of all files in the folder, in bytes."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            error_type = FileExistsError if self._fs.exists(target_path) else OSError
            raise error_type(f"cannot create {self.path}/{name}")

    def new_subfolder(self, prefix: str) -> ManagedFolder:
        """Allocate a subfolder path with a unique random name."""
        return ManagedFolder(self, prefix)


class ManagedFolder:
    """A randomly named folder owned by the current run. The library never deletes any other folder."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        self._parent = parent
        self._name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent.path}/{self._name}"

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete the folder, or only ``subfolder`` if given (must start with ``/``)."""
        self._parent._fs.delete(self._parent._child(self._name + subfolder), True)
