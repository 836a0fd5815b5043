"""Basic file operations on any file system Spark is configured for."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 16


class Location:
    """A path on a Hadoop file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str, replace: bool = False) -> None:
        """Write a file, creating parent directories. Fails if it exists, unless ``replace``."""
        with closing(self._system.create(self._path, replace)) as stream:
            stream.write(text.encode())

    def write_joined(self, part_files: Iterable[Location]) -> None:
        """Concatenate ``part_files`` into this file, streaming through a fixed-size buffer."""
        copy_bytes = getattr(self._spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with closing(self._system.create(self._path, True)) as target:
            for part_file in part_files:
                with closing(part_file._system.open(part_file._path)) as source:
                    copy_bytes(source, target, _COPY_BUFFER_BYTES, False)

    def rename_if_free(self, target: Location) -> bool:
        """Rename this file unless ``target`` exists, and return whether it was renamed."""
        return not target.exists() and self._system.rename(self._path, target._path)

    def remove_tree(self) -> None:
        """Delete this directory recursively. Use only on the current job's scratch directories."""
        self._system.delete(self._path, True)
