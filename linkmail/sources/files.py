"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import SparkSession

# By default, a file stream ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Disable glob expansion so paths are treated literally, as Spark's own file streams do.
NO_GLOB_OPTIONS = {"__globPaths__": "false"}


class ListedFile(NamedTuple):
    modified_ms: int
    name: str
    size: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A path to a file or directory, which may not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = _get_hadoop_class(spark, "Path")(str(path))
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    @property
    def pattern(self) -> str:
        """The glob-escaped URI, for use with Spark readers."""
        return escape_glob(self.uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def files(self, glob: str) -> list[ListedFile]:
        """List files matching ``glob``, non-recursively. A file path lists only itself."""
        glob_filter = _get_hadoop_class(self._spark, "GlobFilter")(glob)
        statuses = self._fs.listStatus(self._path, glob_filter) if self.exists() else ()
        return [
            ListedFile(
                status.getModificationTime(),
                status.getPath().getName(),
                status.getLen(),
            )
            for status in statuses
            if status.isFile()
        ]

    def has_subfolders(self) -> bool:
        return any(status.isDirectory() for status in self._fs.listStatus(self._path))

    def child_names(self) -> list[str]:
        """Return sorted child names, fetched as one string to avoid a JVM round trip per entry."""
        if not self.exists():
            return []
        paths = _get_hadoop_class(self._spark, "FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        array_seq_class = _get_java_class(
            self._spark, "scala.collection.immutable.ArraySeq"
        )
        listing = array_seq_class.unsafeWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self.uri} to {target.uri}.")


def _get_hadoop_class(spark: SparkSession, name: str):
    return _get_java_class(spark, f"org.apache.hadoop.fs.{name}")


@lru_cache(maxsize=8)
def _get_java_class(spark: SparkSession, name: str):
    """Look up a JVM class. Cached because the lookup is slower than most file operations."""
    return getattr(spark._jvm, name)
