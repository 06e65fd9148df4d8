"""File system utilities for any storage backend that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def list_file_metadata(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Return the size and modification time of each data file at a path, keyed by its full URI.

    Unlike the path string, the result is the same for equivalent paths and changes when the content does.
    """
    files = spark.read.format("binaryFile").load(path).select("_metadata.*")
    metadata = files.selectExpr(
        "file_path", "array(file_size, unix_millis(file_modification_time))"
    )
    return dict(sorted(metadata.collect()))


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(str(path)).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._entry(name))

    def has_file(self, name: str) -> bool:
        """Return whether the named entry exists and is a regular file."""
        return self.has(name) and self._files.getFileStatus(self._entry(name)).isFile()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(entry.getPath().getName() for entry in self._matches(pattern))

    def last_name(self, pattern: str) -> str | None:
        """Return the last name matching a glob pattern, if any. Hadoop sorts matches, so only one is fetched."""
        entries = self._matches(pattern)
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file atomically."""

        def write_file(path: str) -> None:
            stream = self._files.create(self._hadoop_path(path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        self.publish(name, write_file)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` on a hidden staging path, then publish the output with a single rename.

        An interrupted write stays under its hidden name, so readers never see partial output. An existing
        entry is never overwritten.
        """
        staging_name = f"_draft-{uuid.uuid4().hex}"
        write_fn(self / staging_name)
        if self.has(name):
            raise FileExistsError(
                f"{self / name} exists already; is another run writing here?"
            )
        if not self._files.rename(self._entry(staging_name), self._entry(name)):
            raise OSError(f"could not rename {self / staging_name} to {self / name}")

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the Spark application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._entry(name))
        self._files.deleteOnExit(self._entry(name))
        return self / name

    def remove(self) -> None:
        """Delete the directory recursively. Use only on scratch directories created by this application."""
        self._files.delete(self._hadoop_path(self.path), True)

    def _entry(self, name: str):
        return self._hadoop_path(self / name)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._entry(pattern)) or []
