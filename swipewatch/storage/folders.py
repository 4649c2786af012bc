"""Helpers for Spark's configured Hadoop file system. These operations never delete files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. The directory may not exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        jvm = spark.sparkContext._jvm
        self._path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._path(location)
        self._files = self._folder.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._folder)

    def names(self) -> list[str]:
        """List the names of the directory's entries in sorted order."""
        if not self._files.exists(self._folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._folder)
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._files.exists(self._path(self._folder, name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._path(self._folder, f"_{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._path(self._folder, name)
        ):
            raise FileExistsError(f"{self._folder.toString()}/{name}")
