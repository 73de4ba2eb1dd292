"""File system operations that Spark's readers and writers don't provide.

They use the session's Hadoop configuration, so every path that Spark accepts works here.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starloom import jvm


class FileSystem:
    """A wrapper around the Hadoop FileSystem API for metadata and small marker files."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = jvm.hadoop_path_class(spark)
        self._configuration = jvm.hadoop_configuration(spark)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the base name of every path that matches a glob pattern."""
        fs, hadoop_path = self._resolve(pattern)
        return [
            status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
        ]

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        fs, hadoop_path = self._resolve(pattern)
        return bool(fs.globStatus(hadoop_path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they don't exist."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a uniquely named temporary directory and delete it recursively on exit."""
        path = f"{parent}/temporary-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)

    def write_marker(self, path: str, text: str = "") -> None:
        """Create or overwrite a small text file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create or overwrite a small file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_marker(self, path: str) -> str | None:
        """Return the contents of a small text file, or ``None`` if it doesn't exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
