"""Utilities for small files and directories on any file system Spark can write to."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters so that Spark readers treat it as a literal path."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(uri))


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str = "*") -> list[str]:
        """List the entry names that match a glob pattern, in ascending order."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus(self._child(pattern))
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or ``None`` if nothing matches."""
        entries = self._files.globStatus(self._child(pattern))
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def create_until_exit(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        temp_dir = self._new_child(prefix)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new subdirectory that is deleted when the context exits."""
        temp_dir = self._new_child(prefix)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    def remove(self) -> None:
        """Recursively delete this directory. Only use this on a directory the caller created."""
        self._files.delete(self._path, True)

    def _new_child(self, prefix: str) -> JavaObject:
        child_dir = self._child(f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(child_dir)
        return child_dir

    def _child(self, name: str) -> JavaObject:
        return self._path_class(self._path, name)
