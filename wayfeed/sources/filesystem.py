"""Directory listing and metadata file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from wayfeed.session import resolve_output_dir


class HadoopDirectory:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession) -> Iterator[str]:
        """Create a temporary directory under the shared directory and delete it on exit."""
        path = resolve_output_dir(spark, "scratch")
        temp_dir = cls(spark, path)
        temp_dir._fs.mkdirs(temp_dir._path)
        try:
            yield path
        finally:
            temp_dir._fs.delete(temp_dir._path, True)

    def uri(self, escaped: bool = False) -> str:
        """Return the fully qualified URI, optionally percent-encoded."""
        qualified_path = self._fs.makeQualified(self._path)
        return (
            qualified_path.toUri().toASCIIString()
            if escaped
            else qualified_path.toString()
        )

    def arrow_uri(self) -> str:
        """Return the URI for tasks using ``pyarrow.fs``, which expects ``s3:`` instead of ``s3a:`` or ``s3n:``."""
        return re.sub("^s3[an]:", "s3:", self.uri(escaped=True))

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._fs.isDirectory(self._path)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._fs.exists(self._to_path(self._path, name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_note(self, name: str) -> Any:
        """Read and parse a JSON metadata file."""
        stream = self._fs.open(self._to_path(self._path, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, content: Any) -> None:
        """Atomically create a JSON metadata file."""
        self.write_file(name, json.dumps(content, default=str).encode() + b"\n")

    def write_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._to_path(self._path, f"_draft-{uuid.uuid4().hex}")
        target_path = self._to_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was written by another run"
            )

    def _matches(self, pattern: str) -> Sequence[Any]:
        return self._fs.globStatus(self._to_path(self._path, pattern)) or []
