"""Path utilities and marker file I/O for any file system that Spark is configured for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from contextlib import closing
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop match `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def build_brace_glob(paths: Iterable[str]) -> str:
    """Build a brace glob for `paths` that Hadoop resolves without a directory listing.

    Each path must include a folder. Paths are escaped twice because Hadoop strips one level of
    escaping during brace expansion. Hadoop cannot match a colon, so paths with one are skipped.
    """
    escaped = (escape_glob(escape_glob(path)) for path in paths if ":" not in path)
    return (
        "{"
        + (",".join(path.replace(",", r"\,") for path in escaped) or "no/file")
        + "}"
    )


def partition_values(path: str) -> tuple[str, ...]:
    """Return the decoded partition values from the `name=value` segments of `path`."""
    return tuple(
        unquote(segment.partition("=")[2])
        for segment in path.split("/")
        if "=" in segment
    )


class Folder:
    """A folder accessed with the session's Hadoop configuration. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(self._settings)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def status(self, name: str) -> tuple[int, int] | None:
        """Return a file's size and modification time, or None if there is no such file."""
        file_status = (
            self._fs.getFileStatus(self._resolve(name)) if self.exists(name) else None
        )
        return (
            (file_status.getLen(), file_status.getModificationTime())
            if file_status and file_status.isFile()
            else None
        )

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI of this folder, including the scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the files and folders that match `pattern`."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        paths = (status.getPath().toString() for status in statuses or ())
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_line(self, name: str) -> str:
        """Read a file written by `write_line`, without the trailing newline."""
        with closing(self._fs.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode().removesuffix("\n")

    def write_line(self, name: str, line: str) -> None:
        """Atomically create a single-line file."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(f"{line}\n".encode())
        if self.exists(name) or not self._fs.rename(temp_path, self._resolve(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._resolve(name))
        self._fs.deleteOnExit(self._resolve(name))
        return f"{self.path}/{name}"

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
