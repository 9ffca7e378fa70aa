"""Directory listing and small marker file I/O on any file system that Spark can write to."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession

# File names that Spark's readers ignore, and the subset of those that Spark itself writes.
_IGNORED_FILES_GLOB = "{[._]*,*._COPYING_}"
_MARKER_FILE_PATTERN = re.compile(r".*/(_SUCCESS|\.[^/]*\.crc)")


class HadoopFolder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_of(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        if not self._files.exists(self._root):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        ]

    def uri(self) -> str:
        """Return the fully qualified URI, for use by libraries without the Hadoop configuration."""
        return self._files.makeQualified(self._root).toUri().toASCIIString().rstrip("/")

    def depth(self) -> int:
        """Return the directory's depth below the file system root."""
        return self._files.makeQualified(self._root).depth()

    def hidden_from_spark(self) -> list[str]:
        """Recursively list the paths that Spark's readers would skip, excluding marker files."""
        hidden_paths, glob_prefix = [], ""
        while self._glob(f"{glob_prefix}*"):
            hidden_paths += [
                entry.getPath().toString()
                for entry in self._glob(glob_prefix + _IGNORED_FILES_GLOB)
            ]
            glob_prefix += "*/"
        return sorted(
            {path for path in hidden_paths if not _MARKER_FILE_PATTERN.fullmatch(path)}
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_of(self._root, name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subdirectory."""
        return self._files.getContentSummary(
            self._path_of(self._root, name)
        ).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path_of(self._root, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write `text` to a new file. Raises an error if the file already exists."""
        with closing(
            self._files.create(self._path_of(self._root, name), False)
        ) as stream:
            stream.write(text.encode())

    def _glob(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._path_of(self._root, pattern)) or ()
