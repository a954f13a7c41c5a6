"""File listing and small text file I/O on any file system that the Spark session can access."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file. Local file systems do not, so renames need a lock.
_RENAME_LOCK = threading.Lock()
_LINE_CHUNK_BYTES = 4096


class TemporaryFolder(NamedTuple):
    path: str
    remove: Callable[[], bool]


class FileEntry(NamedTuple):
    """A file or directory. `folder` is relative to the listing root; `path` is the full path."""

    folder: str
    file_name: str
    path: str
    is_directory: bool
    size: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark readers treat paths as patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """A wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path(path)).toUri().getPath()

    def uri(self, path: str) -> str:
        """Return the qualified URI, as Spark readers report it in `_metadata.file_path`."""
        return (
            self._path(self._files.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def entries(self, folder: str, relative_dir: str = "") -> list[FileEntry]:
        """Return all direct children, sorted, including hidden ones; [] if `folder` is missing."""
        statuses = (
            self._files.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        metadata = [
            (s.getPath().toString(), s.isDirectory(), s.getLen()) for s in statuses
        ]
        return sorted(
            FileEntry(relative_dir, path.rpartition("/")[2], path, *rest)
            for path, *rest in metadata
        )

    def tree(self, folder: str, relative_dir: str = "") -> list[FileEntry]:
        """List all files under a folder recursively."""
        files = []
        for entry in self.entries(folder, relative_dir):
            relative_path = f"{relative_dir}/{entry.file_name}".lstrip("/")
            files += (
                self.tree(entry.path, relative_path) if entry.is_directory else [entry]
            )
        return files

    def first_line(self, path: str) -> str:
        """Return the first line, stripped of its LF or CRLF, without reading the whole file."""
        chunks = []
        with closing(self._files.open(self._path(path))) as stream:
            while chunk := stream.readNBytes(_LINE_CHUNK_BYTES):
                chunks.append(chunk)
                if b"\n" in chunk:
                    break
        return (
            b"".join(chunks)
            .partition(b"\n")[0]
            .removesuffix(b"\r")
            .decode(errors="replace")
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob pattern; [] if `folder` is missing."""
        return [status.getPath().getName() for status in self._glob(folder, pattern)]

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the last result of `names` without fetching the others from the JVM."""
        statuses = self._glob(folder, pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_pending-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content)
        with _RENAME_LOCK:
            created = not self._files.exists(target_path) and self._files.rename(
                temp_path, target_path
            )
        if not created:
            self._files.delete(temp_path, False)
            raise FileExistsError(path)

    def make_temporary_folder(self, parent: str, prefix: str) -> TemporaryFolder:
        """Create a uniquely named folder that is deleted at Spark shutdown at the latest."""
        folder = self._files.makeQualified(
            self._path(parent, f"{prefix}-{uuid.uuid4().hex}")
        )
        self._files.mkdirs(folder)
        self._files.deleteOnExit(folder)
        return TemporaryFolder(
            folder.toString(), lambda: self._files.delete(folder, True)
        )

    def _glob(self, folder: str, pattern: str):
        return self._files.globStatus(self._path(escape_glob(folder), pattern)) or []
