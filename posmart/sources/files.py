"""File utilities that work on any file system supported by Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Folders allocated by this process for its own writes. Nothing outside them is ever deleted.
_own_folders: set[str] = set()


class HadoopFileSystem:
    """Hadoop FileSystem wrapper using the session's configuration. Only deletes paths owned by this process."""

    def __init__(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(jvm, "org.apache.hadoop.fs.FileUtil")
        self._arrays = getattr(jvm, "org.apache.commons.lang3.ArrayUtils")

    def qualify(self, location: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def size(self, location: str) -> int:
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def modified(self, location: str) -> datetime:
        fs, path = self._resolve(location)
        return datetime.fromtimestamp(
            fs.getFileStatus(path).getModificationTime() / 1000, UTC
        )

    def make_folder(self, location: str) -> None:
        fs, path = self._resolve(location)
        fs.mkdirs(path)

    def entries(self, location: str) -> list[str]:
        """Return a folder's sorted non-hidden entries, the path itself for a file, or an empty list if missing."""
        fs, path = self._resolve(location)
        if not fs.exists(path):
            return []
        # Fetch all paths as one string, "{a,b}": a Py4J call per entry takes seconds for years of daily partitions.
        joined_paths = self._arrays.toString(
            self._file_util.stat2Paths(fs.listStatus(path))
        )[1:-1]
        separator_pattern = f",(?={re.escape(fs.makeQualified(path).toString())}/)"
        paths = re.split(separator_pattern, joined_paths) if joined_paths else []
        return sorted(entry for entry in paths if _is_visible(entry))

    def walk(self, folder: str) -> Iterator[tuple[str, int, int]]:
        """Recursively yield the path, modification time in milliseconds and size of each non-hidden file."""
        fs, path = self._resolve(folder)
        for status in fs.listStatus(path):
            if not _is_visible(entry := status.getPath().toString()):
                continue
            if status.isDirectory():
                yield from self.walk(entry)
            else:
                yield entry, status.getModificationTime(), status.getLen()

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, location: str, text: str) -> None:
        self.write_bytes(location, text.encode())

    def write_bytes(self, location: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        fs, path = self._resolve(location)
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> bool:
        fs, path = self._resolve(source)
        return fs.rename(path, self._path(target))

    def new_folder(self, prefix: str) -> str:
        """Allocate a unique path starting with ``prefix`` that this process can write to and later delete."""
        folder = self.qualify(f"{prefix}{uuid.uuid4().hex[:12]}")
        _own_folders.add(folder)
        return folder

    def publish_text(self, folder: str, name: str, text: str) -> bool:
        """Atomically create a folder containing one file. Return False if another job created it first.

        A rename never overwrites a non-empty folder, so reading the file back shows which writer succeeded.
        """
        if self.exists(folder):
            return False
        staging_folder = self.new_folder(f"{folder.rpartition('/')[0]}/_")
        self.write_text(f"{staging_folder}/{name}", text)
        renamed = self.rename(staging_folder, folder)
        self.remove_own(staging_folder)
        published = self.read_text(f"{folder}/{name}") == text
        if published and renamed:
            _own_folders.add(folder)
        return published

    def remove_own(self, folder: str) -> bool:
        """Delete a folder owned by this process, or a direct child of one. Return False for any other path."""
        if (
            _own_folders.isdisjoint({folder, folder.rpartition("/")[0]})
            or base_name(folder) == ".."
        ):
            return False
        fs, path = self._resolve(folder)
        fs.delete(path, True)
        _own_folders.discard(folder)
        return True

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._conf), path


def base_name(location: str) -> str:
    return location.rpartition("/")[2]


def literal_path(location: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def _is_visible(location: str) -> bool:
    return not base_name(location).startswith(("_", "."))
