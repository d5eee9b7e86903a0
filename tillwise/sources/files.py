"""File operations on any storage that Spark can access (local, HDFS, object stores)."""

import re
import time

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


class Location:
    """A file or directory, accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total bytes of all files at or under this path, which may be a glob."""
        statuses = self._system.globStatus(self._path) or []
        return sum(
            self._system.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def children(self, pattern: str) -> list[str]:
        """Return the sorted names of this directory's entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_child(self, pattern: str) -> str | None:
        """Return the last name that ``children`` would list, without fetching the others."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            content = getattr(self._jvm, "org.apache.commons.io.IOUtils").toByteArray(
                stream
            )
        finally:
            stream.close()
        return bytes(content).decode("utf-8-sig")

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, path: str) -> None:
        """Rename to ``path``, failing if it already exists."""
        target = self._new_path(path)
        if self._system.exists(target):
            raise FileExistsError(path)
        if not self._system.rename(self._path, target):
            raise OSError(f"Could not move {self._path.toString()} to {path}")

    def touch(self) -> None:
        """Set the modification time to now, if the file system supports it."""
        self._system.setTimes(self._path, time.time_ns() // 1_000_000, -1)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted when the application exits."""
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def delete(self) -> None:
        """Delete recursively. Intended for scratch directories created by this run."""
        self._system.delete(self._path, True)

    def _matches(self, pattern: str):
        escaped_dir = escape_glob(self._path.toString())
        return self._system.globStatus(self._new_path(f"{escaped_dir}/{pattern}")) or []
