"""Helpers for directories and small files on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession

from haulview.functions.columns import quoted


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._path_class(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def parquet_name(self) -> str:
        """The Spark SQL identifier for these Parquet files, using the fully qualified path."""
        return f"parquet.{quoted(self._file_system.makeQualified(self._location).toString())}"

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._file_system.exists(self._location)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None."""
        entries = self._file_system.globStatus(
            self._path_class(_escape_glob(self.path), pattern)
        )
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._file_system.exists(self._path_class(self.child(name)))

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._file_system.open(self._path_class(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. It must not already exist."""
        if self.has(name):
            raise FileExistsError(self.child(name))
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(
            self._path_class(self.child(temp_name)), False
        )
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.move(temp_name, self.child(name))

    def move(self, name: str, path: str) -> None:
        """Move an entry to ``path`` on the same file system. The destination must not exist."""
        if not self._file_system.rename(
            *map(self._path_class, (self.child(name), path))
        ):
            raise OSError(f"could not write {path}")


class ManagedFolder(Folder):
    """A new, uniquely named directory under ``parent``. Only managed folders can be removed."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self.create()

    def remove(self) -> None:
        """Remove the directory recursively."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Remove the directory when the Spark application ends."""
        self._file_system.deleteOnExit(self._location)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
