"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import re
import uuid
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Entry(NamedTuple):
    name: str
    size: int
    is_folder: bool


class File(NamedTuple):
    name: str
    size: int
    modified_millis: int


# Matches the output of Hadoop's FileStatus.toString().
_FILE_STATUS_PATTERN = re.compile(
    r"(?s)\{path=(.*?); isDirectory=(true|false)(?:; length=(\d+))?.*?; modification_time=(-?\d+)"
)


class Folder:
    """A folder on a Hadoop file system. Names are relative paths, and an empty name refers to the folder itself."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def uri_of(self, name: str) -> str:
        return f"{self.uri}/{name}" if name else self.uri

    def pattern_of(self, pattern: str) -> str:
        return f"{escape_glob(self.uri)}/{pattern}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def count_matches(self, pattern: str) -> int:
        return len(
            self._files.globStatus(self._new_path(self.pattern_of(pattern))) or ()
        )

    def entries(self, name: str = "") -> list[Entry]:
        """List a folder's direct children, excluding the hidden and marker files that Spark's readers skip."""
        children = [
            Entry(uri.rpartition("/")[2], int(size or 0), is_folder == "true")
            for uri, is_folder, size, _ in self._described(
                self._files.listStatus(self._path(name))
            )
        ]
        return sorted(
            entry for entry in children if not entry.name.startswith(("_", "."))
        )

    def all_files(self, name: str = "") -> list[File]:
        """List all files under a folder recursively, including hidden and empty files."""
        to_paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        statuses = self._files.listStatus(self._path(name))
        while any(
            is_folder == "true" for _, is_folder, _, _ in self._described(statuses)
        ):
            statuses = self._files.listStatus(to_paths(statuses))
        return [
            File(uri.removeprefix(self.uri).lstrip("/"), int(size), int(millis))
            for uri, _, size, millis in self._described(statuses)
        ]

    def is_folder(self, name: str) -> bool:
        return self._files.getFileStatus(self._path(name)).isDirectory()

    def size_of(self, name: str = "") -> int:
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically by writing and renaming a temporary file. Return False if the target exists."""
        temp_path = self._path(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(name) and self._files.rename(temp_path, self._path(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Raise `OSError` if the target exists or the rename fails."""
        self._files.mkdirs(self._path(new_name).getParent())
        if self.exists(new_name) or not self._files.rename(
            self._path(name), self._path(new_name)
        ):
            raise OSError(f"couldn't rename {self.uri_of(name)} to {new_name}")

    def _described(self, statuses: JavaObject) -> list[tuple[str, ...]]:
        """Parse a FileStatus array, fetching it from the JVM in one Py4J call instead of several per element."""
        parsed = _FILE_STATUS_PATTERN.findall(
            getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(statuses)
        )
        if len(parsed) != len(statuses):
            raise OSError(f"couldn't read the listing of {self.uri}")
        return parsed

    def _path(self, name: str) -> JavaObject:
        return self._new_path(self.uri_of(name))


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted by `remove` or on application exit, unless `keep` is called."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._files.mkdirs(self._path(""))
        self._files.deleteOnExit(self._path(""))

    def keep(self) -> None:
        self._files.cancelDeleteOnExit(self._path(""))

    def remove(self) -> None:
        self._files.delete(self._path(""), True)
        self._files.cancelDeleteOnExit(self._path(""))
