"""File operations that the DataFrame API lacks, implemented with the Hadoop FileSystem API."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_replace

_SCHEME_AND_HOST = "^[^/]*(//[^/]*)?"


class Folder:
    """A folder on a local disk, in HDFS or in an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        filesystem, path = self._locate()
        return filesystem.exists(path)

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        filesystem, path = self._locate()
        filesystem.mkdirs(path)

    def create_temporary(self, name: str) -> Folder:
        """Create a new subfolder that is deleted when the application exits."""
        filesystem, path = self._locate(name)
        if filesystem.exists(path):
            raise FileExistsError(f"{self.path}/{name}")
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)
        return self / name

    def uri(self) -> str:
        """Return the fully qualified URI, which tasks need to access the folder."""
        filesystem, path = self._locate()
        return filesystem.makeQualified(path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        filesystem, path = self._locate(pattern)
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString() for status in filesystem.globStatus(path) or []
        )
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Lazily fetch the names of direct children that match a glob pattern, in descending order."""
        filesystem, path = self._locate(pattern)
        return (
            status.getPath().getName()
            for status in reversed(filesystem.globStatus(path) or [])
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        filesystem, path = self._locate()
        return filesystem.getContentSummary(path).getLength()

    def directly_holds(self, file_uri: Column) -> Column:
        """Return a predicate for whether a file is a direct child. Assumes the file is somewhere under this folder."""
        depth = re.sub(_SCHEME_AND_HOST, "", self.uri()).rstrip("/").count("/") + 1
        return regexp_replace(file_uri, _SCHEME_AND_HOST, "").rlike(
            f"^(/[^/]*){{{depth}}}$"
        )

    def remove_if_empty(self) -> None:
        """Delete the folder if it is empty. Intended for a folder that the caller has just created."""
        filesystem, path = self._locate()
        if not self.glob("*"):
            filesystem.delete(path, False)

    def move_to(self, target: Folder) -> None:
        """Rename the folder. The target must not exist."""
        filesystem, path = self._locate()
        if target.exists() or not filesystem.rename(path, target._locate()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small text file. Never overwrites an existing file."""
        filesystem, path = self._locate(name)
        _, temp_path = self._locate(f".{name}.partial")
        stream = filesystem.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if filesystem.exists(path) or not filesystem.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name}")

    def read_text(self, name: str) -> str | None:
        """Read a small text file, or return None if it doesn't exist."""
        filesystem, path = self._locate(name)
        if not filesystem.exists(path):
            return None
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _locate(self, name: str | None = None):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}" if name else self.path
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
