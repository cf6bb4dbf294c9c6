"""Hadoop file system operations that the DataFrame API doesn't provide."""

import re
import uuid
from collections.abc import Iterator
from copy import copy

from pyspark.sql import SparkSession

# Matches the string representation of a Hadoop FileStatus.
_FILE_STATUS_PATTERN = re.compile(
    r"\{path=(.*?); isDirectory=(?:true|false; length=(\d+))", re.DOTALL
)


class Location:
    """A file or folder with an interface similar to ``pathlib.Path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(str(path))
        self._text = self._path.toString()
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child._text = f"{self}/{name}"
        child._path = self._to_path(child._text)
        return child

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(self._entries())

    def walk(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of every file in this folder."""
        for name, size in self._entries().items():
            if size is None:
                yield from (
                    (f"{name}/{path}", file_size)
                    for path, file_size in (self / name).walk()
                )
            else:
                yield name, size

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def copy_to(self, target: "Location") -> None:
        getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            self._files.getConf(),
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_as(self, target: "Location") -> None:
        """Atomically rename this path to ``target``, failing if the target already exists."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"{target} was written by another job in the meantime"
            )

    def _entries(self) -> dict[str, int | None]:
        """Map each entry name in this folder to its size, or to ``None`` for a subfolder."""
        # Fetch the listing as one string, since a JVM call per entry would be much slower.
        array_utils = getattr(self.spark._jvm, "org.apache.commons.lang3.ArrayUtils")
        matches = _FILE_STATUS_PATTERN.findall(
            array_utils.toString(self._files.listStatus(self._path))
        )
        return {
            path.rpartition("/")[2]: int(size) if size else None
            for path, size in matches
        }


class WorkFolder(Location):
    """A temporary folder owned by the current run, and the only kind that the library deletes.

    It is deleted when its ``with`` block exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/ledgerwatch-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        self._kept = False

    def __enter__(self) -> "WorkFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self._kept:
            self.remove()

    def keep(self) -> None:
        """Disable automatic cleanup on both ``with`` block exit and application exit."""
        self._kept = True
        self._files.cancelDeleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
