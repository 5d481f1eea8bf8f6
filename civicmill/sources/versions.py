"""Versioned folders: each version is a full snapshot in a subfolder, and a pointer file marks the current one."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from civicmill.sources.filesystem import SharedPath


class VersionConflictError(OSError):
    """Raised when a concurrent writer publishes a version first."""


class VersionLog:
    """Tracks a folder's ``v<n>-<tag>`` versions through numbered pointer files in its ``current`` subfolder.

    A version is written to its final location, invisible to readers, and committed by creating the next pointer
    file. The highest-numbered pointer is current. No atomic directory rename is needed, so commits are equally safe
    and fast on object stores. Nothing is ever deleted, including orphaned files from interrupted writes.

    ``original`` is the location of version 0, which is current until the first version is published.
    """

    def __init__(
        self, spark: SparkSession, folder: str, original: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._original = original

    def latest(self) -> int:
        """Return the current version number."""
        pointers = SharedPath(self.spark, f"{self.folder}/current").child_names()
        return max(map(int, filter(str.isdecimal, pointers)), default=0)

    def location(self, version: int | None = None) -> str:
        """Return the location of a version, defaulting to the current one."""
        name = self._name(self.latest() if version is None else version)
        return f"{self.folder}/{name}" if name else self._original

    def publish(
        self, write_fn: Callable[[str], object], after: int | None = None
    ) -> int:
        """Write a new folder with ``write_fn``, commit it as the current version, and return the version number.

        Fails if the base version (``after``, by default the current one) has been superseded in the meantime.
        Simultaneous commits are detected on HDFS and on mounts that support hard links, but not on S3.
        """
        version = (self.latest() if after is None else after) + 1
        name = f"v{version}-{uuid.uuid4().hex[:12]}"
        write_fn(f"{self.folder}/{name}")
        return self._point(version, name)

    def restore(self, version: int) -> int:
        """Restore an earlier version under the next version number, without copying data."""
        return self._point(self.latest() + 1, self._name(version))

    def _name(self, version: int) -> str:
        if not (self._pointer(version).exists() if version else self._original):
            raise FileNotFoundError(f"{self.folder} has no version {version or 'yet'}")
        return self._pointer(version).read_text() if version else ""

    def _point(self, version: int, name: str) -> int:
        try:
            self._pointer(version).create_whole(name)
        except FileExistsError as exc:
            raise VersionConflictError(
                f"another writer published version {version} of {self.folder} first"
            ) from exc
        return version

    def _pointer(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/current/{version:06}")


def get_table_versions(spark: SparkSession, path: str) -> VersionLog:
    """Return a Parquet table's version log, stored in a hidden subfolder or alongside a single-file table."""
    path = str(path).rstrip("/")
    return VersionLog(
        spark,
        (
            f"{path}.versions"
            if SharedPath(spark, path).is_file()
            else f"{path}/_versions"
        ),
        path,
    )
