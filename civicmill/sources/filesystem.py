"""Lightweight metadata operations on any file system configured for the Spark session."""

import errno
import io
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_READ_CHUNK_BYTES = 8 << 20
# Error codes returned by mounts that do not support hard links.
_LINK_UNSUPPORTED_ERRNOS = {errno.EPERM, errno.ENOSYS, errno.EOPNOTSUPP, errno.EXDEV}


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API, like the paths Spark reads and writes."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, with scheme and authority, as Spark's file sources report it."""
        return self._filesystem.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def is_file(self) -> bool:
        return self._filesystem.isFile(self._path)

    def size(self) -> int:
        return self._filesystem.getFileStatus(self._path).getLen()

    def make_folder(self) -> None:
        self._filesystem.mkdirs(self._path)

    def child_names(self) -> list[str]:
        """Return the names of the directory's immediate children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._path)
        ]

    def children(self) -> Iterator[str]:
        """Yield the names of the directory's immediate children, paginating lazily where the storage supports it."""
        entries = self._filesystem.listStatusIterator(self._path)
        while entries.hasNext():
            yield entries.next().getPath().getName()

    def read_text(self) -> str:
        stream = self._filesystem.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._filesystem.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_whole(self, text: str) -> None:
        """Atomically create the file with ``text``, or raise ``FileExistsError`` if it already exists.

        Exactly one concurrent writer succeeds, provided the storage supports hard links or never overwrites on rename.
        """
        temp_file = SharedPath(
            self._spark,
            f"{self.qualified().rpartition('/')[0]}/.draft-{uuid.uuid4().hex}",
        )
        temp_file.write_text(text)
        try:
            temp_file.link(self.qualified())
        except io.UnsupportedOperation:
            temp_file.rename(self.qualified())
        finally:
            self._filesystem.delete(temp_file._path, False)

    def link(self, target: str) -> None:
        """Create a hard link at ``target``. Unlike a rename on a mounted file system, this never overwrites a file."""
        locations = [self.qualified(), SharedPath(self._spark, target).qualified()]
        if not all(location.startswith("file:") for location in locations):
            raise io.UnsupportedOperation(f"{target} is not on a mounted file system")
        try:
            os.link(*(location.removeprefix("file:") for location in locations))
        except OSError as exc:
            if exc.errno in _LINK_UNSUPPORTED_ERRNOS:
                raise io.UnsupportedOperation(
                    f"the file system of {target} has no hard links"
                ) from exc
            raise

    def rename(self, target: str) -> None:
        """Rename this path to ``target``, which must not already exist."""
        destination = SharedPath(self._spark, target)
        if destination.exists() or not self._filesystem.rename(
            self._path, destination._path
        ):
            exc_type = FileExistsError if destination.exists() else OSError
            raise exc_type(f"could not rename {self.qualified()} to {target}")


def resolve_task_location(spark: SparkSession, path: str) -> str:
    """Return the fully qualified location for tasks to open with :func:`open_location`.

    PyArrow does not use Spark's Hadoop configuration, so this fails fast on storage that only Spark can access.
    """
    shared_path = SharedPath(spark, path)
    try:
        filesystem, arrow_path = open_location(shared_path.qualified())
        if (
            shared_path.exists()
            and filesystem.get_file_info(arrow_path).type == fs.FileType.NotFound
        ):
            raise FileNotFoundError("it does not find what Spark finds there")
    except (OSError, pa.ArrowException) as exc:
        raise OSError(
            f"PyArrow cannot reach {path}, which tasks have to open with it: {exc}"
        ) from exc
    return shared_path.qualified()


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified location, for use inside tasks."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def is_safe_relative_path(name: str | None) -> bool:
    """Return whether ``name`` is a normalized relative path that cannot traverse outside its base directory."""
    return (
        bool(name) and "\0" not in name and {"", ".", ".."}.isdisjoint(name.split("/"))
    )


def read_range(
    filesystem: fs.FileSystem, path: str, start: int, end: int
) -> Iterator[bytes]:
    """Yield the byte range ``[start, end)`` of a file in chunks of bounded size."""
    with filesystem.open_input_file(path) as source:
        yield from (
            source.read_at(min(_READ_CHUNK_BYTES, end - pos), pos)
            for pos in range(start, end, _READ_CHUNK_BYTES)
        )
