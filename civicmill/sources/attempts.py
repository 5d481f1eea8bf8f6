"""Commit protocol for tasks that write output files with custom names."""

import contextlib
import posixpath
import re
import uuid
from collections.abc import Iterable
from typing import Self

from civicmill.operators.extraction import describe_failure
from civicmill.sources.filesystem import open_location, is_safe_relative_path

ATTEMPT_FOLDER_PATTERN = re.compile("_attempt-[0-9a-f]{32}")


class TaskAttempt:
    """Context manager that stages and commits the output files of one task attempt.

    :meth:`stage` writes to a per-attempt staging directory, and :meth:`commit` renames fully written files to their
    final paths. Uncommitted files are discarded on exit. Final paths are never opened for writing, so a failed, killed
    or speculative attempt cannot corrupt a file: readers see a complete old or new version. A killed process leaves
    behind only its ``_attempt-<tag>`` directory, which file listings ignore.
    """

    def __init__(self, location: str) -> None:
        self._filesystem, self._root = open_location(location)
        self._folder = f"{self._root}/_attempt-{uuid.uuid4().hex}"
        self._entries: list[dict] = []

    def __enter__(self) -> Self:
        self._filesystem.create_dir(self._folder)
        return self

    def __exit__(self, *_exc_info) -> None:
        with contextlib.suppress(OSError):
            self._filesystem.delete_dir(self._folder)

    def stage(self, name: str | None, chunks: Iterable[bytes]) -> None:
        """Write ``chunks`` to a staging file. A failed write is recorded and does not affect other files."""
        try:
            if not is_safe_relative_path(name):
                raise ValueError("the name is not a path inside the output folder")
            with self._filesystem.open_output_stream(
                f"{self._folder}/{len(self._entries)}"
            ) as stream:
                result = {"n_bytes": sum(map(stream.write, chunks))}
        except (OSError, ValueError) as exc:
            result = {"error": describe_failure(exc)}
        self._entries.append({"file_name": name} | result)

    def commit(self) -> list[dict]:
        """Publish the staged files. Return each ``file_name`` with its ``n_bytes`` or ``error``, in staging order."""
        entries, self._entries = self._entries, []
        return [
            entry if "error" in entry else self._publish(index, entry)
            for index, entry in enumerate(entries)
        ]

    def _publish(self, index: int, entry: dict) -> dict:
        name = entry["file_name"]
        try:
            if "/" in name:
                self._filesystem.create_dir(posixpath.dirname(f"{self._root}/{name}"))
            self._filesystem.move(f"{self._folder}/{index}", f"{self._root}/{name}")
        except (OSError, ValueError) as exc:
            return {"file_name": name, "error": describe_failure(exc)}
        return entry
