"""A commit log that tracks the contents of an output, using optimistic concurrency control.

Each writer writes to its own folder, then commits metadata describing the new content under the next version number.
Uncommitted data is invisible to readers, so a job can safely fail or be retried at any point. Data is never
overwritten or deleted; cleanup of superseded folders is left to the storage retention policy.
"""

import json
import uuid
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from counterweight.sources.files import Folder

_COMMITS_DIR = "_commits"
# Stores a recent version number to avoid listing every commit.
_LATEST_HINT_PATH = f"{_COMMITS_DIR}/latest"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. The failed write has no effect and is safe to retry."""


class Version(NamedTuple):
    """A committed version. Before the first commit, ``number`` is 0 and ``content`` is None."""

    number: int
    content: Any

    def next_folder(self) -> str:
        """Generate a folder name for the next version that is unique across writers."""
        return f"version={self.number + 1:09d}-{uuid.uuid4().hex[:12]}"


class VersionLog:
    """An output's commit log. Finding the latest commit and appending a new one both take constant time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.root = Folder(spark, path)

    def latest(self) -> Version:
        """Return the latest committed version."""
        number = self._recent_number()
        while self.root.exists(f"{_commit_path(number + 1)}/commit.json"):
            number += 1
        return Version(number, self._read(number)["content"] if number else None)

    def commit(self, base: Version, content: Any) -> None:
        """Commit ``content`` as the version after ``base``, or raise ``ConcurrentWriteError`` if that version exists.

        The commit renames a folder because, unlike a file rename, that never overwrites an existing destination.
        """
        writer_id = uuid.uuid4().hex
        number = base.number + 1
        self.root.write_text(
            f"{_COMMITS_DIR}/.{writer_id}/commit.json",
            json.dumps({"writer": writer_id, "content": content}),
        )
        try:
            self.root.rename(f"{_COMMITS_DIR}/.{writer_id}", _commit_path(number))
        except OSError:
            if not self.root.exists(_commit_path(number)):
                raise
        if self._read(number)["writer"] != writer_id:
            raise ConcurrentWriteError(
                f"Another writer made version {number} of {self.root.path} first; write again"
            )
        self.root.write_text(_LATEST_HINT_PATH, str(number))

    def _read(self, number: int) -> dict[str, Any]:
        return json.loads(self.root.read_text(f"{_commit_path(number)}/commit.json"))

    def _recent_number(self) -> int:
        if not self.root.exists(_LATEST_HINT_PATH):
            return 0
        try:
            return int(self.root.read_text(_LATEST_HINT_PATH))
        except (Py4JJavaError, ValueError):
            # A writer is updating the hint file or failed mid-update, so fall back to listing the commits.
            return max(
                map(int, self.root.child(_COMMITS_DIR).glob("[0-9]*")), default=0
            )


def _commit_path(number: int) -> str:
    return f"{_COMMITS_DIR}/{number:09d}"
