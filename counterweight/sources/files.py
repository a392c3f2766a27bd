"""File system operations that the DataFrame API doesn't provide, for any storage accessible to Spark."""

import re
from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._as_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._as_path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._system.makeQualified(self._as_path(f"{self.path}/")).toString()

    def child(self, name: str) -> "Folder":
        """Return a ``Folder`` for a subdirectory, which need not exist."""
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a relative glob pattern."""
        depth = pattern.count("/") + 1
        statuses = (
            self._system.globStatus(
                self._as_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def exists(self, name: str = ".") -> bool:
        """Return whether the named child exists. Checks the directory itself by default."""
        return self._system.exists(self._as_path(f"{self.path}/{name}"))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._as_path(f"{self.path}/{name}"))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a small file, overwriting any existing content."""
        with closing(
            self._system.create(self._as_path(f"{self.path}/{name}"))
        ) as stream:
            stream.write(text.encode())

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, raising ``OSError`` if the target exists or the rename fails."""
        source, target = (
            self._as_path(f"{self.path}/{child}") for child in (name, new_name)
        )
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(f"Could not rename {self.path}/{name} to {new_name}")

    def create_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted on application exit, and return its path."""
        temp_dir = self._as_path(f"{self.path}/{name}")
        if self._system.exists(temp_dir):
            raise FileExistsError(f"{self.path}/{name}")
        self._system.mkdirs(temp_dir)
        self._system.deleteOnExit(temp_dir)
        return f"{self.path}/{name}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
