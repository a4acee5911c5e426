"""Small-file I/O via the Hadoop FileSystem API, so paths resolve exactly as they do in Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from fieldlens.errors import StorageError


class Location:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._open()
        return fs.exists(path)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        fs, path = self._open()
        fs.mkdirs(path)

    def move_to(self, target: Location) -> None:
        """Rename this directory to an unused path on the same file system."""
        fs, path = self._open()
        _, target_path = target._open()
        if not (fs.mkdirs(target_path.getParent()) and fs.rename(path, target_path)):
            raise StorageError(f"{self.path} could not be moved to {target.path}")

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the path is missing."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None."""
        fs, path = (self / pattern)._open()
        sorted_matches = fs.globStatus(path)
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def fingerprint(self) -> str:
        """Return a change-detection string of the path, file count, size and modification time."""
        fs, path = self._open()
        summary = fs.getContentSummary(path)
        mtime = fs.getFileStatus(path).getModificationTime()
        return repr((self.path, summary.getFileCount(), summary.getLength(), mtime))

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a new text file in this directory."""
        fs, target_path = (self / name)._open()
        _, temp_path = (self / f"_{uuid.uuid4().hex}")._open()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise StorageError(
                f"another writer has already published {self.path}/{name}"
            )

    def _open(self) -> tuple:
        return hadoop_path(self.spark, self.path)


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path
