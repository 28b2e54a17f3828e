"""File and directory operations using Spark's Hadoop FileSystem API (local, HDFS, S3 and others)."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's estimated cost of opening a file, in bytes scanned. It also acts as the minimum split size.
FILE_OPEN_COST_BYTES = 4 * 1024 * 1024

# By default, a file stream skips files whose timestamp is more than a week older than the latest file's.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


class Folder:
    """A path on any file system available to the session. Handles metadata only, never file contents."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._as_path(str(path)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._root = self._system.makeQualified(self._as_path(str(path)))
        self.path: str = self._root.toString()

    def exists(self) -> bool:
        return self._system.exists(self._root)

    def is_file(self) -> bool:
        return self._system.isFile(self._root)

    def is_small_file(self) -> bool:
        """Return whether this is a file small enough that Spark reads it in one task, regardless of per-row cost."""
        return (
            self.is_file()
            and self._system.getFileStatus(self._root).getLen() < FILE_OPEN_COST_BYTES
        )

    def create(self) -> None:
        self._system.mkdirs(self._root)

    def find(self, pattern: str) -> list[str]:
        """Return the full paths that match the glob ``pattern`` under this directory."""
        statuses = self._system.globStatus(self._as_path(self._root, pattern))
        return [status.getPath().toString() for status in statuses or []]

    def holds(self, pattern: str) -> bool:
        return bool(self._system.globStatus(self._as_path(self._root, pattern)))

    def publish(self, source_path: str, file_name: str) -> None:
        """Move a fully written file into this directory as ``file_name``. Never overwrites an existing file."""
        target_path = self._as_path(self._root, file_name)
        if self._system.exists(target_path) or not self._system.rename(
            self._as_path(source_path), target_path
        ):
            raise OSError(
                f"Cannot create {target_path.toString()}; it may already exist"
            )

    def data_files(self) -> set[str]:
        """Return the file names in this directory, excluding the hidden files that Spark ignores."""
        return {path.rpartition("/")[2] for path in self.find("[^._]*")}

    def take(self, source_dir: "Folder", file_names: Iterable[str]) -> None:
        """Move the named files from ``source_dir`` into this directory."""
        self.create()
        for file_name in file_names:
            self.publish(f"{source_dir.path}/{file_name}", file_name)

    @contextmanager
    def work_area(self) -> Iterator["Folder"]:
        """Yield a temporary subdirectory that is deleted on exit. Its underscore prefix hides it from Spark."""
        temp_dir = Folder(self._spark, f"{self.path}/_work-{uuid.uuid4().hex}")
        temp_dir.create()
        try:
            yield temp_dir
        finally:
            self._system.delete(temp_dir._root, True)
