"""Small-file operations through the Hadoop FileSystem API, for HDFS, object stores and local disks."""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

# Hadoop collapses repeated slashes, so this delimiter cannot appear in a path.
PATH_SEPARATOR = "\n//\n"


class File(NamedTuple):
    """File metadata: path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    changed: int


def is_hidden(relative_path: str) -> bool:
    """Return whether Spark skips a file during scans, based on its name or the name of a parent folder."""
    return bool(re.search(r"(^|/)[_.]|\._COPYING_$", relative_path))


class Folder:
    """A folder accessible to all executors, identified by path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def files(self) -> list[File]:
        """List files recursively, sorted by path.

        If the path is a file, return only that file. If it does not exist, return an empty list.
        """
        files = []
        pending_paths = [self._at("")] if self.exists() else []
        while pending_paths:
            for status in self._fs.listStatus(pending_paths.pop()):
                if status.isDirectory():
                    pending_paths.append(status.getPath())
                else:
                    files.append(
                        File(
                            status.getPath().toString(),
                            status.getLen(),
                            status.getModificationTime(),
                        )
                    )
        return sorted(files)

    def paths(self) -> list[str]:
        """List file paths recursively, making a few JVM calls per folder level rather than per file."""
        if not self.exists():
            return []
        hadoop = self._jvm.org.apache.hadoop
        root = self._at("")
        remaining_folder_count = self._fs.getContentSummary(root).getDirectoryCount()
        level, current_paths = root, {self.path}
        while remaining_folder_count > 0:
            # listStatus returns files unchanged and expands folders into their children.
            level = hadoop.fs.FileUtil.stat2Paths(self._fs.listStatus(level))
            previous_paths = current_paths
            current_paths = self._spelled(level)
            if not (expanded_folders := previous_paths - current_paths):
                break
            remaining_folder_count -= len(expanded_folders)
        return sorted(current_paths)

    def _spelled(self, paths) -> set[str]:
        """Convert an array of Hadoop paths to strings, fetched from the JVM as one delimited string.

        The paths are copied first because only a plain ``Object[]`` can be passed to ``StringUtils.join``.
        """
        object_array = self._gateway.new_array(self._jvm.java.lang.Object, len(paths))
        self._jvm.java.lang.System.arraycopy(paths, 0, object_array, 0, len(paths))
        joined_paths = self._jvm.org.apache.commons.lang3.StringUtils.join(
            object_array, PATH_SEPARATOR
        )
        return set(filter(None, joined_paths.split(PATH_SEPARATOR)))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._at("")).getLength()

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, content: bytes) -> bool:
        """Create a file atomically. Return False without overwriting if it already exists."""
        temp_path = self._at(f"_drafts/{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        return not self.exists(name) and self._fs.rename(temp_path, self._at(name))


class TemporaryFolder(Folder):
    """A uniquely named temporary folder. This is the only kind of folder that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/spokehouse-{uuid.uuid4().hex}")
        self.make()

    def remove(self) -> None:
        self._fs.delete(self._at(""), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._at(""))
