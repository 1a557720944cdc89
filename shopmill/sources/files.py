"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(path).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isDirectory()

    def full_name(self, path: str) -> str:
        """Return the fully qualified path, with its scheme and no relative components."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._hadoop.listStatus(self._path(folder))
        return sorted(status.getPath().getName() for status in statuses)

    def stamp(self, path: str) -> str:
        """Return a fingerprint of the path's modification time and size, to detect rewrites."""
        hadoop_path = self._path(path)
        mtime = self._hadoop.getFileStatus(hadoop_path).getModificationTime()
        return f"{mtime}-{self._hadoop.getContentSummary(hadoop_path).getLength()}"

    def date_in_name_order(self, folder: str) -> None:
        """Set the modification times of a folder's files to increase in file name order."""
        base_mtime = self._hadoop.getFileStatus(
            self._path(folder)
        ).getModificationTime()
        for offset_secs, name in enumerate(reversed(self.names(folder))):
            self._hadoop.setTimes(
                self._path(f"{folder}/{name}"), base_mtime - 1000 * offset_secs, -1
            )

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file, failing if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            self._hadoop.delete(temp_path, False)
            raise FileExistsError(path)

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder, failing if the target already exists."""
        self._hadoop.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"{source} could not be moved to {target}.")

    def remove_folder(self, path: str) -> None:
        self._hadoop.delete(self._path(path), True)
