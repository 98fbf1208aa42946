"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import uuid
from typing import Self

from pyspark.sql import SparkSession

from ticketmill.session import scratch_folder


class Folder:
    """A folder on a Hadoop-compatible file system. Names are relative to the folder. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(self._root).toString()

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries matching a glob pattern."""
        return [
            match.getPath().getName()
            for match in self._files.globStatus(self._child(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name, in sort order, matching a glob pattern, or None if nothing matches."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def size_of(self, name: str = ".") -> int:
        """Return the size in bytes of a file or of all files under a folder (this folder by default)."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising FileExistsError if it already exists."""
        target_path = self._child(name)
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, typically to make a completed write visible to readers."""
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")


class TemporaryFolder(Folder):
    """A context manager that creates a folder in shared scratch space and deletes it on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(spark, scratch_folder(spark, purpose))

    def __enter__(self) -> Self:
        self._files.mkdirs(self._root)
        return self

    def __exit__(self, *_exc_info) -> None:
        self._files.delete(self._root, True)
